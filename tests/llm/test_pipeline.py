"""The corpus pipeline, stage by stage, on odd rows. All texts are made up for the tests."""

import random

import corpus_pipeline


def text(seed, count=60):
    r = random.Random(seed)
    return " ".join("".join(r.choices(["ka", "lo", "mi", "ru", "te", "so"], k=r.randint(2, 4))) for _ in range(count))


def test_stages_keep_odd_rows_whole(spark, tmp_path):
    passage = text(1)
    rows = [(1, text(2), "en"), (1, text(2), "en"), (None, text(3), None), (None, text(4), "de"), (5, passage + " " + text(5), "en"),
            (6, text(6) + " " + passage, "de"), (7, text(7), "en"), (8, text(7) + " x", "en"), (9, None, "en"), (10, "12 !", "en"),
            (11, text(8) + " " + text(9, 12), "en"), (12, passage, "en")]
    docs = spark.createDataFrame([(*row, "s", 1.5, "k") for row in rows], "doc_id long, text string, lang string, source string, row double, kept string")
    spark.createDataFrame([(1, text(9, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {name: [] for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
        if name != "subword encoding":
            assert docs.columns == before.columns
    ids = {name: sorted((row["doc_id"] or 0) for row in found) for name, found in left.items()}
    assert ids["language identification"] == [0, 0, 1, 1, 5, 6, 7, 8, 11, 12]
    assert ids["near-duplicate removal"] == [0, 0, 1, 1, 5, 6, 7, 11, 12]
    # The first copy of the passage stays; the document that is nothing else goes.
    assert ids["repeated-passage removal"] == [0, 0, 1, 1, 5, 6, 7, 11]
    texts = {row["doc_id"]: row["text"] for row in left["repeated-passage removal"]}
    assert texts[5] == passage + " " + text(5) and texts[6].strip() == text(6)
    assert ids["benchmark decontamination"] == ids["subword encoding"] == [0, 0, 1, 1, 5, 6, 7]
    assert all(row["n_tokens"] == len(row["ids"]) > 60 for row in left["subword encoding"])


def test_an_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
