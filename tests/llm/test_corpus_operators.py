"""The corpus operators on small rows, against brute force. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedsync.llm import (decontamination, language_id, language_model, near_duplicates, repeated_text, repetition, subwords,
                          token_counts, toxicity, url_filter)
from feedsync.llm.attention import GROUPS, MEMBERS, WINDOW, AttentionModel
from feedsync.llm.components import connected_components
from feedsync.llm.vocabulary import read_vocabulary

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "né", "va"]


def words(seed, count):
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(count)]


def documents(spark, texts):
    """Rows with an extra column whose name operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return read_vocabulary(model_path)


ODD = [None, "", "  \n\t ", "a", "É!", "the the the", "x" * 30000, " ".join(words(1, 300)), " ".join(words(1, 300)),
       " ".join(words(2, 60)) + "\n" + " ".join(words(2, 60))]


# Runs of the same words in another order.
SWAPPED = ["the estion the x estion the the", "a b c b a c", "b a c a b c a b c", "x y z y x z x y z y x z"]


def test_subword_ids_and_texts_equal_the_library(spark, vocabulary, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = ODD + ["  a  b ", "\x00a", "▁a ▁", "😀 a\n\n", "abab" * 50, " " * 40, "</s><0x41>"]
    rows = {r["doc_id"]: r for r in subwords.encode_texts(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_eos=True)
        assert rows[i]["ids"] == expected
        assert rows[i]["decoded"] == library.decode(expected)


def test_token_counts_equal_greedy_splitting(spark, vocabulary):
    known = {piece.encode() for piece in vocabulary.ids}

    def greedy(word):
        rest, count = ("▁" + word).encode(), 0
        while rest:
            size = next((n for n in range(min(len(rest), 60), 1, -1) if rest[:n] in known), 1)
            rest, count = rest[size:], count + 1
        return count

    texts = [t for t in ODD if t is None or len(t) < 5000]
    for row in token_counts.count_tokens(documents(spark, texts), vocabulary).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        assert (row["n_words"], row["n_tokens"]) == (len(found), sum(map(greedy, found)))


def test_repetition_counts(spark):
    rows = {r["doc_id"]: r for r in repetition.repetition_coverage(documents(spark, ODD + ["a b c d a b c #|\nx y\nx y"])).collect()}
    assert all(rows[i]["n_words"] == 0 and rows[i]["n_dup_lines"] == 0 for i in range(3))
    last = rows[len(ODD)]
    assert (last["n_words"], last["n_symbols"], last["n_dup_lines"], last["n_repeat_words"]) == (12, 2, 1, 6)
    assert rows[9]["dup_10gram_share"] == 1.0 and rows[7]["dup_10gram_share"] == 0.0


def test_repeated_words_equal_brute_force(spark):
    r = random.Random(11)
    texts = SWAPPED + [" ".join(r.choices(["ab", "ba", "a"], k=r.randint(1, 40))) for _ in range(60)]
    for row in repetition.repetition_coverage(documents(spark, texts)).collect():
        found = texts[row["doc_id"]].split()
        runs = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert row["n_repeat_words"] == len(inside)


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 85)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    texts = list(ODD) + SWAPPED
    for group in range(6):
        original = words(100 + group, 120)
        for copy in range(6):
            changed = list(original)
            for at in random.Random(copy + 10 * group).sample(range(120), 2 * copy):
                changed[at] = f"new{copy}x{at}"
            texts.append(" ".join(changed))
    shingles = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles.append({tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                common = len(shingles[a] & shingles[b])
                if common and 100 * common >= percent * len(shingles[a] | shingles[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicates(documents(spark, texts), size=size, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == \
        {i: (len(shingles[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_documents_that_share_tables_are_candidates_whatever_else_is_there(spark):
    # Each of the 49 tables that the last two documents share also holds another document with a smaller key.
    others = [(7 * a + b, [a], [100 + b]) for a in range(7) for b in range(7)]
    alike = [(key, list(range(7)), list(range(100, 107))) for key in (49, 50)]
    signed = spark.createDataFrame(others + alike, "key long, left array<long>, right array<long>")
    root = {r["node"]: r["root"] for r in near_duplicates._clusters(signed).collect()}
    assert root[49] == root[50]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (50, 40), (7, 7), (None, 3)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 31)} | {(50, 40)}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_pieces", [4000, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, keep_first, most_pieces):
    monkeypatch.setattr(repeated_text, "MAX_PIECES", most_pieces)
    passage = " ".join(words(5, 60))
    texts = ODD[:6] + [ODD[7], ODD[8], "before " + passage + " after", passage[:230] + " end " + passage[3:], "ab" * 150, "lone " * 3]
    seen = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - 199):
            seen.setdefault(data[at:at + 200], []).append((i, at))
    hit = {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places[keep_first:] for k in range(200)}
    found = repeated_text.remove_repeats(documents(spark, texts), keep_first=keep_first, whole_characters=False).collect()
    assert len(found) == len(texts)
    for row in found:
        data = (texts[row["doc_id"]] or "").encode()
        assert bytes(row["kept"]) == bytes(b for at, b in enumerate(data) if (row["doc_id"], at) not in hit)


def test_contamination_equals_brute_force(spark):
    item = words(8, 14)
    texts = ODD + ["x. " + ", ".join(item).upper().replace("É", "é"), " ".join(item[2:11]), " ".join(item[3:13]) + " und " + " ".join(item[:10]), "Short Item here"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "short-item"), (3, None), (4, "..."), (5, " ".join(item))], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination(documents(spark, texts), items).collect()}
    hits = {i: (r["n_hit"], r["items"]) for i, r in rows.items() if r["n_hit"]}
    first = len(ODD)
    assert hits == {first: (14, ["1", "5"]), first + 2: (20, ["1", "5"]), first + 3: (2, ["2"])}
    assert rows[0]["n_words"] == 0 and rows[5]["n_words"] == 3


def test_near_passages_equal_brute_force(spark):
    r = random.Random(6)
    texts = [" ".join(r.choices(words(20, 60), k=r.randint(0, 80))).upper().replace("É", "é") for _ in range(40)] + [None, ""]
    items = [(i, " ".join(r.choices(words(20, 60), k=r.randint(1, 14)) + ["unseen"] * (i % 2))) for i in range(12)]
    split = [(text or "").lower().split() for text in texts]
    uses = lambda term: sum(found.count(term) for found in split)
    expected = set()
    for item, content in items:
        run = content.split()
        for at in range(max(len(run) - 9, 1)):
            ranked = sorted((uses(term), place, term) for place, term in enumerate(run[at:at + 10]) if uses(term))
            pair = list(dict.fromkeys(term for *_, term in ranked))[:2]
            if len(pair) == 2:
                expected |= {(doc, item) for doc, found in enumerate(split) for place, word in enumerate(found)
                             if word == pair[0] and pair[1] in found[max(place - 10, 0):place + 11]}
    wanted = decontamination.phrases(spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in decontamination.find_near(documents(spark, texts), wanted).collect()} == expected and expected


def test_phrases_with_letters_whose_case_depends_on_their_place(spark):
    items = spark.createDataFrame([(1, "ΟΔΟΣ.ΒΗΤΑ İx"), (2, "οδος βητα")], "item_id long, text string")
    texts = ["α ΟΔΟΣ ΒΗΤΑ İX", "οδοσ ΒΗΤΑ", "Οδος βητα", "a οδος,βητα"]
    found = {r["doc_id"]: r["items"] for r in decontamination.contamination(documents(spark, texts), items).collect()}
    assert found == {0: ["1"], 1: [], 2: [], 3: ["2"]}


def test_languages_and_toxicity_on_held_out_texts(spark):
    sets = {"en": ["the", "ing", "wh", "th", "ed", "ou"], "de": ["sch", "ung", "ei", "ß", "tz", "ü"], "fr": ["eau", "ç", "é", "ou", "le", "qu"], "es": ["ñ", "ll", "ó", "que", "os", "ar"]}
    rows, r = [], random.Random(3)
    for i in range(800):
        lang = list(sets)[i % 4]
        text = ["".join(r.choices(sets[lang], k=3)) for _ in range(40)]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(r.randrange(40), r.choice(["badword", "vileword"]))
        rows.append((i, " ".join(text), lang, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "12 !", "en", 0)], "doc_id long, text string, lang string, toxic int")
    train, test = docs.where("doc_id < 600"), docs.where("doc_id >= 600")
    found = {r["doc_id"]: r for r in language_id.identify_languages(test, language_id.train_language_model(train)).collect()}
    assert (found[900]["lang_pred"], found[901]["lang_pred"]) == ("und", "und")
    assert sum(found[i]["lang_pred"] == rows[i][2] for i in range(600, 800)) >= 195
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, toxicity.train_toxicity(train, train.select("doc_id", "toxic"))).collect()}
    assert sum((scores[i] >= 0.5) == bool(rows[i][3]) for i in range(600, 800)) >= 195
    assert 0 <= scores[900] <= 1
    empty = docs.limit(0)
    assert language_id.identify_languages(test, language_id.train_language_model(empty)).where("lang_pred <> 'und'").count() == 0


def test_missing_languages_are_filled_and_unlabelled_texts_kept(spark):
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ß"]}
    r = random.Random(4)
    rows = [(i, " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(40)), None if i < 20 else lang)
            for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(200, None, "en"), (201, "12 !", None)], "doc_id long, text string, lang string")
    kept = {row["doc_id"]: row["lang"] for row in language_id.keep_identified(docs, language_id.train_language_model(docs)).collect()}
    assert kept == {i: ("en", "de")[i % 2] for i in range(200)}
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) as lang")
    kept = language_id.keep_identified(unlabelled, language_id.train_language_model(unlabelled)).collect()
    assert {(row["doc_id"], row["lang"]) for row in kept} == {(i, None) for i in range(200)}


def test_every_text_is_identified_even_if_labelled(spark):
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ß"]}
    r = random.Random(5)
    texts = [" ".join("".join(r.choices(syllables[("en", "de")[i % 2]], k=3)) for _ in range(40)) for i in range(200)]
    # The first four are mislabelled on purpose; the last could be either, so its label stands.
    rows = [(i, text, ("en", "de")[(i + (i < 4)) % 2]) for i, text in enumerate(texts)] + [(200, texts[4] + " " + texts[5], "de"), (201, texts[4] + " " + texts[5], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id between 4 and 199"))
    kept = {row["doc_id"]: row["lang"] for row in language_id.keep_identified(docs, model).collect()}
    assert kept == {i: ("en", "de")[i % 2] for i in range(200)} | {200: "de", 201: "en"}


def test_base_scores_and_totals_of_the_language_model(spark, vocabulary):
    import math
    from collections import Counter
    texts = ODD[:6] + [" ".join(words(s, 80)) for s in range(20)]
    train = texts[:20]
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("É", "É").translate(str.maketrans("ABCX", "abcx"))) + [None]
    counts = Counter(t for text in train for t in split(text))
    total = sum(counts.values())
    docs = documents(spark, texts)
    for row in language_model.score_texts(docs, F.col("doc_id") < 20, vocabulary).collect():
        tokens = split(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens), rel_tol=1e-9)
        assert row["score"] < 0


def test_the_language_model_learns_from_every_text(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(language_model, "TRAINING_TEXTS", 2)
    texts = [" ".join(words(s, 80)) for s in range(60)]
    docs = documents(spark, texts).selectExpr("doc_id as key", "text")
    counts = language_model.count_words(docs, vocabulary)
    encoded = language_model.encode_documents(docs.withColumn("learned", F.lit(True)), counts, vocabulary)
    model = language_model.train_model(encoded, counts, len(texts), vocabulary)
    ids, _ = language_model._WordCoder(vocabulary).encode(" ".join(texts).split())
    used = np.unique(ids)
    untrained = language_model.AttentionModel(len(vocabulary.pieces)).weights["token"]
    assert (model.attention.weights["token"][used] != untrained[used]).any(axis=1).all()


def test_distinct_values_come_in_order_with_a_place_of_each():
    values = np.random.default_rng(3).integers(0, 50, 400).astype(np.uint64) << np.uint64(58)
    for some in (values, values[:0]):
        distinct, one, inverse = language_model._distinct(some)
        assert distinct.tolist() == sorted(set(some.tolist()))
        assert some[one].tolist() == distinct.tolist() and distinct[inverse].tolist() == some.tolist()


def test_merges_are_found_in_shared_slots_too(vocabulary):
    coder = subwords.SubwordCoder(vocabulary)
    left, right = np.divmod(coder.pairs, coder.size)
    ranks, at = coder._rank(left, right)
    assert (coder._slots() < 0).any() and (at == np.arange(len(at))).all() and (ranks == coder.ranks).all()
    other = np.setdiff1d(np.arange(-1, 20000), coder.pairs)
    assert (coder._rank(other // coder.size, other % coder.size)[0] == subwords._NO_PAIR).all()


def test_gradients_of_the_attention_model_follow_its_log_chances():
    random = np.random.default_rng(5)
    model = AttentionModel(40)
    tokens, classes = random.integers(0, 40, (6, WINDOW)), random.integers(0, GROUPS * MEMBERS, (6, WINDOW))
    scored = random.random((6, WINDOW)) < 0.7
    model.weights = {name: value.astype(np.float64) for name, value in model.weights.items()}
    used, gradient = model.gradients(tokens, classes, scored)
    for name, value in model.weights.items():
        rows = used if name == "token" else np.arange(len(value))
        for at in random.integers(0, gradient[name].size, 5):
            place = (rows[np.unravel_index(at, gradient[name].shape)[0]], *np.unravel_index(at, gradient[name].shape)[1:])
            loss = []
            for step in (1e-3, -1e-3):
                value[place] += step
                loss.append(-model.log_chance(tokens, classes, scored).mean())
                value[place] -= step
            assert (loss[0] - loss[1]) / 2e-3 == pytest.approx(gradient[name].ravel()[at], abs=2e-5)


def test_chances_of_all_classes_sum_to_one():
    model = AttentionModel(40)
    tokens, scored = np.arange(WINDOW)[None], np.arange(WINDOW)[None] == 7
    for factor in (1, 1000):
        # Very large weights need their scores shifted.
        model.weights["group"] *= factor
        chances = [np.exp(model.log_chance(tokens, np.full((1, WINDOW), number), scored)[0]) for number in range(GROUPS * MEMBERS)]
        assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_url_verdicts(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(1, "http://A.Good.org/x?y", ""), (2, "http://bad.net/en/1", ""), (3, "https://friend.com", link), (4, None, None), (5, "no url", ""), (6, "http://good.org/no/1#a", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, ["org/"], ["good.org/no/", "bad.net/"]).collect()}
    assert found == {1: ("a.good.org", "/x", "org/", "allow"), 2: ("bad.net", "/en/1", "bad.net/", "block"), 3: ("friend.com", "", None, "block"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("good.org", "/no/1", "good.org/no/", "block")}
