"""Corpus queries over a folder of Parquet tables: each takes (spark, folder) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import decontamination, language_id, language_model, manifest, near_duplicates, repeated_text, repetition, secrets, subwords, token_counts, toxicity, url_filter, whitening
from feedsync.llm.sampling import fold
from feedsync.llm.vocabulary import Vocabulary, read_vocabulary
from feedsync.session import configure


# URL rules of the crawl; the longest that fits a page decides.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary() -> Vocabulary:
    """The subword vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, from a model that saw the labels of four folds out of five."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def greedy_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), default_vocabulary())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, from a model that saw four folds out of five."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document and whether it passes the quality rules."""
    measured = repetition.repetition_coverage(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & repetition.acceptable()).alias("kept"))


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and SHA-256 of each document's subword ids, and of the text they decode to."""
    encoded = subwords.encode_texts(read_table(spark, folder, "documents"), default_vocabulary())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 per cent alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside ten-word runs of benchmark items, and which items they are from."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the bytes that strings of 200 bytes found elsewhere cover, every copy removed."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"), keep_first=False, whole_characters=False)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the standing of its host."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model that saw six folds out of seven, and under plain word counts."""
    docs = read_table(spark, folder, "documents")
    scored = language_model.score_texts(docs, fold("doc_id", 7) != 2, default_vocabulary())
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of each document in a Merkle manifest, and whether it verifies after half of them lost their line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, folder, "documents")
    altered = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = manifest.digest(*[F.col(name) for name in fields[:-1]], altered)
    found = manifest.build_manifest(docs, fields, extra={"checked": checked})
    folded = found.withColumn("folded_root", manifest.fold_proof(F.col("checked"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, by fixed patterns and by formats learned from what these find."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in secrets.KINDS]
    base = F.filter("spans", lambda span: span["kind"] != secrets.LEARNED)
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of each embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=32)
