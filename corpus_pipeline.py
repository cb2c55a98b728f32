"""Prepare a text corpus for training: from raw documents to subword ids, one stage after the other.

Every stage takes the documents that the stage before kept, as a table of its
own, and returns what is left of them. Rows are kept as they come: one without a
doc_id, repeated ones and further columns go through. Run it with `run(spark, folder)`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import decontamination, language_id, near_duplicates, repeated_text, subwords
from feedsync.llm.jobs import default_vocabulary, read_table
from feedsync.session import checkpoint_dir, configure


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Identify the language of every text; drop null texts and texts without a letter."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; documents without one stay."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more out of all documents but the first that has them; drop what is left blank."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    kept = repeated_text.remove_repeats(docs, beside=others)
    left = kept.select("doc_id", F.decode("kept", "UTF-8").alias("text"), *(["row.*"] if others else []))
    if "n_chars" in others:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or all words, of a benchmark item."""
    items = read_table(spark, folder, "benchmark")
    found = decontamination.find_phrases(docs, decontamination.phrases(items)).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of each document, closed by an end id, with its language and source."""
    encoded = subwords.encode_texts(docs, default_vocabulary(), beside=["lang", "source"])
    return encoded.select("doc_id", "row.*", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("subword encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents in `folder`; each result is kept as Parquet in the shared checkpoint folder."""
    configure(spark)
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
