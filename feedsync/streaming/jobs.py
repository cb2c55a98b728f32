"""Ready-made streaming jobs over a folder of stored tables and landed inputs.

Each job copies the folder's stored tables into a fresh store under the
session's checkpoint folder, streams `yaml_files` or `feed_changes` into it
until every available row is applied, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsync.jobs import tables
from feedsync.sources.tables import new_store
from feedsync.streaming import runners


def _documents(spark: SparkSession, folder: str) -> str:
    start = tables(spark, folder)
    store = new_store(spark, "document-stream")
    runners.start_store(start, store)
    stream = runners.read_yaml_stream(spark, f"{folder.rstrip('/')}/yaml_files.parquet")
    runners.run_document_stream(stream, store, f"{store}/_progress")
    return store


def _changes(spark: SparkSession, folder: str) -> str:
    start = tables(spark, folder)
    store = new_store(spark, "change-stream")
    runners.start_store(start, store)
    stream = runners.read_change_stream(spark, f"{folder.rstrip('/')}/feed_changes.parquet")
    runners.run_change_stream(stream, store, f"{store}/_progress")
    return store


def stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    return runners.read_store(spark, _documents(spark, folder)).feeds


def stream_document_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return runners.stream_decisions(spark, _documents(spark, folder))


def stream_document_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return runners.stream_violations(spark, _documents(spark, folder))


def stream_changes(spark: SparkSession, folder: str) -> DataFrame:
    return runners.read_store(spark, _changes(spark, folder)).feeds


def stream_changes_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return runners.read_store(spark, _changes(spark, folder)).tags


def stream_changes_versions(spark: SparkSession, folder: str) -> DataFrame:
    return runners.read_store(spark, _changes(spark, folder)).states


def stream_changes_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return runners.stream_quarantine(spark, _changes(spark, folder))
