"""Structured Streaming runners that keep a table store current.

Both runners read their input as a stream with a declared schema. Each
micro-batch is applied with `foreachBatch` to the newest complete generation of
a table store (see `feedsync.sources.tables`) and committed as the next one,
marked as that of its batch, so:

* progress is checkpointed by Spark in the checkpoint folder, and a restart
  resumes at the first batch not committed there;
* a replayed micro-batch finds its generation already complete and does
  nothing, so the tables stay as they were;
* readers always see the last complete generation.

The store must hold the starting tables as generation 0 (`start_store`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from feedsync.plans.changes import LOG_COLUMNS, IncrementalChangeRun
from feedsync.plans.sequential import import_in_landing_order
from feedsync.schemas import CHANGE_SCHEMA, KEY, YAML_FILE_SCHEMA
from feedsync.sources.documents import read_yaml_folder
from feedsync.sources.tables import (
    Tables,
    complete_folders,
    read_store,
    set_parts,
    sets_holding,
    update_store,
    write_tables,
)

# What the streams keep beside the tables of each set they write.
DECISIONS = "_stream_decisions"
VIOLATIONS = "_stream_violations"
QUARANTINE = "_stream_quarantine"
LOG = "_change_log"

LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("change_ts", TimestampNTZType()),
        StructField("op", StringType()),
        StructField("resource_name", StringType()),
        StructField("slug", StringType()),
        StructField("valid", BooleanType()),
    ]
)


def start_store(tables: Tables, store: str) -> str:
    """Write the starting tables as generation 0 of a new store."""
    return write_tables(tables, store, 0)


def _parquet_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream with a declared schema.

    A file stream source watches folders, so a single file is read as its
    folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_yaml_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files stored as Parquet rows of whole file texts, read as a stream."""
    return _parquet_stream(spark, YAML_FILE_SCHEMA, path, max_files_per_trigger)


def read_yaml_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files that land in a folder of YAML files, each read whole, as a stream."""
    return read_yaml_folder(spark, path, spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger or 1000))


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log stored as Parquet, read as a stream."""
    return _parquet_stream(spark, CHANGE_SCHEMA, path, max_files_per_trigger)


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_marker(checkpoint: str, batch_id: int) -> str:
    """Name of the part that marks a generation as the result of one micro-batch of one stream.

    A stream is known by its checkpoint folder, so generations that other
    jobs or streams write to the same store are never taken for its own.
    """
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    return f"batch-{stream}-{batch_id}"


def is_applied(spark: SparkSession, store: str, marker: str) -> bool:
    """Whether a complete generation carries the marker."""
    done = {folder.rsplit("/", 1)[1] for folder in complete_folders(spark, store).values()}
    return not done.isdisjoint(sets_holding(spark, store, f"{marker}/_SUCCESS"))


def apply_document_batch(spark: SparkSession, store: str, checkpoint: str):
    """foreachBatch function: import one micro-batch of landed files in landing order into the newest tables."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(checkpoint, batch_id)

        def run(tables: Tables) -> tuple[Tables, dict] | None:
            if is_applied(spark, store, marker):
                return None
            job = import_in_landing_order(batch, tables)
            decisions = job.decisions.select("path", "resource_name", "version", "current_version", "status")
            return job.result(), {marker: spark.range(1), DECISIONS: decisions, VIOLATIONS: job.violations}

        update_store(spark, store, run)

    return apply


def run_document_stream(
    stream: DataFrame, store: str, checkpoint: str, available_now: bool = True
):
    """Import landed files continuously into the store; returns the streaming query."""
    return _run(stream, apply_document_batch(stream.sparkSession, store, checkpoint), checkpoint, available_now)


def change_history(spark: SparkSession, store: str) -> DataFrame:
    """Log rows committed by every earlier micro-batch."""
    paths = set_parts(spark, store, LOG)
    if not paths:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def keys_before_changes(spark: SparkSession, store: str) -> DataFrame:
    """Keys of the feeds that jobs other than the change stream stored: at the start of the store, or since."""
    done = complete_folders(spark, store)
    logged = set(sets_holding(spark, store, LOG))
    others = [g for g in sorted(done) if done[g].rsplit("/", 1)[1] not in logged] or sorted(done)
    first, last = (read_store(spark, store, g).feeds.select(*KEY) for g in (others[0], others[-1]))
    return first if others[0] == others[-1] else first.union(last).distinct()


def apply_change_batch(spark: SparkSession, store: str, checkpoint: str):
    """foreachBatch function: apply one micro-batch of the change log to the newest tables."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(checkpoint, batch_id)

        def run(tables: Tables) -> tuple[Tables, dict] | None:
            if is_applied(spark, store, marker):
                return None
            job = IncrementalChangeRun(batch, tables, keys_before_changes(spark, store), change_history(spark, store))
            return job.result(), {marker: spark.range(1), LOG: job.log, QUARANTINE: job.quarantined}

        update_store(spark, store, run)

    return apply


def run_change_stream(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Apply the change log continuously to the store; returns the streaming query."""
    return _run(stream, apply_change_batch(stream.sparkSession, store, checkpoint), checkpoint, available_now)


def stream_decisions(spark: SparkSession, store: str) -> DataFrame:
    """Every per-file decision written by the document stream so far."""
    paths = set_parts(spark, store, DECISIONS)
    schema = "path string, resource_name string, version timestamp_ntz, current_version timestamp_ntz, status string"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def stream_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every change row the change stream quarantined so far, once per seq, with its broken rules sorted.

    A seq delivered again in a later micro-batch is dropped there as a
    repeated delivery, so the rows equal the quarantine of the whole log
    applied at once, wherever the micro-batch boundaries fall.
    """
    columns = ["seq", "change_ts", "op", "resource_name", "slug"]
    paths = set_parts(spark, store, QUARANTINE)
    if not paths:
        schema = "seq bigint, change_ts timestamp_ntz, op string, resource_name string, slug string, rules array<string>"
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    return rows.select(*columns, F.sort_array("rules").alias("rules"))


def stream_violations(spark: SparkSession, store: str) -> DataFrame:
    """Every rule broken by a file the document stream read so far: path, yaml_position, rule, resource_name.

    Each file is checked on its own, so the rows equal the validation of all
    the files at once, wherever the micro-batch boundaries fall.
    """
    paths = set_parts(spark, store, VIOLATIONS)
    schema = "path string, yaml_position int, rule string, resource_name string"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
