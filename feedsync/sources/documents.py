"""Landed YAML files to typed document rows.

Files arrive either as a table of (path, modified_at, size_bytes, content)
rows or as a folder of files. Parsing runs on the executors, one Arrow batch
at a time; only path and content cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsync.functions.columns import parse_version
from feedsync.functions.yaml_reader import read_document
from feedsync.schemas import PARSED_SCHEMA, YAML_FILE_SCHEMA

_PARSED_ARROW = to_arrow_schema(PARSED_SCHEMA)

# The resource of a file is the value of the `resource_name=` folder in its path, or else the file's name without its ending.
RESOURCE_IN_PATH = r"resource_name=([^/]+)/"
FILE_STEM = r"([^/]+?)(\.[^./]*)?$"


def _parser(schema: pa.Schema, keep: tuple):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [read_document(content if content is not None else "") for content in batch.column("content").to_pylist()]
            parsed = pa.RecordBatch.from_pylist(rows, schema=_PARSED_ARROW)
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep], *parsed.columns], schema=schema)

    return parse


def resource_of(path):
    """Resource name taken from a file path."""
    name = F.regexp_extract(path, RESOURCE_IN_PATH, 1)
    return F.when(name != "", name).otherwise(F.regexp_extract(path, FILE_STEM, 1))


def read_documents(files: DataFrame, keep: tuple = ()) -> DataFrame:
    """One document row per file: resource_name, path, version, feeds, error, and the columns of `files` named in `keep`.

    `error` is set for unreadable YAML, a non-mapping document, a repeated key
    at any level, a missing or invalid version, or feeds that is not a list of
    mappings; `feeds` is NULL exactly then, and `version` is NULL when it
    cannot be read.
    """
    kept = files.select("path", *keep)
    output = StructType(kept.schema.fields + PARSED_SCHEMA.fields)
    parse = _parser(to_arrow_schema(output), ("path", *keep))
    parsed = files.select("path", *keep, "content").mapInArrow(parse, output)
    version = parse_version(F.col("version_text"))
    bad_version = F.col("version_text").isNotNull() & version.isNull()
    error = F.coalesce(F.col("error"), F.when(bad_version, F.lit("invalid version")))
    return parsed.select(
        resource_of(F.col("path")).alias("resource_name"),
        "path",
        version.alias("version"),
        F.when(error.isNull(), F.col("feeds")).alias("feeds"),
        error.alias("error"),
        *keep,
    )


def read_yaml_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed files stored as a table of whole file texts."""
    return spark.read.schema(YAML_FILE_SCHEMA).parquet(path)


def _unescape(path):
    """Undo %xx escapes; a plus sign is a character of its own in paths."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def read_yaml_folder(spark: SparkSession, path: str, reader=None) -> DataFrame:
    """Landed files read from a folder, each file whole, as yaml_files rows; a stream if `reader` is one.

    Files end in .yaml, or in .txt as exports write them. Characters that a
    file URI or a `resource_name=` folder escapes come back as they were, so
    an exported resource is imported under its own name.

    `wholetext` goes to `.text()` itself: set as an option it is overridden
    and the files are split into lines.
    """
    texts = (reader or spark.read).text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{yaml,txt}")
    return texts.select(
        _unescape(_unescape(F.col("_metadata.file_path"))).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.octet_length("value").cast("bigint").alias("size_bytes"),
        F.col("value").alias("content"),
    )
