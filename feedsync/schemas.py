"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: the stored tables have a fixed
layout and documents are parsed into a fixed struct.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Key of the feeds table.
KEY = ["resource_name", "slug"]

FEED_SCHEMA = StructType(
    [
        StructField("resource_name", StringType(), False),
        StructField("slug", StringType(), False),
        StructField("yaml_position", IntegerType()),
        StructField("name", StringType(), False),
        StructField("youtube_url", StringType()),
        StructField("description", StringType()),
        StructField("author_name", StringType()),
        StructField("author_wikipedia_fr_url", StringType()),
        StructField("tags", ArrayType(LongType())),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
# Columns of a feed that come from a document item or a change.
PAYLOAD_COLUMNS = [
    "name",
    "youtube_url",
    "description",
    "author_name",
    "author_wikipedia_fr_url",
]

TAG_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("feed_counts", LongType()),
    ]
)

STATE_SCHEMA = StructType(
    [
        StructField("resource_name", StringType(), False),
        StructField("version_datetime", TimestampNTZType(), False),
    ]
)

YAML_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modified_at", TimestampNTZType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("content", StringType(), False),
    ]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("change_ts", TimestampNTZType(), False),
        StructField("op", StringType(), False),
        StructField("resource_name", StringType(), False),
        StructField("slug", StringType()),
        StructField("yaml_position", IntegerType()),
        StructField("name", StringType()),
        StructField("youtube_url", StringType()),
        StructField("description", StringType()),
        StructField("author_name", StringType()),
        StructField("author_wikipedia_fr_url", StringType()),
        StructField("tag_names", ArrayType(StringType())),
    ]
)

TAG_DELETE_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("requested_at", TimestampNTZType(), False),
    ]
)

AUTHOR_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("wikipedia_fr_url", StringType()),
    ]
)

ITEM_SCHEMA = StructType(
    [
        StructField("slug", StringType()),
        StructField("name", StringType()),
        StructField("youtube_url", StringType()),
        StructField("author", AUTHOR_SCHEMA),
        StructField("tags", ArrayType(StringType())),
        StructField("description", StringType()),
    ]
)

# What the YAML reader hands back to Spark for one file: every scalar as its
# source text; the version is typed afterwards by Spark expressions.
PARSED_SCHEMA = StructType(
    [
        StructField("version_text", StringType()),
        StructField("feeds", ArrayType(ITEM_SCHEMA)),
        StructField("error", StringType()),
    ]
)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("resource_name", StringType()),
        StructField("path", StringType()),
        StructField("version", TimestampNTZType()),
        StructField("feeds", ArrayType(ITEM_SCHEMA)),
        StructField("error", StringType()),
    ]
)
