"""feedsync: keep versioned YAML documents and keyed feed tables in step, on Spark.

The library imports landed YAML documents into three tables (feeds, a shared
tag dictionary and one version per resource), applies logs of row edits and
tag deletions, keeps tag counts and versions current, and exports the tables
back to ordered documents. Every operator is a plain function over DataFrames.
"""

from feedsync.schemas import (
    CHANGE_SCHEMA,
    DOCUMENT_SCHEMA,
    FEED_COLUMNS,
    FEED_SCHEMA,
    KEY,
    STATE_SCHEMA,
    TAG_DELETE_SCHEMA,
    TAG_SCHEMA,
    YAML_FILE_SCHEMA,
)
from feedsync.sources.tables import Tables, read_tables, write_tables

__all__ = [
    "CHANGE_SCHEMA",
    "DOCUMENT_SCHEMA",
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "KEY",
    "STATE_SCHEMA",
    "TAG_DELETE_SCHEMA",
    "TAG_SCHEMA",
    "YAML_FILE_SCHEMA",
    "Tables",
    "read_tables",
    "write_tables",
]
