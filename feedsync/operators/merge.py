"""Merging keyed feed rows: upsert, insert, update, delete and tag removal.

Every function returns new DataFrames; nothing changes in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.columns import ordered_collect
from feedsync.schemas import FEED_COLUMNS, KEY


def upsert_feeds(feeds: DataFrame, incoming: DataFrame, key=KEY) -> DataFrame:
    """Insert new keys and replace matched keys whole, NULLs included; other rows stay."""
    kept = feeds.join(incoming.select(*key), list(key), "left_anti")
    return kept.select(*FEED_COLUMNS).unionByName(incoming.select(*FEED_COLUMNS))


def insert_feeds(feeds: DataFrame, incoming: DataFrame, key=KEY) -> tuple[DataFrame, DataFrame]:
    """(feeds with the new keys added, incoming rows whose key already exists)."""
    fresh = incoming.join(feeds.select(*key), list(key), "left_anti")
    clashes = incoming.join(feeds.select(*key), list(key), "left_semi")
    return feeds.select(*FEED_COLUMNS).unionByName(fresh.select(*FEED_COLUMNS)), clashes


def update_feeds(feeds: DataFrame, incoming: DataFrame, key=KEY) -> tuple[DataFrame, DataFrame]:
    """(feeds with matched keys replaced whole, the applied incoming rows); no key added or removed."""
    applied = incoming.join(feeds.select(*key), list(key), "left_semi")
    return upsert_feeds(feeds, applied, key), applied


def delete_feeds(feeds: DataFrame, keys: DataFrame, key=KEY) -> tuple[DataFrame, DataFrame]:
    """(feeds without the given keys, the stored rows that were removed)."""
    wanted = keys.select(*key).distinct()
    return feeds.join(wanted, list(key), "left_anti"), feeds.join(wanted, list(key), "left_semi")


def strip_tag_ids(feeds: DataFrame, ids: DataFrame, key=KEY) -> DataFrame:
    """Remove every occurrence of the given ids from each tags array, keeping the order of the rest.

    Only feeds holding such an id are rebuilt, through exploded edges and an
    anti join on id; NULL tags stay NULL and a feed left with nothing gets [].
    """
    gone = ids.select("id").distinct()
    edges = feeds.select(*key, F.posexplode("tags").alias("pos", "id"))
    hit = edges.join(gone, "id", "left_semi").select(*key).distinct()
    touched = feeds.join(hit, list(key), "left_semi")
    kept = (
        touched.select(*key, F.posexplode("tags").alias("pos", "id"))
        .join(gone, "id", "left_anti")
        .groupBy(*key)
        .agg(ordered_collect(F.col("pos"), F.col("id")).alias("__tags"))
    )
    rebuilt = touched.join(kept, list(key), "left").withColumn(
        "tags", F.coalesce(F.col("__tags"), F.array().cast("array<bigint>"))
    )
    untouched = feeds.join(hit, list(key), "left_anti")
    return untouched.select(*FEED_COLUMNS).unionByName(rebuilt.select(*FEED_COLUMNS))
