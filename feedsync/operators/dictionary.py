"""The tag dictionary: names to stable ids and back.

Feeds carry their tags as an ordered array of ids. Joins between feeds and
the dictionary always go through exploded (key, position, id) edges and an
equi join, never an array-membership condition, so Spark plans hash or
sort-merge joins and AQE may broadcast the dictionary when its measured size
allows. Arrays are rebuilt with an ordered collect per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.columns import ordered_collect
from feedsync.operators.ranking import number_rows
from feedsync.schemas import KEY


def tag_edges(feeds: DataFrame, key=KEY, tags: str = "tags", pos: str = "pos", id_col: str = "id") -> DataFrame:
    """One row per element of each tags array: key columns, position from 0, id."""
    return feeds.select(*key, F.posexplode(tags).alias(pos, id_col))


def lowest_ids(dictionary: DataFrame) -> DataFrame:
    """Name to id, where a name stored under several ids takes the lowest."""
    return dictionary.groupBy("name").agg(F.min("id").alias("id"))


def decode_tags(feeds: DataFrame, dictionary: DataFrame, key=KEY, tags: str = "tags", out: str = "tag_names") -> DataFrame:
    """Per key, the names of its tag ids in order; NULL for an unknown id, [] for NULL or empty."""
    edges = tag_edges(feeds, key, tags, "pos", "id")
    named = edges.join(dictionary.select("id", F.col("name").alias("__name")), "id", "left")
    grouped = named.groupBy(*key).agg(ordered_collect(F.col("pos"), F.col("__name")).alias("__names"))
    empty = F.array().cast("array<string>")
    return (
        feeds.join(grouped, list(key), "left")
        .withColumn(out, F.coalesce(F.col("__names"), empty))
        .drop("__names")
    )


def feeds_with_tag_names(feeds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The read view: every stored feed with its tag ids decoded to names in order."""
    return decode_tags(feeds, dictionary).select(*feeds.columns, "tag_names")


def encode_names(rows: DataFrame, dictionary: DataFrame, key: list, names: str = "tag_names", out: str = "tags") -> DataFrame:
    """Per row, its tag names turned into ids in order, repeats kept; [] for NULL or empty.

    Names match exactly and a name stored under several ids takes the lowest;
    a name the dictionary lacks encodes to NULL.
    """
    edges = rows.select(*key, F.posexplode(names).alias("__pos", "name"))
    coded = edges.join(lowest_ids(dictionary), "name", "left")
    grouped = coded.groupBy(*key).agg(ordered_collect(F.col("__pos"), F.col("id")).alias("__ids"))
    empty = F.array().cast("array<bigint>")
    return rows.join(grouped, key, "left").withColumn(out, F.coalesce(F.col("__ids"), empty)).drop("__ids")


def new_names(occurrences: DataFrame, dictionary: DataFrame, order: list) -> DataFrame:
    """Names in `occurrences` that no dictionary row holds exactly, ranked from 1 by first appearance.

    `occurrences` holds one row per tag occurrence with a `name` column and the
    columns of `order`, which must identify each occurrence.
    """
    # Grouped before the join, so that a frequent name reaches it as one row.
    first = (
        occurrences.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min(F.struct(*order)).alias("first"))
        .join(dictionary.select("name").distinct(), "name", "left_anti")
    )
    return number_rows(first, [F.col("first")], "rank").select("name", "rank")


def intern_names(dictionary: DataFrame, ranked_new: DataFrame) -> DataFrame:
    """Add ranked new names with ids max(stored id) + rank and count 0; stored ids never move."""
    top = dictionary.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    added = ranked_new.select(
        (top + F.col("rank")).cast("bigint").alias("id"),
        "name",
        F.lit(0).cast("bigint").alias("feed_counts"),
    )
    return dictionary.select("id", "name", "feed_counts").unionByName(added)


def filter_by_tag(feeds: DataFrame, tag_id) -> DataFrame:
    """Feeds whose tags hold the id at least once."""
    return feeds.where(F.array_contains("tags", F.lit(tag_id).cast("bigint")))


def filter_by_tag_ids(feeds: DataFrame, ids: DataFrame, key=KEY) -> DataFrame:
    """Feeds whose tags hold any id of `ids` (one `id` column), via edges and a semi join."""
    hits = tag_edges(feeds, key).join(ids.select("id").distinct(), "id", "left_semi").select(*key).distinct()
    return feeds.join(hits, list(key), "left_semi")


def filter_by_tag_name(feeds: DataFrame, dictionary: DataFrame, name: str) -> DataFrame:
    """Feeds carrying any id the dictionary stores under exactly `name`."""
    return filter_by_tag_ids(feeds, dictionary.where(F.col("name") == F.lit(name)).select("id"))


# Reference SQL (DuckDB) of the tag edges, over tables named as stored.
TAG_EDGES_SQL = """
SELECT resource_name, slug, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, UNNEST(tags) AS id
FROM feed_rows
WHERE len(tags) > 0
"""

# Reference SQL (DuckDB) of the feeds holding the smallest dictionary id.
FILTER_BY_SMALLEST_TAG_SQL = """
SELECT * FROM feed_rows WHERE list_contains(tags, (SELECT MIN(id) FROM feed_tags))
"""
