"""Per-tag feed counts: full recount, changed arrays and selective refresh.

A feed counts once per tag however often it repeats the id. Counting goes
through `explode(array_distinct(tags))` and a grouped count, which Spark
pre-aggregates on the map side, so a tag held by a third of all feeds costs
one partial count per task rather than one hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.schemas import KEY


def feed_counts_by_id(feeds: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(id, n): distinct feeds holding each id; restricted to `ids` when given."""
    held = feeds.select(F.explode(F.array_distinct("tags")).alias("id"))
    if ids is not None:
        held = held.join(ids.select("id").distinct(), "id", "left_semi")
    return held.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def tag_counts(feeds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per dictionary id with its full recount; 0 when unused."""
    counts = feed_counts_by_id(feeds)
    return dictionary.join(counts, "id", "left").select(
        "id", "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("feed_count")
    )


def refresh_tag_counts(feeds: DataFrame, dictionary: DataFrame, ids: DataFrame) -> DataFrame:
    """Recount only the ids in `ids`; every other tag keeps its cached count, NULL included."""
    wanted = ids.select("id").distinct().withColumn("__touched", F.lit(True))
    counts = feed_counts_by_id(feeds, wanted)
    joined = dictionary.join(wanted, "id", "left").join(counts, "id", "left")
    return joined.select(
        "id",
        "name",
        F.when(F.col("__touched"), F.coalesce(F.col("n"), F.lit(0)))
        .otherwise(F.col("feed_counts"))
        .cast("bigint")
        .alias("feed_counts"),
    )


def changed_tags(old: DataFrame, new: DataFrame, key=KEY) -> DataFrame:
    """Keys whose tag arrays differ null-safely and in order between two feed tables."""
    before = old.select(*key, F.col("tags").alias("old_tags"))
    after = new.select(*key, F.col("tags").alias("new_tags"))
    both = before.join(after, list(key), "full")
    return both.where(~F.col("old_tags").eqNullSafe(F.col("new_tags"))).select(*key, "old_tags", "new_tags")


def affected_tags(pairs: DataFrame) -> DataFrame:
    """Distinct ids on either side of changed tag arrays."""
    old_ids = pairs.select(F.explode("old_tags").alias("id"))
    new_ids = pairs.select(F.explode("new_tags").alias("id"))
    return old_ids.unionByName(new_ids).distinct()


# Reference SQL (DuckDB) of the full recount, over tables named as stored.
TAG_COUNTS_SQL = """
SELECT t.id, t.name, COALESCE(c.n, 0) AS feed_count
FROM feed_tags t
LEFT JOIN (
    SELECT id, COUNT(*) AS n
    FROM (SELECT DISTINCT resource_name, slug, id
          FROM (SELECT resource_name, slug, UNNEST(tags) AS id FROM feed_rows))
    GROUP BY id
) c ON c.id = t.id
"""
