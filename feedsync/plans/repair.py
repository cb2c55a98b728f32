"""Repair of the stored tables: one id per tag name, no references to missing tags, exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.columns import ordered_collect
from feedsync.operators.counts import changed_tags, feed_counts_by_id
from feedsync.operators.dictionary import lowest_ids, tag_edges
from feedsync.operators.versions import raise_versions
from feedsync.schemas import FEED_COLUMNS, KEY
from feedsync.session import cut
from feedsync.sources.tables import Tables


def repair_feeds(feeds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Feeds whose tag ids are replaced by the lowest id of the same name; missing ids and NULLs go.

    Order and repeats stay. NULL tags stay NULL, and a feed left without a tag gets [].
    """
    kept = dictionary.select("id", "name").join(lowest_ids(dictionary).withColumnRenamed("id", "kept"), "name").select("id", "kept")
    tags = (
        tag_edges(feeds).join(kept, "id")
        .groupBy(*KEY)
        .agg(ordered_collect(F.col("pos"), F.col("kept")).alias("__tags"))
    )
    rebuilt = F.when(F.col("tags").isNotNull(), F.coalesce("__tags", F.array().cast("array<bigint>")))
    return feeds.join(tags, KEY, "left").withColumn("tags", rebuilt).select(*FEED_COLUMNS)


def repair_tables(tables: Tables) -> Tables:
    """Repaired feeds, a dictionary with one counted id per name, and the time of the run for resources that changed.

    Repairing the result again changes nothing but leaves versions as they are.
    """
    feeds = cut(repair_feeds(tables.feeds, tables.tags))
    dictionary = lowest_ids(tables.tags).join(feed_counts_by_id(feeds), "id", "left").select(
        "id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("feed_counts")
    )
    moved = changed_tags(tables.feeds, feeds).withColumn("now", F.localtimestamp())
    return Tables(feeds, dictionary, raise_versions(tables.states, moved, "now"))
