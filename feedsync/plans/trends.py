"""How many feeds carry each tag at the end of every month, from the history of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsync.schemas import KEY


def _month(time: str):
    return F.trunc(F.col(time), "month")


def tag_trends(states: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per month and tag name with feeds, or with feeds that lost it: month (its first day), name, feeds, gained, lost.

    `states` is the history that `feed_history` gives for the `valid` changes.
    Months run from the earliest change to the latest; without changes there
    are none. A feed counts once per name, and tags without a name never.
    """
    span = valid.agg(F.min(_month("change_ts")).alias("first"), F.max(_month("change_ts")).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    # A state counts from the month in which it began up to the one in which it ended; the stored ones stand before the first month.
    held = states.select(*KEY, _month("valid_from").alias("begin"), _month("valid_to").alias("end"),
                         F.explode(F.array_distinct(F.array_compact("tag_names"))).alias("name"))
    held = held.where(F.col("begin").isNull() | F.col("end").isNull() | (F.col("begin") < F.col("end")))
    stored = held.where(F.col("begin").isNull()).groupBy("name").agg(F.count(F.lit(1)).alias("gained"))
    # A feed whose next state keeps the tag gives +1 and -1 in one month: no change.
    turns = held.where(F.col("begin").isNotNull()).select(*KEY, "name", F.col("begin").alias("month"), F.lit(1).alias("turn")).unionByName(
        held.where(F.col("end").isNotNull()).select(*KEY, "name", F.col("end").alias("month"), F.lit(-1).alias("turn")))
    turns = turns.groupBy(*KEY, "name", "month").agg(F.sum("turn").alias("turn"))
    moves = turns.groupBy("name", "month").agg(F.count_if(F.col("turn") > 0).alias("gained"), F.count_if(F.col("turn") < 0).alias("lost"))
    moves = moves.where((F.col("gained") > 0) | (F.col("lost") > 0)).unionByName(
        stored.select("name", F.add_months(first, -1).alias("month"), "gained", F.lit(0).cast("bigint").alias("lost")))
    # One row per name and month with a move, so these windows stay small however many feeds carry the name.
    by_name = Window.partitionBy("name").orderBy("month")
    steps = moves.select("name", "month", "gained", "lost", F.sum(F.col("gained") - F.col("lost")).over(by_name).alias("feeds"),
                         F.coalesce(F.add_months(F.lead("month").over(by_name), -1), last).alias("until"))
    # The months up to the next move have the same feeds.
    months = steps.select("*", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("at")).where(F.col("at") >= first)
    moved = F.col("at") == F.col("month")
    counted = months.select(F.col("at").alias("month"), "name", "feeds", *[F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("gained", "lost")])
    return counted.where((F.col("feeds") > 0) | (F.col("lost") > 0))
