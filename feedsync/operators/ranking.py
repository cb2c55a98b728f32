"""Exact numbering and ordered lookups over rows of any number, without a one-task window.

A window over a whole table, or over one very large group, moves all its rows
into one task. Here rows are range-partitioned by group and order, each
partition looks at its own rows, and a table with one row per partition and
group carries over what earlier partitions hold. The partitioned rows are
checkpointed first, so a recomputed partition cannot come back with other
boundaries than that table was taken from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsync.session import cut

PART = "__part"


def _spread(df: DataFrame, by: list, order: list) -> DataFrame:
    """Rows range-partitioned by (group, order), tagged with their partition and saved."""
    return cut(df.repartitionByRange(*by, *order).withColumn(PART, F.spark_partition_id()))


def _spanning(spread: DataFrame, by: list) -> DataFrame:
    """Groups that more than one partition may hold: the first and the last of each, so at most two rows a partition."""
    group = F.struct(*by)
    ends = spread.groupBy(PART).agg(F.min(group).alias("a"), F.max(group).alias("b"))
    return ends.select(F.explode(F.array("a", "b")).alias("g")).select("g.*").distinct()


def _same(left: DataFrame, right: DataFrame, keys: list):
    """Join condition of equal keys; NULL is a value like others. The right keys carry the prefix `__of_`."""
    return reduce(lambda a, b: a & b, [left[name].eqNullSafe(right[f"__of_{name}"]) for name in keys])


def scan_within(df: DataFrame, by: list, order: list, previous: dict | None = None, following: dict | None = None,
                maxima: dict | None = None, counts: dict | None = None) -> DataFrame:
    """Look back and ahead within each group of `by`, following `order` (column names, a total order per group).

    Each argument maps new column names to expressions: `previous` and
    `following` give the value of the row before and after, `maxima` the
    greatest value among earlier rows, and `counts` the number of earlier rows
    where a condition holds. NULL where there is no such row; counts start at 0.
    A group of any size is spread over tasks: only what its partitions hold in
    total is carried from one to the next.
    """
    previous, following, maxima, counts = previous or {}, following or {}, maxima or {}, counts or {}
    wanted = {**previous, **following, **maxima, **counts}
    inputs = {f"__in_{name}": F.struct(value.alias("v")) if name in previous or name in following
              else F.when(value, 1).otherwise(0) if name in counts else value for name, value in wanted.items()}
    spread = _spread(df.withColumns(inputs), by, order)
    place = F.struct(*order)
    whole = {name: F.max_by(f"__in_{name}", place) for name in previous} | {name: F.min_by(f"__in_{name}", place) for name in following}
    whole |= {name: F.max(f"__in_{name}") for name in maxima} | {name: F.sum(f"__in_{name}") for name in counts}
    held = spread
    if by:
        groups = _spanning(spread, by)
        renamed = groups.withColumnsRenamed({name: f"__of_{name}" for name in by})
        held = spread.join(F.broadcast(renamed), _same(spread, renamed, by), "left_semi")
    parts = held.groupBy(PART, *by).agg(*[value.alias(f"__all_{name}") for name, value in whole.items()])
    # At most two rows a partition: a single task and a broadcast are safe.
    across = Window.partitionBy(*by).orderBy(PART)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = {name: F.lag(f"__all_{name}").over(across) for name in previous} | {name: F.lead(f"__all_{name}").over(across) for name in following}
    carried |= {name: F.max(f"__all_{name}").over(before) for name in maxima} | {name: F.sum(f"__all_{name}").over(before) for name in counts}
    keys = [PART, *by]
    carry = parts.select(*[F.col(name).alias(f"__of_{name}") for name in keys], *[value.alias(f"__from_{name}") for name, value in carried.items()])

    within = Window.partitionBy(PART, *by).orderBy(*order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    local = {name: F.lag(f"__in_{name}").over(within) for name in previous} | {name: F.lead(f"__in_{name}").over(within) for name in following}
    local |= {name: F.max(f"__in_{name}").over(earlier) for name in maxima} | {name: F.sum(f"__in_{name}").over(earlier) for name in counts}
    here = spread.withColumns({f"__here_{name}": value for name, value in local.items()})
    found = here.join(F.broadcast(carry), _same(here, carry, keys), "left")

    def result(name):
        near, far = F.col(f"__here_{name}"), F.col(f"__from_{name}")
        if name in maxima:
            return F.greatest(near, far)
        if name in counts:
            return (F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))).cast("bigint")
        return F.coalesce(near, far)["v"]

    return found.select(*df.columns, *[result(name).alias(name) for name in wanted])


def number_rows(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add `name` = 1, 2, ... following `order`, which must be a total order."""
    spread = _spread(df, [], order)
    numbered = spread.withColumn("__local", F.row_number().over(Window.partitionBy(PART).orderBy(*order)))
    # One row per partition, so a single task and a broadcast are safe.
    counts = spread.groupBy(PART).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PART, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (
        numbered.join(F.broadcast(offsets), PART)
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop(PART, "__local", "__offset")
    )


def number_within(df: DataFrame, by: list, order: list, name: str = "rank") -> DataFrame:
    """Add `name` = 1, 2, ... within each group of `by`, following `order` (a total order per group)."""
    return scan_within(df, by, order, counts={name: F.lit(True)}).withColumn(name, F.col(name) + 1)


def previous_within(df: DataFrame, by: list, order: list, value: str, name: str) -> DataFrame:
    """Add `name` = `value` of the previous row of the same group in `order`; NULL for the first row.

    Also adds `__first_in_group` (True on the first row).
    """
    found = scan_within(df, by, order, previous={"__before": F.struct(F.col(value).alias("v"))})
    return found.select(*df.columns, F.col("__before.v").alias(name), F.col("__before").isNull().alias("__first_in_group"))


def running_max_within(df: DataFrame, by: list, order: list, value, name: str) -> DataFrame:
    """Add `name` = greatest `value` (a column expression) among earlier rows of the same group in `order`; NULL when none."""
    return scan_within(df, by, order, maxima={name: value})


def running_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add `name` = the greatest `value` among rows with a lower `order`, which must be unique; NULL for the first row."""
    return running_max_within(df, [], [order], F.col(value), name)
