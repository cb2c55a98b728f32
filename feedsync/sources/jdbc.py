"""The stored tables exchanged with a relational database over JDBC.

Reads are split into parallel range scans on a numeric column so that no
single connection pulls a whole table; writes go to staging tables in
batches. Moving staged rows into the live tables is left to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.schemas import FEED_COLUMNS
from feedsync.sources.tables import Tables


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Scan one table; with a partition column and bounds, as `partitions` parallel range queries."""
    if partition_column and bounds:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def slug_buckets(partitions: int) -> list[str]:
    """PostgreSQL conditions that deal feeds into `partitions` buckets by their slug, each row into one."""
    return [f"abs(mod(hashtext(slug), {partitions})) = {p}" for p in range(partitions)]


def read_tables(spark: SparkSession, url: str, properties: dict, resource: str, partitions: int = 64) -> Tables:
    """The feeds, tag dictionary and versions of a database, whose feeds all belong to `resource`.

    Feeds are read as `partitions` parallel queries, one per bucket of slugs;
    the small tables in one query each.
    """
    feeds = spark.read.jdbc(
        url,
        "main.feeds",
        predicates=slug_buckets(partitions),
        properties=properties,
    ).withColumn("resource_name", F.lit(resource))
    tags = read_table(spark, url, "main.feed_tags", properties)
    states = read_table(spark, url, "sync_yaml_state.resource_states", properties)
    return Tables(feeds.select(*FEED_COLUMNS), tags.select("id", "name", "feed_counts"), states)


def write_staging(tables: Tables, url: str, properties: dict, schema: str = "staging", batch_size: int = 10000) -> None:
    """Write the three tables into staging tables of the database, replacing their content."""
    options = {**properties, "batchsize": str(batch_size), "truncate": "true"}
    tables.feeds.write.jdbc(url, f"{schema}.feeds", mode="overwrite", properties=options)
    tables.tags.write.jdbc(url, f"{schema}.feed_tags", mode="overwrite", properties=options)
    tables.states.write.jdbc(url, f"{schema}.resource_states", mode="overwrite", properties=options)
