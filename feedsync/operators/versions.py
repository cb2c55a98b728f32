"""Per-resource versions: lookup, the stale-document gate and stamping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_version(states: DataFrame, resource: str) -> DataFrame:
    """The stored row of one resource: zero rows or one."""
    return states.where(F.col("resource_name") == F.lit(resource)).select("resource_name", "version_datetime")


def gate_status(stored, version):
    """`accepted` when nothing is stored or the stored version is not newer, else `conflict`."""
    return F.when(stored.isNull() | (stored <= version), F.lit("accepted")).otherwise(F.lit("conflict"))


def version_gate(valid_docs: DataFrame, states: DataFrame) -> DataFrame:
    """Each valid document against the stored version of its resource alone."""
    stored = states.select("resource_name", F.col("version_datetime").alias("stored_version"))
    return valid_docs.join(stored, "resource_name", "left").select(
        "resource_name",
        "path",
        "version",
        "stored_version",
        gate_status(F.col("stored_version"), F.col("version")).alias("status"),
    )


def raise_versions(states: DataFrame, stamps: DataFrame, ts: str) -> DataFrame:
    """States raised to the greatest stamp per resource; versions never move backwards.

    `stamps` has resource_name and a timestamp column `ts`; resources with a
    stamp but no state row gain one.
    """
    incoming = stamps.groupBy("resource_name").agg(F.max(ts).alias("__stamp"))
    merged = states.join(incoming, "resource_name", "full")
    return merged.select(
        "resource_name",
        F.greatest(F.col("version_datetime"), F.col("__stamp")).alias("version_datetime"),
    )


# Reference SQL (DuckDB) of the version lookup of the resource `catalog-main`.
LOOKUP_CATALOG_MAIN_SQL = """
SELECT resource_name, version_datetime FROM resource_states WHERE resource_name = 'catalog-main'
"""
