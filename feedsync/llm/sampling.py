"""Repeatable folds and bounded samples by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold(key: str, folds: int) -> Column:
    """Fold of a row, from 0: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def thin(df: DataFrame, key: str, rows: int, group: str | None = None) -> DataFrame:
    """About `rows` rows (per value of `group`, if given), chosen by a hash of the key; all if there are fewer."""
    chance = F.least(F.lit(1.0), F.lit(float(rows)) / F.col("_rows"))
    groups = [group] if group else []
    counts = df.groupBy(*groups).agg(F.count("*").alias("_rows"))
    joined = df.join(F.broadcast(counts), groups) if groups else df.crossJoin(F.broadcast(counts))
    return joined.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS)) < chance * _STEPS).drop("_rows")
