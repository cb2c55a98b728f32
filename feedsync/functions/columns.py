"""Reusable column expressions: ordered collection, versions, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version is a calendar date, optionally with a time, a fraction of up to six
# digits and a `Z` or +-hh:mm offset below 24 hours (no offset means UTC).
VERSION_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:(?:[Tt]|[ \t]+)(\d{1,2}):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?(?:[ \t]*(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))?)?$"
)


def parse_version(text: Column) -> Column:
    """Version text to a UTC timestamp_ntz; NULL when the shape or date is invalid."""

    def part(i):
        return F.regexp_extract(text, VERSION_PATTERN, i)

    shaped = text.rlike(VERSION_PATTERN)
    hour = F.when(part(4) == "", F.lit("0")).otherwise(part(4)).cast("int")
    minute = F.when(part(5) == "", F.lit("0")).otherwise(part(5)).cast("int")
    seconds = F.concat(
        F.when(part(6) == "", F.lit("0")).otherwise(part(6)),
        F.lit("."),
        F.rpad(part(7), 6, "0"),
    ).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, seconds)
    offset = part(8)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when((offset == "") | (offset == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    )
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), off_minutes, F.lit(0))
    return F.when(shaped, utc)


def ordered_collect(position: Column, value: Column) -> Column:
    """Aggregate that collects `value` in `position` order, NULL values kept."""
    return F.transform(F.array_sort(F.collect_list(F.struct(position.alias("p"), value.alias("v")))), lambda e: e["v"])


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
