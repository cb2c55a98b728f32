"""Document items: flattening and the data-quality rules of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.functions.columns import code_points

# Limits of the stored columns, in code points.
MAX_RESOURCE_NAME = 100
MAX_SLUG = 100
MAX_NAME = 100
MAX_URL = 2000
MAX_AUTHOR_NAME = 200

ITEM_COLUMNS = [
    "resource_name",
    "path",
    "version",
    "slug",
    "yaml_position",
    "name",
    "youtube_url",
    "description",
    "author_name",
    "author_wikipedia_fr_url",
    "tag_names",
]


def flatten_items(documents: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per item of every readable document, author lifted to columns, and the document's columns named in `keep`.

    yaml_position is the list index from 0; tag_names keeps order, repeats and
    NULL elements, and is [] when tags is missing, NULL or empty.
    """
    readable = documents.where(F.col("error").isNull())
    exploded = readable.select("resource_name", "path", "version", *keep, F.posexplode("feeds").alias("yaml_position", "item"))
    return exploded.select(
        "resource_name",
        "path",
        "version",
        F.col("item.slug").alias("slug"),
        F.col("yaml_position").cast("int").alias("yaml_position"),
        F.col("item.name").alias("name"),
        F.col("item.youtube_url").alias("youtube_url"),
        F.col("item.description").alias("description"),
        F.col("item.author.name").alias("author_name"),
        F.col("item.author.wikipedia_fr_url").alias("author_wikipedia_fr_url"),
        F.coalesce(F.col("item.tags"), F.array().cast("array<string>")).alias("tag_names"),
        *keep,
    )


def payload_rules(prefix_missing: bool = True) -> list[tuple[str, object]]:
    """(rule, broken-condition) pairs shared by document items and upsert changes."""
    return [
        ("slug_missing", F.col("slug").isNull()),
        ("slug_too_long", code_points(F.col("slug")) > MAX_SLUG),
        ("name_missing", F.col("name").isNull()),
        ("name_too_long", code_points(F.col("name")) > MAX_NAME),
        ("youtube_url_too_long", code_points(F.col("youtube_url")) > MAX_URL),
        ("author_name_too_long", code_points(F.col("author_name")) > MAX_AUTHOR_NAME),
        ("author_url_too_long", code_points(F.col("author_wikipedia_fr_url")) > MAX_URL),
        ("null_tag", F.coalesce(F.exists("tag_names", lambda t: t.isNull()), F.lit(False))),
    ]


def broken_rules(rules) -> object:
    """Array of the labels of the rules a row breaks."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules]))


def validate_items(documents: DataFrame) -> DataFrame:
    """One row per broken rule: path, yaml_position (NULL for file rules), rule, resource_name."""
    unreadable = documents.where(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("yaml_position"), F.lit("unreadable").alias("rule"), "resource_name"
    )
    long_name = documents.where(code_points(F.col("resource_name")) > MAX_RESOURCE_NAME).select(
        "path", F.lit(None).cast("int").alias("yaml_position"), F.lit("resource_name_too_long").alias("rule"), "resource_name"
    )
    items = flatten_items(documents)
    item_rules = items.select(
        "path", "yaml_position", F.explode(broken_rules(payload_rules())).alias("rule"), "resource_name"
    )
    return unreadable.unionByName(long_name).unionByName(item_rules)


def valid_documents(documents: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Documents with no error and no rule broken by any of their items."""
    if violations is None:
        violations = validate_items(documents)
    return documents.where(F.col("error").isNull()).join(violations.select("path").distinct(), "path", "left_anti")
