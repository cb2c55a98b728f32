"""Audits and reports over the stored tables and the landed files.

These answer operational questions: which cached counts are stale, which
feeds point at deleted tags, which dictionary names collide, which files are
re-sent or late, and which resources are blocked by edits in the tables.
All of them aggregate with Spark's partial (map-side) aggregation before any
shuffle, and none groups by resource alone over unbounded per-row data
except where the output itself is one row per resource.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from feedsync.functions.columns import ordered_collect
from feedsync.operators.counts import feed_counts_by_id, tag_counts
from feedsync.operators.dictionary import decode_tags, tag_edges
from feedsync.sources.documents import resource_of

# Below this many distinct values a sketch estimate is replaced by the exact count.
EXACT_BELOW = 200
# Relative standard deviation asked of the HyperLogLog++ sketches.
SKETCH_RSD = 0.01


def known_ids(tags: DataFrame) -> DataFrame:
    return tags.select("id").distinct()


def tag_index(feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """Per used dictionary id: its name, the number of feeds holding it and those feeds, sorted."""
    pairs = feeds.select("resource_name", "slug", F.explode(F.array_distinct("tags")).alias("id"))
    grouped = pairs.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("resource_name", "slug"))).alias("feeds")
    )
    named = grouped.join(tags.groupBy("id").agg(F.min("name").alias("name")), "id")
    return named.select("id", "name", F.size("feeds").cast("bigint").alias("feed_count"), "feeds")


def stale_tag_counts(feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """Dictionary ids whose cached feed_counts differs from a full recount; NULL always differs."""
    actual = feed_counts_by_id(feeds)
    joined = tags.join(actual, "id", "left").select(
        "id", "name", F.col("feed_counts").alias("cached"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("actual")
    )
    return joined.where(~F.col("cached").eqNullSafe(F.col("actual")))


def dangling_tag_refs(feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """(feed key, id, occurrences) for ids a feed holds that the dictionary lacks."""
    edges = tag_edges(feeds).join(known_ids(tags), "id", "left_anti")
    return edges.groupBy("resource_name", "slug", "id").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))


def duplicate_tag_names(tags: DataFrame) -> DataFrame:
    """Names stored under two or more ids, with those ids ascending."""
    grouped = tags.groupBy("name").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.select("name", "ids", F.size("ids").cast("int").alias("n_ids")).where(F.col("n_ids") >= 2)


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Surrounding white space removed and Unicode full case folding applied; accents kept."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def near_duplicate_tag_names(tags: DataFrame) -> DataFrame:
    """Folded names shared by dictionary rows whose exact names are not all equal."""
    folded = tags.select("id", "name", fold_name(F.col("name")).alias("folded"))
    grouped = folded.groupBy("folded").agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("name")).alias("names"),
    )
    return grouped.where((F.size("ids") >= 2) & (F.size("names") >= 2)).select("folded", "ids", "names")


def empty_resources(feeds: DataFrame, states: DataFrame) -> DataFrame:
    """State rows of resources without any feed."""
    return states.join(feeds.select("resource_name").distinct(), "resource_name", "left_anti").select(
        "resource_name", "version_datetime"
    )


def resource_summary(feeds: DataFrame, states: DataFrame) -> DataFrame:
    """Per resource: feeds, tag references, distinct ids, tagless feeds and stored version."""
    size = F.coalesce(F.size("tags"), F.lit(0))
    size = F.when(size < 0, F.lit(0)).otherwise(size)
    per_resource = feeds.groupBy("resource_name").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.sum(size).cast("bigint").alias("n_tag_refs"),
        F.sum(F.when(size == 0, 1).otherwise(0)).cast("bigint").alias("n_tagless"),
    )
    distinct_ids = (
        tag_edges(feeds).select("resource_name", "id").distinct().groupBy("resource_name").agg(
            F.count(F.lit(1)).alias("n_distinct_tags")
        )
    )
    joined = per_resource.join(distinct_ids, "resource_name", "left").join(states, "resource_name", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "resource_name",
        F.coalesce("n_feeds", zero).cast("bigint").alias("n_feeds"),
        F.coalesce("n_tag_refs", zero).cast("bigint").alias("n_tag_refs"),
        F.coalesce("n_distinct_tags", zero).cast("bigint").alias("n_distinct_tags"),
        F.coalesce("n_tagless", zero).cast("bigint").alias("n_tagless"),
        "version_datetime",
    )


def top_tags_per_resource(feeds: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """Per resource, the k known ids held by most of its feeds, ties to the lower id."""
    held = feeds.select("resource_name", F.explode(F.array_distinct("tags")).alias("id"))
    known = held.join(known_ids(tags), "id", "left_semi")
    counted = known.groupBy("resource_name", "id").agg(F.count(F.lit(1)).alias("feed_count"))
    ranked = counted.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("resource_name").orderBy(F.desc("feed_count"), F.asc("id"))),
    ).where(F.col("rank") <= k)
    names = tags.groupBy("id").agg(F.min("name").alias("name"))
    return ranked.join(names, "id").select(
        "resource_name", F.col("rank").cast("int").alias("rank"), "id", "name", F.col("feed_count").cast("bigint")
    )


def position_ties(feeds: DataFrame) -> DataFrame:
    """Positions held by several feeds of one resource (NULL is one group), with their slugs."""
    grouped = feeds.groupBy("resource_name", "yaml_position").agg(F.sort_array(F.collect_list("slug")).alias("slugs"))
    return grouped.select("resource_name", "yaml_position", "slugs", F.size("slugs").cast("int").alias("n")).where(
        F.col("n") >= 2
    )


def approx_tag_feed_counts(feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """Feeds per used dictionary id, as a double.

    Each feed is one row, so after `array_distinct` a partial-aggregated row
    count per id is already the number of distinct feeds: no sketch is needed
    to be fast, and the figure is exact for every id.
    """
    held = feed_counts_by_id(feeds).join(known_ids(tags), "id", "left_semi")
    names = tags.groupBy("id").agg(F.min("name").alias("name"))
    return held.join(names, "id").select("id", "name", F.col("n").cast("double").alias("approx_feed_count"))


def approx_distinct_tags_per_resource(feeds: DataFrame) -> DataFrame:
    """Estimated distinct ids per resource: a HyperLogLog++ sketch, exact below EXACT_BELOW.

    The sketch merges per task, so a resource holding a large share of the
    feeds costs one fixed-size sketch per task instead of a shuffle of its
    distinct ids. Resources whose estimate is small are recounted exactly,
    which only touches their own (few) tag references.
    """
    edges = feeds.select("resource_name", F.explode("tags").alias("id"))
    sketch = edges.groupBy("resource_name").agg(F.approx_count_distinct("id", SKETCH_RSD).alias("estimate"))
    small = sketch.where(F.col("estimate") < EXACT_BELOW).select("resource_name")
    exact = (
        edges.join(small, "resource_name", "left_semi")
        .distinct()
        .groupBy("resource_name")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    resources = feeds.select("resource_name").distinct()
    joined = resources.join(sketch, "resource_name", "left").join(exact, "resource_name", "left")
    value = F.when(F.col("estimate") < EXACT_BELOW, F.coalesce("exact", F.lit(0))).otherwise(F.col("estimate"))
    return joined.select("resource_name", F.coalesce(value, F.lit(0)).cast("double").alias("approx_distinct_tags"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose content equals, byte for byte, that of an earlier-landed file.

    Files are grouped by a SHA-256 digest and length rather than by their
    text, so only digests are shuffled; the content of each candidate is then
    compared with that of the first file to confirm the match.
    """
    digest = files.select(
        "path", "modified_at", F.sha2(F.col("content"), 256).alias("digest"), F.col("size_bytes").alias("size")
    )
    first = digest.groupBy("digest", "size").agg(F.min(F.struct("modified_at", "path")).alias("first"))
    later = digest.join(first, ["digest", "size"]).where(F.col("path") != F.col("first.path")).select(
        "path", F.col("first.path").alias("first_path")
    )
    texts = files.select("path", "content")
    confirmed = (
        later.join(texts, "path")
        .join(texts.select(F.col("path").alias("first_path"), F.col("content").alias("first_content")), "first_path")
        .where(F.col("content") == F.col("first_content"))
    )
    return confirmed.select("path", resource_of(F.col("path")).alias("resource_name"), "first_path")


def _landed(files: DataFrame, valid_docs: DataFrame) -> DataFrame:
    return valid_docs.select("path", "resource_name", "version").join(files.select("path", "modified_at"), "path")


def late_documents(files: DataFrame, valid_docs: DataFrame) -> DataFrame:
    """Valid documents that landed after a strictly newer valid document of their resource."""
    from feedsync.operators.ranking import running_max_within

    landed = _landed(files, valid_docs)
    with_newest = running_max_within(landed, ["resource_name"], ["modified_at", "path"], F.col("version"), "newer_version")
    return with_newest.where(F.col("newer_version") > F.col("version")).select(
        "path", "resource_name", "version", "modified_at", "newer_version"
    )


def latest_document_per_resource(files: DataFrame, valid_docs: DataFrame) -> DataFrame:
    """Per resource with a valid document: the newest one, valid and total file counts."""
    landed = _landed(files, valid_docs)
    latest = landed.groupBy("resource_name").agg(
        F.max_by(F.struct("path", "version"), F.struct("version", "modified_at", "path")).alias("latest"),
        F.count(F.lit(1)).alias("n_valid"),
    )
    all_files = files.select(resource_of(F.col("path")).alias("resource_name")).groupBy("resource_name").agg(
        F.count(F.lit(1)).alias("n_files")
    )
    return latest.join(all_files, "resource_name", "left").select(
        "resource_name", "latest.path", "latest.version", "n_valid", "n_files"
    )


def _micros(ts):
    return F.unix_micros(ts.cast("timestamp"))


def pending_conflicts(latest: DataFrame, states: DataFrame) -> DataFrame:
    """Resources whose newest valid document is older than the stored version."""
    joined = latest.join(states, "resource_name").where(F.col("version_datetime") > F.col("version"))
    return joined.select(
        "resource_name",
        "path",
        "version",
        F.col("version_datetime").alias("stored_version"),
        (_micros(F.col("version_datetime")) - _micros(F.col("version"))).cast("bigint").alias("gap_us"),
    )


# Columns compared by table_drift, in alphabetical order.
DRIFT_COLUMNS = ["author_name", "author_wikipedia_fr_url", "description", "name", "tag_names", "youtube_url"]


def table_drift(latest: DataFrame, flat_items: DataFrame, feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """Stored feeds that differ from the newest valid document of their resource, with the differing columns."""
    listed = flat_items.join(latest.select("path"), "path", "left_semi")
    fields = [c for c in DRIFT_COLUMNS]
    item = listed.groupBy("resource_name", "slug").agg(
        F.max_by(F.struct(*fields), F.col("yaml_position")).alias("doc")
    )
    stored = decode_tags(feeds, tags).select("resource_name", "slug", F.struct(*fields).alias("row"))
    joined = stored.join(item, ["resource_name", "slug"])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"doc.{c}")), F.lit(c)) for c in DRIFT_COLUMNS])
    )
    return joined.select("resource_name", "slug", differing.alias("differing")).where(F.size("differing") > 0)


def ordered_tag_names(feeds: DataFrame, tags: DataFrame) -> DataFrame:
    """Helper view: key and decoded names, kept for callers that compare exports."""
    edges = tag_edges(feeds).join(tags.select("id", "name"), "id", "left")
    return edges.groupBy("resource_name", "slug").agg(ordered_collect(F.col("pos"), F.col("name")).alias("tag_names"))


__all__ = [
    "approx_distinct_tags_per_resource",
    "approx_tag_feed_counts",
    "dangling_tag_refs",
    "duplicate_files",
    "duplicate_tag_names",
    "empty_resources",
    "late_documents",
    "latest_document_per_resource",
    "near_duplicate_tag_names",
    "pending_conflicts",
    "position_ties",
    "resource_summary",
    "stale_tag_counts",
    "table_drift",
    "tag_counts",
    "tag_index",
    "top_tags_per_resource",
]


# Reference SQL (DuckDB) of the audits, over tables named as stored.
STALE_TAG_COUNTS_SQL = """
WITH actual AS (
    SELECT id, COUNT(*) AS n
    FROM (SELECT DISTINCT resource_name, slug, id
          FROM (SELECT resource_name, slug, UNNEST(tags) AS id FROM feed_rows))
    GROUP BY id
)
SELECT t.id, t.name, t.feed_counts AS cached, COALESCE(a.n, 0) AS actual
FROM feed_tags t LEFT JOIN actual a ON a.id = t.id
WHERE t.feed_counts IS DISTINCT FROM COALESCE(a.n, 0)
"""

DANGLING_TAG_REFS_SQL = """
SELECT resource_name, slug, id, CAST(COUNT(*) AS INTEGER) AS occurrences
FROM (SELECT resource_name, slug, UNNEST(tags) AS id FROM feed_rows)
WHERE id NOT IN (SELECT id FROM feed_tags)
GROUP BY resource_name, slug, id
"""

DUPLICATE_TAG_NAMES_SQL = """
SELECT name, list_sort(list(id)) AS ids, CAST(COUNT(*) AS INTEGER) AS n_ids
FROM feed_tags GROUP BY name HAVING COUNT(*) >= 2
"""

EMPTY_RESOURCES_SQL = """
SELECT resource_name, version_datetime FROM resource_states
WHERE resource_name NOT IN (SELECT resource_name FROM feed_rows)
"""

RESOURCE_SUMMARY_SQL = """
WITH per AS (
    SELECT resource_name, COUNT(*) AS n_feeds,
           SUM(COALESCE(len(tags), 0)) AS n_tag_refs,
           SUM(CASE WHEN COALESCE(len(tags), 0) = 0 THEN 1 ELSE 0 END) AS n_tagless
    FROM feed_rows GROUP BY resource_name
), d AS (
    SELECT resource_name, COUNT(DISTINCT id) AS n_distinct_tags
    FROM (SELECT resource_name, UNNEST(tags) AS id FROM feed_rows) GROUP BY resource_name
), names AS (
    SELECT resource_name FROM feed_rows UNION SELECT resource_name FROM resource_states
)
SELECT n.resource_name,
       COALESCE(p.n_feeds, 0) AS n_feeds, COALESCE(p.n_tag_refs, 0) AS n_tag_refs,
       COALESCE(d.n_distinct_tags, 0) AS n_distinct_tags, COALESCE(p.n_tagless, 0) AS n_tagless,
       s.version_datetime
FROM names n
LEFT JOIN per p ON p.resource_name = n.resource_name
LEFT JOIN d ON d.resource_name = n.resource_name
LEFT JOIN resource_states s ON s.resource_name = n.resource_name
"""

TOP_TAGS_PER_RESOURCE_SQL = """
WITH held AS (
    SELECT DISTINCT resource_name, slug, id
    FROM (SELECT resource_name, slug, UNNEST(tags) AS id FROM feed_rows)
    WHERE id IN (SELECT id FROM feed_tags)
), counted AS (
    SELECT resource_name, id, COUNT(*) AS feed_count FROM held GROUP BY resource_name, id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY resource_name ORDER BY feed_count DESC, id) AS rank FROM counted
)
SELECT r.resource_name, CAST(r.rank AS INTEGER) AS rank, r.id, t.name, r.feed_count
FROM ranked r JOIN feed_tags t ON t.id = r.id
WHERE r.rank <= 3
"""

POSITION_TIES_SQL = """
SELECT resource_name, yaml_position, list_sort(list(slug)) AS slugs, CAST(COUNT(*) AS INTEGER) AS n
FROM feed_rows GROUP BY resource_name, yaml_position HAVING COUNT(*) >= 2
"""
