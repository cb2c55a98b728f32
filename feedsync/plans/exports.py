"""Table to document sync: rebuild each resource's YAML document from the tables.

Each feed is rendered to its text fragment with column expressions only (no
Python), and a resource's fragments are joined in document order, by
`yaml_position` with NULLs last and then slug, under a version header.

Two styles exist. `plain` is the historical layout: values are printed as
they are, a description as a `|` block, NULL as nothing; a colon, hash or
leading space in a value can change what a reader sees. `quoted` writes
every scalar as a double-quoted string (NULL as `~`) so that every value,
whatever its characters, reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.dictionary import feeds_with_tag_names
from feedsync.operators.ranking import number_within
from feedsync.session import cut
from feedsync.sources.tables import Tables

PLAIN = "plain"
QUOTED = "quoted"

# Characters that a YAML reader refuses unescaped or treats as line breaks
# inside a quoted scalar, beyond the controls JSON already escapes: DEL, the
# C1 controls, the line and paragraph separators and the two non-characters.
YAML_UNSAFE = [0x7F, *range(0x80, 0xA0), 0x2028, 0x2029, 0xFFFE, 0xFFFF]

# Leading and trailing white space removed from an assembled document.
EDGE_SPACE = r"^(?U)\s+|(?U)\s+$"


def version_text(ts) -> object:
    """yyyy-MM-dd HH:mm:ss, plus a dot and six digits when the fraction is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), fraction))


def _text(c) -> object:
    return F.coalesce(c, F.lit(""))


def _yaml_safe(text) -> object:
    for code in YAML_UNSAFE:
        text = F.replace(text, F.lit(chr(code)), F.lit("\\u%04x" % code))
    return text


def quoted(c) -> object:
    """A double-quoted YAML scalar holding exactly `c`; `null` when `c` is NULL."""
    # A one-element JSON array holds the JSON string (or null); its brackets are removed.
    return _yaml_safe(F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", ""))


def fragment(style: str = PLAIN) -> object:
    """Text of one feed of the read view: nine lines, each ending in a line break."""
    if style == PLAIN:
        values = {
            "slug": _text(F.col("slug")),
            "name": _text(F.col("name")),
            "youtube_url": _text(F.col("youtube_url")),
            "author_name": _text(F.col("author_name")),
            "author_url": _text(F.col("author_wikipedia_fr_url")),
            "tags": F.concat(F.lit("["), F.array_join("tag_names", ", ", ""), F.lit("]")),
            "description": F.concat(F.lit("|\n      "), F.replace(_text(F.col("description")), F.lit("\n"), F.lit("\n      "))),
        }
    elif style == QUOTED:
        values = {
            "slug": quoted(F.col("slug")),
            "name": quoted(F.col("name")),
            "youtube_url": quoted(F.col("youtube_url")),
            "author_name": quoted(F.col("author_name")),
            "author_url": quoted(F.col("author_wikipedia_fr_url")),
            "tags": _yaml_safe(F.to_json(F.col("tag_names"))),
            "description": quoted(F.col("description")),
        }
    else:
        raise ValueError(f"unknown style {style!r}; use {PLAIN!r} or {QUOTED!r}")
    return F.concat(
        F.lit("  - slug: "), values["slug"], F.lit("\n"),
        F.lit("    name: "), values["name"], F.lit("\n"),
        F.lit("    youtube_url: "), values["youtube_url"], F.lit("\n"),
        F.lit("    author:\n"),
        F.lit("      name: "), values["author_name"], F.lit("\n"),
        F.lit("      wikipedia_fr_url: "), values["author_url"], F.lit("\n"),
        F.lit("    tags: "), values["tags"], F.lit("\n"),
        F.lit("    description: "), values["description"], F.lit("\n"),
    )


def render_items(tables: Tables, style: str = PLAIN) -> DataFrame:
    """One fragment per stored feed: resource_name, slug, yaml_position, fragment."""
    view = feeds_with_tag_names(tables.feeds, tables.tags)
    return view.select("resource_name", "slug", "yaml_position", fragment(style).alias("fragment"))


def header(style: str = PLAIN) -> object:
    """`version: V` and `feeds:` lines of a state row."""
    return F.concat(F.lit("version: "), version_text(F.col("version_datetime")), F.lit("\nfeeds:"))


def assemble_documents(fragments: DataFrame, states: DataFrame, style: str = PLAIN) -> DataFrame:
    """One document per resource with a state row: header, then its fragments in document order.

    Fragments are joined by one ordered string aggregate per resource;
    resources without fragments give `feeds: []`.
    """
    body = fragments.groupBy("resource_name").agg(
        F.expr("listagg(fragment, '') WITHIN GROUP (ORDER BY yaml_position ASC NULLS LAST, slug ASC)").alias("__body")
    )
    joined = states.join(body, "resource_name", "left")
    document = F.when(
        F.col("__body").isNull(), F.concat(header(style), F.lit(" []"))
    ).otherwise(F.concat(header(style), F.lit("\n"), F.col("__body")))
    return joined.select("resource_name", F.regexp_replace(document, EDGE_SPACE, "").alias("value"))


def export_documents(tables: Tables, style: str = PLAIN) -> DataFrame:
    """(resource_name, value): each resource with a stored version rebuilt as one document."""
    return assemble_documents(render_items(tables, style), tables.states, style)


def export_parts(tables: Tables, size: int = 100) -> DataFrame:
    """Each resource with a stored version as numbered texts of at most `size` feeds: resource_name, part_no, n_feeds, value.

    Joined in the order of `part_no`, the values form one lossless document, so
    a resource of any size is exported without a text that holds all of it.
    """
    fragments = render_items(tables, QUOTED).join(tables.states.select("resource_name"), "resource_name", "left_semi")
    keyed = fragments.withColumn("__missing", F.col("yaml_position").isNull())
    ordered = number_within(keyed, ["resource_name"], ["__missing", "yaml_position", "slug"], "__place")
    parts = ordered.withColumn("part_no", F.expr(f"cast((__place - 1) div {size} + 1 as int)")).groupBy("resource_name", "part_no").agg(
        F.count("*").cast("int").alias("n_feeds"), F.expr("listagg(fragment, '') WITHIN GROUP (ORDER BY __place)").alias("__body"))
    first = F.col("part_no") == 1
    return tables.states.join(parts, "resource_name", "left").select(
        "resource_name", F.coalesce("part_no", F.lit(1)).alias("part_no"), F.coalesce("n_feeds", F.lit(0)).alias("n_feeds"),
        F.when(F.col("part_no").isNull(), F.concat(header(QUOTED), F.lit(" []\n")))
        .when(first, F.concat(header(QUOTED), F.lit("\n"), F.col("__body"))).otherwise(F.col("__body")).alias("value"))


def feeds_without_state(tables: Tables) -> DataFrame:
    """(resource_name, n_feeds) of resources that have feeds but no stored version."""
    counts = tables.feeds.groupBy("resource_name").agg(F.count(F.lit(1)).alias("n_feeds"))
    return counts.join(tables.states.select("resource_name"), "resource_name", "left_anti")


def write_documents(tables: Tables, output: str, style: str = QUOTED, strict: bool = False) -> DataFrame:
    """Write one text file per resource under `<output>/resource_name=<name>/`; return the refused resources.

    A resource's lines are streamed in document order by one task, header
    first, so no document is ever held as a single value: the file is the
    header line followed by each fragment. Resources that have feeds but no
    stored version are refused: they are not written, and all of them are
    returned as `feeds_without_state` gives them. With `strict`, a refused
    resource is an error before anything is written.
    """
    refused = feeds_without_state(tables)
    if strict and (first := refused.orderBy("resource_name").first()):
        raise ValueError(f"resources with feeds but no stored version cannot be exported, {first['resource_name']} among them")
    heads = tables.states.select(
        "resource_name",
        F.lit(0).alias("__part"),
        F.lit(None).cast("int").alias("yaml_position"),
        F.lit(None).cast("string").alias("slug"),
        header(style).alias("__line"),
    )
    has_feeds = tables.feeds.select("resource_name").distinct().withColumn("__has", F.lit(True))
    heads = heads.join(has_feeds, "resource_name", "left").select(
        "resource_name",
        "__part",
        "yaml_position",
        "slug",
        F.when(F.col("__has"), F.col("__line")).otherwise(F.concat(F.col("__line"), F.lit(" []"))).alias("__line"),
    )
    body = render_items(tables, style).join(tables.states.select("resource_name"), "resource_name", "left_semi").select(
        "resource_name",
        F.lit(1).alias("__part"),
        "yaml_position",
        "slug",
        F.regexp_replace("fragment", r"\n$", "").alias("__line"),
    )
    lines = heads.unionByName(body).repartition("resource_name").sortWithinPartitions(
        "resource_name", "__part", F.asc_nulls_last("yaml_position"), "slug"
    )
    lines.select("resource_name", F.col("__line").alias("value")).write.mode("errorifexists").partitionBy(
        "resource_name"
    ).text(output)
    return refused


def moved_resources(before: DataFrame, after: DataFrame) -> DataFrame:
    """Resources whose stored version rose, or that gained a version row."""
    old = before.select("resource_name", F.col("version_datetime").alias("__before"))
    joined = after.join(old, "resource_name", "left")
    moved = F.col("__before").isNull() | (F.col("version_datetime") > F.col("__before"))
    return joined.where(moved).select("resource_name")


def export_changed(before_states: DataFrame, after: Tables, style: str = PLAIN) -> DataFrame:
    """Documents of the resources whose version moved between `before_states` and `after`."""
    return export_documents(after.of_resources(moved_resources(before_states, after.states)), style)


def sync_round_trip(tables: Tables) -> DataFrame:
    """Export every resource losslessly, read the export back as the import would, and report what changed.

    A quoted export is its header followed by one self-contained list item per
    feed, and no YAML key or rule spans two items, so reading the document
    equals reading each item under the header on its own. Each feed is
    therefore read back as its own small document, in parallel, and no
    resource's whole document passes through one task. A resource is
    `invalid` when any of its items is unreadable or breaks a rule, else
    gated against its stored version like any landed document.
    changed_feeds counts, for accepted resources, the feeds whose payload or
    tag names read back differ from the stored ones (NULL tags as []); a
    re-import would write exactly the values read back, names encoding to
    ids that decode to the same names.
    """
    from feedsync.operators.dictionary import decode_tags
    from feedsync.operators.items import flatten_items, validate_items
    from feedsync.operators.versions import gate_status
    from feedsync.sources.documents import read_documents

    states = tables.states
    heads = states.select("resource_name", header(QUOTED).alias("__head"))
    fragments = render_items(tables, QUOTED).join(heads, "resource_name")
    per_feed = fragments.select(
        F.concat(
            F.lit("export/resource_name="), F.col("resource_name"), F.lit("/"), F.sha2(F.col("slug"), 256), F.lit(".yaml")
        ).alias("path"),
        F.concat(F.col("__head"), F.lit("\n"), F.col("fragment")).alias("content"),
    )
    headers = heads.select(
        F.concat(F.lit("export/resource_name="), F.col("resource_name"), F.lit("/header.yaml")).alias("path"),
        F.concat(F.col("__head"), F.lit(" []")).alias("content"),
    )
    # Saved, since reading is the costly part and every step below looks at the documents again.
    documents = cut(read_documents(per_feed.unionByName(headers)))
    broken = (
        validate_items(documents)
        .select("resource_name")
        .distinct()
        .withColumn("__broken", F.lit(True))
    )
    read_version = documents.where(F.col("path").endswith("/header.yaml")).select("resource_name", "version")
    status = (
        states.join(read_version, "resource_name", "left")
        .join(broken, "resource_name", "left")
        .select(
            "resource_name",
            F.when(F.col("__broken") | F.col("version").isNull(), F.lit("invalid"))
            .otherwise(gate_status(F.col("version_datetime"), F.col("version")))
            .alias("status"),
        )
    )
    compared = ["name", "youtube_url", "description", "author_name", "author_wikipedia_fr_url", "tag_names"]
    items = flatten_items(documents).select("resource_name", "slug", F.struct(*compared).alias("__after"))
    stored = decode_tags(tables.feeds, tables.tags).select("resource_name", "slug", F.struct(*compared).alias("__before"))
    accepted = status.where(F.col("status") == "accepted").select("resource_name")
    differing = (
        stored.join(accepted, "resource_name", "left_semi")
        .join(items, ["resource_name", "slug"], "full")
        .where(~F.col("__before").eqNullSafe(F.col("__after")))
        .groupBy("resource_name")
        .agg(F.count(F.lit(1)).alias("__changed"))
        .join(accepted, "resource_name", "left_semi")
    )
    return status.join(differing, "resource_name", "left").select(
        "resource_name", "status", F.coalesce("__changed", F.lit(0)).cast("bigint").alias("changed_feeds")
    )


# Reference SQL (DuckDB) of the resources export refuses, over tables named as stored.
FEEDS_WITHOUT_STATE_SQL = """
SELECT resource_name, COUNT(*) AS n_feeds
FROM feed_rows
WHERE resource_name NOT IN (SELECT resource_name FROM resource_states)
GROUP BY resource_name
"""
