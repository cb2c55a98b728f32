"""Applying a log of feed edits: the table-side half of the sync.

A change log row is an `upsert` or `delete` of one feed key, stamped with the
time of the edit (`change_ts`) and an arrival number (`seq`). Rows may be
delivered twice, arrive late or break the stored tables' rules. The plan here
is set-based: the whole log is deduplicated and validated, each key takes its
deciding change (highest `(change_ts, seq)`), new tag names are interned by
first appearance in `(seq, tag position)`, tag counts are recounted for every
id a change touches, and each effective change stamps its resource's version.

Every step shuffles on the feed key or on the tag id, never on the resource
alone, so a resource holding a large share of the log still spreads over all
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsync.functions.columns import code_points
from feedsync.operators.counts import affected_tags, changed_tags, refresh_tag_counts
from feedsync.operators.dictionary import encode_names, intern_names, lowest_ids, new_names
from feedsync.operators.items import MAX_AUTHOR_NAME, MAX_NAME, MAX_SLUG, MAX_URL, broken_rules
from feedsync.operators.merge import delete_feeds, insert_feeds, update_feeds, upsert_feeds
from feedsync.operators.versions import raise_versions
from feedsync.session import cut
from feedsync.schemas import CHANGE_SCHEMA, FEED_COLUMNS, KEY
from feedsync.sources.tables import QUARANTINE, Tables, update_store

UPSERT = "upsert"
DELETE = "delete"
# Order in which a key's changes apply, and first appearance of tag names.
CHANGE_ORDER = ["change_ts", "seq"]
NAME_ORDER = ["seq", "tag_pos"]
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]


def normalized_op(op) -> object:
    """The op in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def change_rules(op=None) -> list:
    """(rule, broken-condition) pairs of a change row; payload rules apply to upserts only.

    `op` is the normalised op column, computed from `op` when not given.
    """
    op = normalized_op(F.col("op")) if op is None else op
    is_upsert = op == F.lit(UPSERT)
    return [
        ("unknown_op", ~op.isin(UPSERT, DELETE) | op.isNull()),
        ("slug_missing", F.col("slug").isNull()),
        ("slug_too_long", code_points(F.col("slug")) > MAX_SLUG),
        ("name_missing", is_upsert & F.col("name").isNull()),
        ("name_too_long", is_upsert & (code_points(F.col("name")) > MAX_NAME)),
        ("youtube_url_too_long", is_upsert & (code_points(F.col("youtube_url")) > MAX_URL)),
        ("author_name_too_long", is_upsert & (code_points(F.col("author_name")) > MAX_AUTHOR_NAME)),
        ("author_url_too_long", is_upsert & (code_points(F.col("author_wikipedia_fr_url")) > MAX_URL)),
        ("null_tag", is_upsert & F.coalesce(F.exists("tag_names", lambda t: t.isNull()), F.lit(False))),
    ]


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are identical deliveries.

    Because copies are identical, a distinct over whole rows keeps one per
    seq; it aggregates with hashing and no per-column buffers.
    """
    return changes.select(*CHANGE_COLUMNS).distinct()


def with_rules(changes: DataFrame) -> DataFrame:
    """Changes with `rules`, the array of rules each row breaks.

    The op is normalised once, in its own projection, so the rules share it.
    """
    normalized = changes.withColumn("__op", normalized_op(F.col("op")))
    rules = [(label, F.coalesce(cond, F.lit(False))) for label, cond in change_rules(F.col("__op"))]
    return normalized.withColumn("rules", broken_rules(rules)).drop("__op")


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct seq and broken rule: seq, rule, resource_name, slug."""
    checked = with_rules(dedupe_changes(changes))
    return checked.select("seq", F.explode("rules").alias("rule"), "resource_name", "slug")


def valid_changes(changes: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Deduplicated changes that break no rule, with `op` normalised."""
    rows = changes if deduplicated else dedupe_changes(changes)
    checked = with_rules(rows)
    return checked.where(F.size("rules") == 0).drop("rules").withColumn("op", normalized_op(F.col("op")))


def deciding_changes(valid: DataFrame, ops: tuple = (UPSERT, DELETE)) -> DataFrame:
    """Per key, the change with the highest (change_ts, seq) among the given ops; all change columns."""
    rows = valid.where(F.col("op").isin(*ops))
    fields = [c for c in CHANGE_COLUMNS if c not in KEY]
    return (
        rows.groupBy(*KEY)
        .agg(F.max_by(F.struct(*fields), F.struct(*CHANGE_ORDER)).alias("c"))
        .select(*KEY, *[F.col(f"c.{f}").alias(f) for f in fields])
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Per key with a valid change, its deciding change: seq, change_ts and the normalised op."""
    return deciding_changes(valid_changes(changes)).select(*KEY, "seq", "change_ts", "op")


def effective_changes(valid: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Valid changes that take effect, walking each key in (change_ts, seq) order.

    An upsert always takes effect; a delete only when the key exists just
    before it: after an upsert, or at the start when the key is stored. The
    previous op of a key comes from a skew-safe ordered lookup, so a key
    holding a large share of the log is not walked by one task.
    """
    from feedsync.operators.ranking import previous_within

    # Only the keys the changes touch: the stored keys are probed with them
    # rather than deduplicated and joined whole.
    touched = valid.select(*KEY).distinct()
    stored = stored_keys.select(*KEY).join(touched, KEY, "left_semi").distinct().withColumn("__stored", F.lit(True))
    walked = previous_within(valid.select(*KEY, "seq", "change_ts", "op"), KEY, CHANGE_ORDER, "op", "__prev")
    walked = walked.join(stored, KEY, "left")
    existed = F.when(F.col("__first_in_group"), F.coalesce(F.col("__stored"), F.lit(False))).otherwise(
        F.col("__prev") == F.lit(UPSERT)
    )
    return walked.where((F.col("op") == F.lit(UPSERT)) | existed).select(*KEY, "seq", "change_ts", "op")


def incoming_rows(deciding: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Feed rows of deciding upserts, their tag names encoded in order (NULL list gives [])."""
    return encode_names(deciding, dictionary, KEY).select(*FEED_COLUMNS)


@dataclass
class ChangeRun:
    """All intermediate and final DataFrames of applying one change log to the tables."""

    changes: DataFrame
    tables: Tables

    @cached_property
    def deduplicated(self) -> DataFrame:
        return dedupe_changes(self.changes)

    @cached_property
    def violations(self) -> DataFrame:
        checked = with_rules(self.deduplicated)
        return checked.select("seq", F.explode("rules").alias("rule"), "resource_name", "slug")

    @cached_property
    def quarantined(self) -> DataFrame:
        """The change rows that break a rule, as delivered."""
        return self.deduplicated.join(self.violations.select("seq").distinct(), "seq", "left_semi")

    @cached_property
    def valid(self) -> DataFrame:
        # Read by every later step: deduplicated and checked once.
        return cut(valid_changes(self.deduplicated, deduplicated=True))

    @cached_property
    def upserts(self) -> DataFrame:
        return self.valid.where(F.col("op") == F.lit(UPSERT))

    @cached_property
    def new_tags(self) -> DataFrame:
        occurrences = self.upserts.select("seq", F.posexplode("tag_names").alias("tag_pos", "name"))
        return cut(new_names(occurrences, self.tables.tags, NAME_ORDER))

    @cached_property
    def interned(self) -> DataFrame:
        return cut(intern_names(self.tables.tags, self.new_tags))

    @cached_property
    def deciding(self) -> DataFrame:
        return cut(deciding_changes(self.valid))

    @cached_property
    def incoming(self) -> DataFrame:
        """Feed rows of keys whose deciding change is an upsert."""
        return incoming_rows(self.deciding.where(F.col("op") == F.lit(UPSERT)), self.interned)

    @cached_property
    def feeds(self) -> DataFrame:
        kept = self.tables.feeds.join(self.deciding.select(*KEY), KEY, "left_anti")
        return kept.select(*FEED_COLUMNS).unionByName(self.incoming)

    @cached_property
    def touched_ids(self) -> DataFrame:
        """Ids in the stored tags of changed keys, in the encoded tags of any valid upsert, and new ids."""
        changed_keys = self.valid.select(*KEY).distinct()
        old = self.tables.feeds.join(changed_keys, KEY, "left_semi").select(F.explode("tags").alias("id"))
        names = self.upserts.select(F.explode("tag_names").alias("name")).distinct()
        new = names.join(lowest_ids(self.interned), "name").select("id")
        return old.unionByName(new).distinct()

    @cached_property
    def dictionary(self) -> DataFrame:
        return refresh_tag_counts(self.feeds, self.interned, self.touched_ids)

    @cached_property
    def effective(self) -> DataFrame:
        return effective_changes(self.valid, self.tables.feeds)

    @cached_property
    def states(self) -> DataFrame:
        return raise_versions(self.tables.states, self.effective, "change_ts")

    def result(self) -> Tables:
        return Tables(self.feeds, self.dictionary, self.states)

    # Single-kind merges: each takes, per key, the deciding upsert among upserts only.

    @cached_property
    def latest_upserts(self) -> DataFrame:
        return cut(deciding_changes(self.valid, (UPSERT,)))

    @cached_property
    def latest_rows(self) -> DataFrame:
        """Feed rows of the latest upsert of each key."""
        return cut(incoming_rows(self.latest_upserts, self.interned))

    def upserted(self) -> DataFrame:
        return upsert_feeds(self.tables.feeds, self.latest_rows)

    def inserted(self) -> tuple[Tables, DataFrame]:
        """(tables with the new keys added, incoming rows whose key already exists and which change nothing).

        The tags of the added feeds are recounted, and their resources stamped.
        """
        feeds, clashes = insert_feeds(self.tables.feeds, self.latest_rows)
        added = self.latest_rows.join(self.tables.feeds.select(*KEY), KEY, "left_anti")
        tags = refresh_tag_counts(feeds, self.interned, added.select(F.explode("tags").alias("id")))
        stamps = self.latest_upserts.join(added.select(*KEY), KEY, "left_semi")
        return Tables(feeds, tags, raise_versions(self.tables.states, stamps, "change_ts")), clashes

    def updated(self) -> Tables:
        """Tables with stored keys replaced.

        Old and new tags are recounted where a feed's tags changed; the
        resource of every replaced feed is stamped, also if nothing changed.
        """
        feeds, applied = update_feeds(self.tables.feeds, self.latest_rows)
        replaced = self.tables.feeds.join(applied.select(*KEY), KEY, "left_semi")
        tags = refresh_tag_counts(feeds, self.interned, affected_tags(changed_tags(replaced, applied)))
        stamps = self.latest_upserts.join(applied.select(*KEY), KEY, "left_semi")
        return Tables(feeds, tags, raise_versions(self.tables.states, stamps, "change_ts"))

    def deleted(self) -> Tables:
        """Tables without the keys of valid deletes; the tags of removed feeds are recounted and their resources stamped."""
        # The first delete of a key removes it; later ones find nothing.
        deletes = self.valid.where(F.col("op") == F.lit(DELETE)).groupBy(*KEY).agg(F.min("change_ts").alias("change_ts"))
        feeds, removed = delete_feeds(self.tables.feeds, deletes)
        tags = refresh_tag_counts(feeds, self.tables.tags, removed.select(F.explode("tags").alias("id")))
        stamps = deletes.join(removed.select(*KEY), KEY, "left_semi")
        return Tables(feeds, tags, raise_versions(self.tables.states, stamps, "change_ts"))


def apply_changes(changes: DataFrame, tables: Tables) -> ChangeRun:
    """Plan the application of a change log; nothing runs until a result is used."""
    return ChangeRun(changes, tables)


def run_changes(changes: DataFrame, store: str) -> str:
    """Apply a change log to the newest tables of a store and commit the result, with the rejected rows in the set's folder."""
    def run(tables: Tables) -> tuple[Tables, dict]:
        job = apply_changes(changes, tables)
        return job.result(), {QUARANTINE: with_rules(job.deduplicated).where(F.size("rules") > 0)}

    return update_store(changes.sparkSession, store, run)


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose change_ts is earlier than the greatest change_ts of any lower seq.

    The running maximum over the whole log in seq order is computed per
    range partition of seq plus a small table of per-partition maxima, so the
    log is never funnelled through one task.
    """
    from feedsync.operators.ranking import running_max_before

    rows = dedupe_changes(changes).select("seq", "resource_name", "slug", "change_ts")
    with_max = running_max_before(rows, "seq", "change_ts", "__newest")
    late = with_max.where(F.col("change_ts") < F.col("__newest"))
    lateness = F.unix_micros(F.col("__newest").cast("timestamp")) - F.unix_micros(F.col("change_ts").cast("timestamp"))
    return late.select("seq", "resource_name", "slug", "change_ts", lateness.cast("bigint").alias("lateness_us"))


# Columns kept of every distinct delivered change row, to continue the log in later batches.
LOG_COLUMNS = ["seq", "change_ts", "op", "resource_name", "slug", "valid"]


def log_rows(checked: DataFrame) -> DataFrame:
    """The kept columns of checked change rows (see `with_rules`): op normalised, `valid` when no rule is broken."""
    return checked.select(
        "seq", "change_ts", normalized_op(F.col("op")).alias("op"), "resource_name", "slug",
        (F.size("rules") == 0).alias("valid"),
    )


@dataclass
class IncrementalChangeRun:
    """One batch of the change log applied on top of the batches applied before it.

    `history` holds the log rows (LOG_COLUMNS) of every earlier batch and
    `base_keys` the feed keys stored when the log started. A key's applied
    change is kept unless the batch brings a valid change with a higher
    (change_ts, seq), so a late change never overrides a newer one; a seq
    already in the history is a repeated delivery and is ignored.
    Effectiveness for versions is decided by walking each touched key's whole
    valid history, so a late upsert can make a later delete effective, as in
    applying the whole log at once.
    """

    changes: DataFrame
    tables: Tables
    base_keys: DataFrame
    history: DataFrame

    @cached_property
    def deduplicated(self) -> DataFrame:
        rows = dedupe_changes(self.changes)
        # Seqs of the batch already in the history, found by probing the history
        # with the batch's seqs: a small batch is the hashed side, so the growing
        # history is scanned, not shuffled.
        seen = self.history.select("seq").join(rows.select("seq"), "seq", "left_semi")
        return rows.join(seen, "seq", "left_anti")

    @cached_property
    def checked(self) -> DataFrame:
        """New distinct rows of the batch with the rules they break, computed once for the log,
        the quarantine and the valid changes."""
        return cut(with_rules(self.deduplicated))

    @cached_property
    def log(self) -> DataFrame:
        return log_rows(self.checked)

    @cached_property
    def quarantined(self) -> DataFrame:
        return self.checked.where(F.size("rules") > 0)

    @cached_property
    def valid(self) -> DataFrame:
        rows = self.checked.where(F.size("rules") == 0).drop("rules")
        return rows.withColumn("op", normalized_op(F.col("op")))

    @cached_property
    def upserts(self) -> DataFrame:
        return self.valid.where(F.col("op") == F.lit(UPSERT))

    @cached_property
    def new_tags(self) -> DataFrame:
        occurrences = self.upserts.select("seq", F.posexplode("tag_names").alias("tag_pos", "name"))
        return cut(new_names(occurrences, self.tables.tags, NAME_ORDER))

    @cached_property
    def interned(self) -> DataFrame:
        return cut(intern_names(self.tables.tags, self.new_tags))

    @cached_property
    def applying(self) -> DataFrame:
        """Deciding batch changes that are newer than the key's newest earlier valid change."""
        deciding = deciding_changes(self.valid)
        # Only the keys the batch decides need their clock from the history.
        clock = (
            self.history.where(F.col("valid"))
            .join(deciding.select(*KEY), KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.max(F.struct(*CHANGE_ORDER)).alias("__clock"))
        )
        return cut(deciding.join(clock, KEY, "left").where(
            F.col("__clock").isNull() | (F.struct(*CHANGE_ORDER) > F.col("__clock"))
        ).drop("__clock"))

    @cached_property
    def feeds(self) -> DataFrame:
        incoming = incoming_rows(self.applying.where(F.col("op") == F.lit(UPSERT)), self.interned)
        kept = self.tables.feeds.join(self.applying.select(*KEY), KEY, "left_anti")
        return kept.select(*FEED_COLUMNS).unionByName(incoming)

    @cached_property
    def touched_ids(self) -> DataFrame:
        changed_keys = self.valid.select(*KEY).distinct()
        old = self.tables.feeds.join(changed_keys, KEY, "left_semi").select(F.explode("tags").alias("id"))
        names = self.upserts.select(F.explode("tag_names").alias("name")).distinct()
        new = names.join(lowest_ids(self.interned), "name").select("id")
        return old.unionByName(new).distinct()

    @cached_property
    def dictionary(self) -> DataFrame:
        return refresh_tag_counts(self.feeds, self.interned, self.touched_ids)

    @cached_property
    def states(self) -> DataFrame:
        keys = self.valid.select(*KEY).distinct()
        earlier = self.history.where(F.col("valid")).join(keys, KEY, "left_semi").select(*KEY, *CHANGE_ORDER, "op")
        walk = earlier.unionByName(self.valid.select(*KEY, *CHANGE_ORDER, "op"))
        return raise_versions(self.tables.states, effective_changes(walk, self.base_keys), "change_ts")

    def result(self) -> Tables:
        return Tables(self.feeds, self.dictionary, self.states)


# Reference SQL (DuckDB) of the deduplicated log: rows sharing a seq are identical copies.
DEDUPED_CHANGES_SQL = """
SELECT DISTINCT * FROM feed_changes
"""
