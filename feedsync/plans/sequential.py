"""Document import in landing order, each file judged against the version current when it lands.

This is the semantics of a continuous import: files are applied one by one in
`(modified_at, path)` order, and a file is refused when an earlier accepted
file of its resource already carries a newer version. Applying a batch of
files one by one is computed here as one set-based plan:

* the version current before a valid file is the greater of the stored
  version and the running maximum of the versions of the valid files of its
  resource that landed before it (a refused file never exceeds the current
  version, so counting it changes nothing);
* a key takes its item from the last accepted file that lists it (the
  highest position within that file);
* new tag names get ids by first appearance in (modified_at, path,
  yaml_position, tag position);
* a tag id is touched when some file application changes a feed's tags
  from or to an array holding it, found by comparing each key's successive
  listings with a per-key window.

The same plan serves a whole table at once and each micro-batch of a stream,
so results do not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.counts import refresh_tag_counts
from feedsync.operators.dictionary import encode_names, intern_names, new_names
from feedsync.operators.items import flatten_items, validate_items
from feedsync.operators.merge import upsert_feeds
from feedsync.operators.ranking import previous_within, running_max_within
from feedsync.operators.versions import raise_versions
from feedsync.session import cut
from feedsync.schemas import FEED_COLUMNS, KEY
from feedsync.sources.documents import read_documents
from feedsync.sources.tables import Tables

LANDING_ORDER = ["modified_at", "path"]
NAME_ORDER = ["modified_at", "path", "yaml_position", "tag_pos"]


@dataclass
class LandingOrderImport:
    """All intermediate and final DataFrames of importing files one by one in landing order."""

    files: DataFrame
    tables: Tables

    @cached_property
    def documents(self) -> DataFrame:
        return cut(read_documents(self.files, keep=("modified_at",)))

    @cached_property
    def violations(self) -> DataFrame:
        return validate_items(self.documents.drop("modified_at"))

    @cached_property
    def decisions(self) -> DataFrame:
        """path, resource_name, version, current_version, status (accepted, conflict or invalid)."""
        bad = self.violations.select("path").distinct().withColumn("__bad", F.lit(True))
        docs = self.documents.select("path", "resource_name", "version", "modified_at").join(bad, "path", "left")
        valid = F.col("__bad").isNull()
        # Invalid files carry no version into the running maximum.
        with_max = running_max_within(
            docs, ["resource_name"], LANDING_ORDER, F.when(valid, F.col("version")), "__earlier"
        )
        stored = self.tables.states.select("resource_name", F.col("version_datetime").alias("__stored"))
        current = F.greatest(F.col("__stored"), F.col("__earlier"))
        status = (
            F.when(~valid, F.lit("invalid"))
            .when(current.isNull() | (current <= F.col("version")), F.lit("accepted"))
            .otherwise(F.lit("conflict"))
        )
        return cut(
            with_max.join(stored, "resource_name", "left").select(
                "path", "resource_name", "version", current.alias("current_version"), status.alias("status"), "modified_at"
            )
        )

    @cached_property
    def accepted(self) -> DataFrame:
        ok = self.decisions.where(F.col("status") == "accepted").select("path")
        return self.documents.join(ok, "path", "left_semi")

    @cached_property
    def items(self) -> DataFrame:
        flat = flatten_items(self.accepted.drop("modified_at"))
        return flat.join(self.accepted.select("path", "modified_at"), "path")

    @cached_property
    def new_tags(self) -> DataFrame:
        occurrences = self.items.select(*NAME_ORDER[:-1], F.posexplode("tag_names").alias("tag_pos", "name"))
        return cut(new_names(occurrences, self.tables.tags, NAME_ORDER))

    @cached_property
    def interned(self) -> DataFrame:
        return cut(intern_names(self.tables.tags, self.new_tags))

    @cached_property
    def listings(self) -> DataFrame:
        """Per key and accepted file listing it, the last listing's row with tags encoded."""
        fields = [c for c in self.items.columns if c not in (*KEY, "path", "modified_at")]
        last = self.items.groupBy(*KEY, "path", "modified_at").agg(
            F.max_by(F.struct(*fields), F.col("yaml_position")).alias("w")
        ).select(*KEY, "path", "modified_at", "w.*")
        return cut(encode_names(last, self.interned, [*KEY, "path"]))

    @cached_property
    def incoming(self) -> DataFrame:
        """One feed row per listed key: its listing in the last accepted file."""
        rows = self.listings.select(*KEY, F.struct(*LANDING_ORDER).alias("__at"), F.struct(*FEED_COLUMNS).alias("r"))
        return rows.groupBy(*KEY).agg(F.max_by("r", "__at").alias("r")).select("r.*")

    @cached_property
    def feeds(self) -> DataFrame:
        return upsert_feeds(self.tables.feeds, self.incoming)

    @cached_property
    def touched_ids(self) -> DataFrame:
        """Ids on either side of every tag change a file application makes, plus new ids."""
        listed = self.listings.select(*KEY, F.lit(1).alias("__step"), *LANDING_ORDER, "tags")
        stored = self.tables.feeds.join(listed.select(*KEY).distinct(), KEY, "left_semi").select(
            *KEY,
            F.lit(0).alias("__step"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"),
            F.lit(None).cast("string").alias("path"),
            "tags",
        )
        steps = previous_within(stored.unionByName(listed), KEY, ["__step", *LANDING_ORDER], "tags", "__prev")
        changed = steps.where(
            (F.col("__step") == 1) & (F.col("__first_in_group") | ~F.col("__prev").eqNullSafe(F.col("tags")))
        )
        sides = changed.select(F.explode(F.concat(F.coalesce("__prev", F.array()), F.coalesce("tags", F.array()))).alias("id"))
        new_ids = self.interned.join(self.new_tags.select("name"), "name", "left_semi").select("id")
        return sides.unionByName(new_ids).distinct()

    @cached_property
    def dictionary(self) -> DataFrame:
        return refresh_tag_counts(self.feeds, self.interned, self.touched_ids)

    @cached_property
    def states(self) -> DataFrame:
        return raise_versions(self.tables.states, self.accepted.select("resource_name", "version"), "version")

    def result(self) -> Tables:
        return Tables(self.feeds, self.dictionary, self.states)


def import_in_landing_order(files: DataFrame, tables: Tables) -> LandingOrderImport:
    """Plan the one-by-one import of landed files; nothing runs until a result is used."""
    return LandingOrderImport(files, tables)
