"""Import of the newest documents that keeps table edits: a three-way merge, column by column.

Per resource, the newest valid document is compared with the stored feeds, and
both with the document of the version before, their common ancestor. A value
that only one side changed since then is taken from that side. Where both
changed it in different ways, the newer side decides and the column is named
as a clash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.operators.counts import refresh_tag_counts
from feedsync.operators.dictionary import decode_tags, encode_names, intern_names, new_names
from feedsync.operators.items import flatten_items, valid_documents, validate_items
from feedsync.operators.versions import raise_versions
from feedsync.plans.history import CONTENT_COLUMNS, STATE_COLUMNS, differing_columns, state
from feedsync.plans.imports import spread_small_input
from feedsync.schemas import FEED_COLUMNS, KEY
from feedsync.session import cut
from feedsync.sources.documents import read_documents
from feedsync.sources.tables import VIOLATIONS, Tables, update_store

# What a merge keeps beside the tables of its set: feeds with columns that both sides had changed.
CLASHES = "_clashes"

# The three states of a feed that meet in a merge, as columns.
SIDES = ["stored", "new", "base"]


def _clashes(name: str) -> Column:
    """Whether both sides have a value of their own, or differ without a common ancestor."""
    stored, new, base = map(F.col, SIDES)
    apart = ~stored[name].eqNullSafe(new[name])
    return apart & (base.isNull() | ~(stored[name].eqNullSafe(base[name]) | new[name].eqNullSafe(base[name])))


def _merged(name: str) -> Column:
    """The value of a column after the merge; `newer` tells whether the document is the newer side."""
    stored, new, base = map(F.col, SIDES)
    newest = F.when(F.col("newer"), new[name]).otherwise(stored[name])
    one_side = F.when(stored[name].eqNullSafe(base[name]), new[name]).otherwise(stored[name])
    both = newest if name == "yaml_position" else F.when(_clashes(name), newest).when(base.isNull(), stored[name]).otherwise(one_side)
    return F.when(new.isNull(), stored[name]).when(stored.isNull(), new[name]).otherwise(both)


@dataclass
class EditMerge:
    """All results of merging landed files (with `modified_at`) into the tables."""

    files: DataFrame
    tables: Tables

    @cached_property
    def documents(self) -> DataFrame:
        return cut(read_documents(spread_small_input(self.files), keep=("modified_at",)))

    @cached_property
    def violations(self) -> DataFrame:
        return cut(validate_items(self.documents))

    @cached_property
    def resources(self) -> DataFrame:
        """Per resource with a valid document: paths of the newest and of the one before, its version, and whether it is the newer side.

        Documents rank by (version, modified_at, path); the one before has a
        lower version, and may be missing.
        """
        place = F.struct("version", "modified_at", "path")
        ranked = valid_documents(self.documents, self.violations).select("resource_name", place.alias("place"))
        newest = ranked.groupBy("resource_name").agg(F.max("place").alias("new"))
        lower = ranked.join(newest, "resource_name").where(F.col("place.version") < F.col("new.version"))
        before = lower.groupBy("resource_name").agg(F.max("place").alias("base"))
        known = newest.join(before, "resource_name", "left").join(self.tables.states, "resource_name", "left")
        newer = F.coalesce(F.col("version_datetime") <= F.col("new.version"), F.lit(True))
        return cut(known.select("resource_name", F.col("new.path").alias("new_path"), F.col("base.path").alias("base_path"),
                                F.col("new.version").alias("version"), newer.alias("newer")))

    @cached_property
    def listed(self) -> DataFrame:
        """Per key, the state in the newest document (`new`) and in the one before (`base`); a slug listed twice counts as its last item."""
        sides = self.resources.select(F.explode(F.array(F.struct(F.col("new_path").alias("path"), F.lit(True).alias("is_new")),
                                                        F.struct(F.col("base_path").alias("path"), F.lit(False).alias("is_new")))).alias("s")).select("s.*")
        items = flatten_items(self.documents.join(sides, "path", "left_semi")).join(sides, "path")
        last = lambda side: F.max_by(F.when(side, state()), F.when(side, F.col("yaml_position")))
        return items.groupBy(*KEY).agg(last(F.col("is_new")).alias("new"), last(~F.col("is_new")).alias("base"))

    @cached_property
    def merged(self) -> DataFrame:
        """Every feed afterwards with its tag names and `clashes`; `tags` holds the stored ids and `as_stored` tells whether they still apply."""
        feeds = decode_tags(self.tables.feeds, self.tables.tags).select(*KEY, state().alias("stored"), "tags")
        sides = feeds.join(self.listed, KEY, "full").join(self.resources.select("resource_name", "newer"), "resource_name", "left")
        stored, new, base = map(F.col, SIDES)
        # A feed that the tables deleted comes back only if a newer document has changed it since.
        changed = F.size(differing_columns(new, base)) > 0
        stays = stored.isNotNull() | (new.isNotNull() & (base.isNull() | (F.col("newer") & changed)))
        both = stored.isNotNull() & new.isNotNull()
        clashes = F.array_compact(F.array(*[F.when(both & _clashes(name), F.lit(name)) for name in sorted(CONTENT_COLUMNS)]))
        found = sides.where(stays).select(*KEY, *[_merged(name).alias(name) for name in STATE_COLUMNS], clashes.alias("clashes"), "tags",
                                          F.col("stored.tag_names").alias("__before"))
        as_stored = F.col("__before").isNotNull() & F.col("__before").eqNullSafe(F.col("tag_names"))
        return cut(found.withColumn("as_stored", as_stored).drop("__before"))

    @cached_property
    def view(self) -> DataFrame:
        return self.merged.select(*KEY, *STATE_COLUMNS, "clashes")

    # The stored tables afterwards

    @cached_property
    def retagged(self) -> DataFrame:
        """Feeds whose tags come from a document."""
        return self.merged.where(~F.col("as_stored"))

    @cached_property
    def interned(self) -> DataFrame:
        uses = self.retagged.select(*KEY, F.posexplode("tag_names").alias("tag_pos", "name"))
        return cut(intern_names(self.tables.tags, new_names(uses, self.tables.tags, [*KEY, "tag_pos"])))

    @cached_property
    def encoded(self) -> DataFrame:
        return cut(encode_names(self.retagged.drop("tags"), self.interned, KEY).select(*FEED_COLUMNS))

    @cached_property
    def feeds(self) -> DataFrame:
        return self.merged.where("as_stored").select(*FEED_COLUMNS).unionByName(self.encoded)

    @cached_property
    def dictionary(self) -> DataFrame:
        """The dictionary with the tags recounted that a feed gained or lost."""
        touched = self.retagged.select("tags").unionByName(self.encoded.select("tags"))
        return refresh_tag_counts(self.feeds, self.interned, touched.select(F.explode("tags").alias("id")))

    @cached_property
    def states(self) -> DataFrame:
        return raise_versions(self.tables.states, self.resources, "version")

    def result(self) -> Tables:
        return Tables(self.feeds, self.dictionary, self.states)


def merge_edits(files: DataFrame, tables: Tables) -> EditMerge:
    """Plan a merge of landed files into the tables; nothing runs until a result is used."""
    return EditMerge(files, tables)


def run_merge(files: DataFrame, store: str) -> str:
    """Merge into the newest tables of a store and commit them as one new set; returns its folder.

    The set also holds the feeds with clashes and the rules broken by rejected files.
    """
    def run(tables: Tables) -> tuple[Tables, dict]:
        job = merge_edits(files, tables)
        return job.result(), {CLASHES: job.view.where(F.size("clashes") > 0), VIOLATIONS: job.violations}

    return update_store(files.sparkSession, store, run)
