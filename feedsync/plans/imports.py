"""Document to table sync.

Every landed file is parsed and validated; a valid document is accepted when
the stored tables are not newer than it, and its items are upserted by key.
Several documents of one resource in a run are each gated against the stored
version, and a key listed by several accepted items takes the one with the
highest (version, path, yaml_position). New tag names get stable ids by first
appearance; counts are refreshed only for the tags the import touches, and
each resource's version becomes its newest accepted document version.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.operators.counts import affected_tags, changed_tags, refresh_tag_counts
from feedsync.operators.dictionary import encode_names, intern_names, new_names
from feedsync.operators.items import flatten_items, validate_items
from feedsync.operators.merge import upsert_feeds
from feedsync.operators.versions import gate_status, raise_versions
from feedsync.session import cut
from feedsync.schemas import FEED_COLUMNS, KEY
from feedsync.sources.documents import read_documents
from feedsync.sources.tables import DECISIONS, VIOLATIONS, Tables, update_store

# First appearance of a tag name among accepted items.
NAME_ORDER = ["version", "resource_name", "path", "yaml_position", "tag_pos"]
# The item that decides a key listed several times.
WINNER_ORDER = ["version", "path", "yaml_position"]


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the cluster when it arrives in fewer partitions than cores.

    Parsing is CPU-bound per file; a handful of large Parquet files would
    otherwise parse in a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class ImportRun:
    """All intermediate and final DataFrames of one import over landed files."""

    files: DataFrame
    tables: Tables

    @cached_property
    def documents(self) -> DataFrame:
        docs = read_documents(spread_small_input(self.files))
        return cut(docs)

    @cached_property
    def violations(self) -> DataFrame:
        return validate_items(self.documents)

    @cached_property
    def decisions(self) -> DataFrame:
        """One verdict per file: invalid, accepted or conflict (kept: one small row per file)."""
        bad = self.violations.select("path").distinct().withColumn("__bad", F.lit(True))
        stored = self.tables.states.select("resource_name", F.col("version_datetime").alias("stored_version"))
        joined = self.documents.select("path", "resource_name", "version").join(bad, "path", "left").join(
            stored, "resource_name", "left"
        )
        status = F.when(F.col("__bad"), F.lit("invalid")).otherwise(gate_status(F.col("stored_version"), F.col("version")))
        result = joined.select("path", "resource_name", "version", "stored_version", status.alias("status"))
        return cut(result)

    @cached_property
    def accepted_documents(self) -> DataFrame:
        ok = self.decisions.where(F.col("status") == "accepted").select("path")
        return self.documents.join(ok, "path", "left_semi")

    @cached_property
    def items(self) -> DataFrame:
        """Every item of every accepted document, losers to a repeated key included."""
        return flatten_items(self.accepted_documents)

    @cached_property
    def new_tags(self) -> DataFrame:
        occurrences = self.items.select(*NAME_ORDER[:-1], F.posexplode("tag_names").alias("tag_pos", "name"))
        return cut(new_names(occurrences, self.tables.tags, NAME_ORDER))

    @cached_property
    def interned(self) -> DataFrame:
        """The stored dictionary plus the new names, counts not yet refreshed."""
        return cut(intern_names(self.tables.tags, self.new_tags))

    @cached_property
    def encoded_items(self) -> DataFrame:
        return encode_names(self.items, self.interned, ["path", "yaml_position"])

    @cached_property
    def incoming(self) -> DataFrame:
        """One feed row per key listed by an accepted document: the winning item, tags encoded."""
        fields = [c for c in self.items.columns if c not in KEY]
        winners = self.items.groupBy(*KEY).agg(
            F.max_by(F.struct(*fields), F.struct(*WINNER_ORDER)).alias("w")
        ).select(*KEY, "w.*")
        # Reused by the feeds, the plan and the tag recount: computed once.
        return cut(encode_names(winners, self.interned, KEY).select(*FEED_COLUMNS))

    @cached_property
    def feeds(self) -> DataFrame:
        return upsert_feeds(self.tables.feeds, self.incoming)

    @cached_property
    def changed_tags(self) -> DataFrame:
        before = self.tables.feeds.join(self.incoming.select(*KEY), KEY, "left_semi")
        return changed_tags(before, self.incoming)

    @cached_property
    def affected_tags(self) -> DataFrame:
        return affected_tags(self.changed_tags)

    @cached_property
    def dictionary(self) -> DataFrame:
        new_ids = self.interned.join(self.new_tags.select("name"), "name", "left_semi").select("id")
        touched = self.affected_tags.unionByName(new_ids)
        return refresh_tag_counts(self.feeds, self.interned, touched)

    @cached_property
    def states(self) -> DataFrame:
        stamps = self.accepted_documents.select("resource_name", "version")
        return raise_versions(self.tables.states, stamps, "version")

    @cached_property
    def plan(self) -> DataFrame:
        """What the import would do to each listed key: insert, update or unchanged."""
        stored = self.tables.feeds.select(*KEY, F.struct(*[c for c in FEED_COLUMNS if c not in KEY]).alias("__old"))
        new = self.incoming.select(*KEY, F.struct(*[c for c in FEED_COLUMNS if c not in KEY]).alias("__new"))
        joined = new.join(stored, KEY, "left")
        action = (
            F.when(F.col("__old").isNull(), F.lit("insert"))
            .when(F.col("__old").eqNullSafe(F.col("__new")), F.lit("unchanged"))
            .otherwise(F.lit("update"))
        )
        return joined.select(*KEY, action.alias("action"))

    def result(self) -> Tables:
        return Tables(self.feeds, self.dictionary, self.states)


def import_documents(files: DataFrame, tables: Tables) -> ImportRun:
    """Plan an import of landed files into the tables; nothing runs until a result is used."""
    return ImportRun(files, tables)


def run_import(files: DataFrame, store: str) -> str:
    """Import into the newest tables of a store and commit feeds, dictionary and versions as one new set.

    The verdict on each file and the rules broken by rejected ones are kept in
    the set's folder. Returns that folder.
    """
    def run(tables: Tables) -> tuple[Tables, dict]:
        job = import_documents(files, tables)
        return job.result(), {DECISIONS: job.decisions, VIOLATIONS: job.violations}

    return update_store(files.sparkSession, store, run)
