"""Recurring two-way sync runs: documents in, table edits in, documents out.

`run_sync` replays what arrived since the last run in the order of its events
and commits it to a table store. `two_way_sync` takes one side after the other:
it imports the newly landed documents, applies the change log and the
tag delete requests to the result, and exports the resources whose version
moved. Each step's tables are checkpointed into the shared checkpoint folder
before the next step reads them, so the plan of a step never carries the
lineage of the steps before it and a lost executor recomputes one step only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedsync.plans.changes import apply_changes
from feedsync.plans.exports import PLAIN, QUOTED, export_changed, moved_resources, write_documents
from feedsync.plans.imports import import_documents, run_import
from feedsync.plans.replay import replay_sync
from feedsync.plans.tag_deletes import delete_tags
from feedsync.session import cut
from feedsync.sources.tables import DECISIONS, QUARANTINE, VIOLATIONS, Tables, materialize, read_store, set_parts, update_store

# What each run of `run_sync` keeps in its set: the files and changes that it took in, and the documents that it wrote.
TAKEN_FILES = "_taken_files"
TAKEN_CHANGES = "_taken_changes"
DOCUMENTS = "documents"


@dataclass
class SyncResult:
    tables: Tables
    decisions: DataFrame
    exported: DataFrame


def two_way_sync(files: DataFrame, changes: DataFrame, tag_deletes: DataFrame, tables: Tables, style: str = PLAIN) -> SyncResult:
    """Run import, change application and tag deletes in turn; export what moved."""
    imported = import_documents(files, tables)
    after_import = materialize(imported.result())
    after_changes = materialize(apply_changes(changes, after_import).result())
    final = materialize(delete_tags(tag_deletes, after_changes).result())
    return SyncResult(final, imported.decisions, export_changed(tables.states, final, style))


def _not_taken(spark: SparkSession, store: str, rows: DataFrame, part: str, key: str) -> DataFrame:
    paths = set_parts(spark, store, part)
    return rows.join(spark.read.parquet(*paths), key, "left_anti") if paths else rows


def run_sync(files: DataFrame, changes: DataFrame, store: str, style: str = QUOTED) -> str | None:
    """Replay the files and changes that no earlier run took in on the newest tables, and commit the result.

    The new set also holds the verdicts on files, the rules that files broke,
    the rejected changes, and under `documents/` the text of every resource
    whose version rose. All become visible together. Returns the set's folder,
    or None if nothing has arrived.
    """
    spark = files.sparkSession

    def run(tables: Tables) -> tuple[Tables, dict] | None:
        new_files = cut(_not_taken(spark, store, files, TAKEN_FILES, "path"))
        new_changes = cut(_not_taken(spark, store, changes, TAKEN_CHANGES, "seq"))
        if new_files.isEmpty() and new_changes.isEmpty():
            return None
        job = replay_sync(new_files, new_changes, tables)
        after = Tables(job.feeds, cut(job.dictionary), job.states)
        moved = after.of_resources(moved_resources(tables.states, after.states))
        return after, {
            TAKEN_FILES: new_files.select("path"), TAKEN_CHANGES: new_changes.select("seq").distinct(), DECISIONS: job.decisions,
            VIOLATIONS: job.violations, QUARANTINE: job.quarantined, DOCUMENTS: lambda path: write_documents(moved, path, style),
        }

    return update_store(spark, store, run)


def import_during_edits(files: DataFrame, changes: DataFrame, store: str) -> Tables:
    """Apply a change log while an import of files begins and ends on the same store; the tables after both.

    The change job has read its tables before the import commits new ones, so
    it finds its base outdated and applies the log again, to what the import left.
    """
    waiting = [files]

    def edit(tables: Tables) -> tuple[Tables, dict]:
        job = apply_changes(changes, tables)
        result = Tables(cut(job.feeds), job.dictionary, job.states)
        while waiting:
            run_import(waiting.pop(), store)
        return result, {}

    update_store(files.sparkSession, store, edit)
    return read_store(files.sparkSession, store)
