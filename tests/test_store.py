"""Jobs that write to one table store at the same time, and recurring sync runs."""

import os

import pyarrow.parquet as pq
import pytest

from feedsync import jobs
from feedsync.plans.changes import apply_changes, run_changes
from feedsync.plans.imports import import_documents
from feedsync.sources.documents import read_documents
from feedsync.sources.tables import NewerSetError, generations, read_store, read_table_folder, update_store, write_tables
from feedsync.streaming import runners


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_a_set_never_replaces_a_newer_one(spark, odd, tmp_path):
    store, tables = str(tmp_path / "store"), read_table_folder(spark, odd)
    write_tables(tables, store)
    write_tables(tables, store, 1)
    with pytest.raises(NewerSetError):
        write_tables(tables, store, 1)
    assert generations(spark, store) == [0, 1]
    assert update_store(spark, store, lambda tables: None) is None and generations(spark, store) == [0, 1]


def test_changes_applied_during_an_import_are_kept(spark, odd):
    imported = import_documents(jobs.yaml_files(spark, odd), read_table_folder(spark, odd)).result()
    assert same(jobs.concurrent_writers(spark, odd), apply_changes(jobs.feed_changes(spark, odd), imported).feeds)


def test_changes_applied_during_a_micro_batch_are_kept(spark, odd, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    write_tables(read_table_folder(spark, odd), store)
    plan, calls = runners.import_in_landing_order, []

    def interrupted(batch, tables):
        if not calls:
            run_changes(jobs.feed_changes(spark, odd), store)
        calls.append(tables)
        return plan(batch, tables)

    monkeypatch.setattr(runners, "import_in_landing_order", interrupted)
    runners.apply_document_batch(spark, store, "progress")(jobs.yaml_files(spark, odd), 0)
    assert len(calls) == 2 and generations(spark, store) == [0, 1, 2]
    assert same(read_store(spark, store).feeds, plan(jobs.yaml_files(spark, odd), read_store(spark, store, 1)).feeds)
