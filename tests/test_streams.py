"""The streams against the batch plans, over several micro-batches, a restart and a replayed batch."""

import os
import time

import pyarrow.parquet as pq
import pytest

from feedsync import jobs
from feedsync.plans.changes import apply_changes
from feedsync.plans.sequential import import_in_landing_order
from feedsync.sources.tables import generations, read_store, read_table_folder, write_tables
from feedsync.streaming import runners


def split_into_files(source, folder, parts, order=None):
    """Write the rows of a Parquet file as `parts` files, in `order` if given, oldest file first."""
    table = pq.read_table(source)
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        stamp = time.time() - 1000 + i
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (stamp, stamp))


def same(df_a, df_b):
    return sorted(map(repr, df_a.collect())) == sorted(map(repr, df_b.collect()))


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_change_stream_with_restart_equals_batch(spark, odd, tmp_path):
    split_into_files(f"{odd}/feed_changes.parquet", str(tmp_path / "all"), 5, ["seq"])
    inbox = tmp_path / "inbox"
    os.makedirs(inbox)
    names = sorted(os.listdir(tmp_path / "all"))
    for name in names[:2]:
        os.link(tmp_path / "all" / name, inbox / name)
    store = str(tmp_path / "store")
    checkpoint = str(tmp_path / "progress")
    start = read_table_folder(spark, odd)
    runners.start_store(start, store)
    runners.run_change_stream(runners.read_change_stream(spark, str(inbox), 1), store, checkpoint)
    assert generations(spark, store) == [0, 1, 2]
    for name in names[2:]:
        os.link(tmp_path / "all" / name, inbox / name)
    runners.run_change_stream(runners.read_change_stream(spark, str(inbox), 1), store, checkpoint)
    assert generations(spark, store) == list(range(len(names) + 1))

    final = read_store(spark, store)
    batch = apply_changes(jobs.feed_changes(spark, odd), start).result()
    assert same(final.feeds, batch.feeds)
    assert same(final.tags, batch.tags)
    assert same(final.states, batch.states)
    assert same(runners.stream_quarantine(spark, store), jobs.quarantined_changes(spark, odd))

    # A replayed micro-batch finds its generation complete and changes nothing.
    runners.apply_change_batch(spark, store, checkpoint)(spark.read.parquet(str(inbox / names[1])), 1)
    assert generations(spark, store) == list(range(len(names) + 1))
    assert same(read_store(spark, store).feeds, batch.feeds)


def test_document_stream_equals_landing_order_import(spark, odd, tmp_path):
    split_into_files(f"{odd}/yaml_files.parquet", str(tmp_path / "inbox"), 4, ["modified_at", "path"])
    store = str(tmp_path / "store")
    start = read_table_folder(spark, odd)
    runners.start_store(start, store)
    stream = runners.read_yaml_stream(spark, str(tmp_path / "inbox"), 1)
    runners.run_document_stream(stream, store, str(tmp_path / "progress"))
    assert generations(spark, store) == [0, 1, 2, 3, 4]

    batch = import_in_landing_order(jobs.yaml_files(spark, odd), start)
    final = read_store(spark, store)
    assert same(final.feeds, batch.feeds)
    assert same(final.tags, batch.dictionary)
    assert same(final.states, batch.states)
    decisions = batch.decisions.select("path", "resource_name", "version", "current_version", "status")
    assert same(runners.stream_decisions(spark, store), decisions)
    assert same(runners.stream_violations(spark, store), batch.violations)


def test_streams_lose_nothing_when_other_jobs_write_to_their_store(spark, odd, tmp_path):
    split_into_files(f"{odd}/feed_changes.parquet", str(tmp_path / "all"), 2, ["seq"])
    inbox = tmp_path / "inbox"
    os.makedirs(inbox)
    first, second = sorted(os.listdir(tmp_path / "all"))
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "progress")
    start = read_table_folder(spark, odd)
    runners.start_store(start, store)
    # A generation of another job stands where the stream's first one would.
    write_tables(read_store(spark, store), store)
    os.link(tmp_path / "all" / first, inbox / first)
    runners.run_change_stream(runners.read_change_stream(spark, str(inbox), 1), store, checkpoint)
    write_tables(read_store(spark, store), store)
    os.link(tmp_path / "all" / second, inbox / second)
    runners.run_change_stream(runners.read_change_stream(spark, str(inbox), 1), store, checkpoint)

    final = read_store(spark, store)
    batch = apply_changes(jobs.feed_changes(spark, odd), start).result()
    assert same(final.feeds, batch.feeds)
    assert same(final.tags, batch.tags)

    # A document stream with batch numbers of its own joins the same store.
    files = runners.read_yaml_stream(spark, f"{odd}/yaml_files.parquet")
    runners.run_document_stream(files, store, str(tmp_path / "documents"))
    expected = import_in_landing_order(jobs.yaml_files(spark, odd), final)
    assert same(read_store(spark, store).feeds, expected.feeds)
