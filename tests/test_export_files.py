"""Exported files, read back by the importer."""

import datetime

from feedsync.plans.exports import write_documents
from feedsync.plans.imports import import_documents
from feedsync.schemas import FEED_SCHEMA, STATE_SCHEMA, TAG_SCHEMA
from feedsync.sources.documents import read_yaml_folder
from feedsync.sources.tables import Tables

NAMES = ["plain", "with space", "a:b", "50%", "a+b", "été"]


def some_tables(spark, stateless=0):
    feeds = spark.range(len(NAMES) + stateless).collect()
    names = NAMES + [f"none-{i:03d}" for i in range(stateless)]
    rows = [{"resource_name": names[r.id], "slug": "one", "yaml_position": 0, "name": "One", "tags": [1]} for r in feeds]
    states = [{"resource_name": n, "version_datetime": datetime.datetime(2024, 5, 1, 12)} for n in NAMES]
    fill = lambda schema, rows: spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)
    return Tables(fill(FEED_SCHEMA, rows), fill(TAG_SCHEMA, [{"id": 1, "name": "tag", "feed_counts": len(rows)}]), fill(STATE_SCHEMA, states))


def test_quoted_files_are_imported_under_their_names_and_change_nothing(spark, tmp_path):
    tables = some_tables(spark)
    write_documents(tables, str(tmp_path / "out"))
    run = import_documents(read_yaml_folder(spark, str(tmp_path / "out")), tables)
    decisions = run.decisions.collect()
    assert sorted(d["resource_name"] for d in decisions) == sorted(NAMES)
    assert {d["status"] for d in decisions} == {"accepted"}
    assert sorted(map(repr, run.feeds.collect())) == sorted(map(repr, tables.feeds.collect()))


def test_every_refused_resource_is_named(spark, tmp_path):
    refused = write_documents(some_tables(spark, stateless=30), str(tmp_path / "out"))
    assert sorted(r["resource_name"] for r in refused.collect()) == [f"none-{i:03d}" for i in range(30)]
