"""The lossless export reads back exactly: the round-trip law over the stored tables."""

import datetime as dt

import brute

from feedsync import jobs
from feedsync.plans.exports import sync_round_trip
from feedsync.schemas import FEED_SCHEMA, STATE_SCHEMA, TAG_SCHEMA
from feedsync.sources.tables import Tables


def test_round_trip_law(spark, folder):
    known = {r["id"] for r in brute.load(folder, "feed_tags")}
    dangling = {
        f["resource_name"] for f in brute.load(folder, "feed_rows") if any(i not in known for i in f["tags"] or [])
    }
    got = {r["resource_name"]: (r["status"], r["changed_feeds"]) for r in jobs.sync_round_trip(spark, folder).collect()}
    assert set(got) == {r["resource_name"] for r in brute.load(folder, "resource_states")}
    for name, (status, changed) in got.items():
        assert changed == 0, name
        assert status == ("invalid" if name in dangling else "accepted"), name


def test_feeds_are_read_back_once(spark):
    # Made-up tables: one feed that reads back as it is, and one with a tag that the dictionary lacks.
    feeds = [(name, "s", 0, "n: #", None, " text\n", None, None, tags) for name, tags in (("a", [1]), ("b", [1, 2]))]
    states = [(name, dt.datetime(2024, 1, 1)) for name in "abc"]
    stored = Tables(spark.createDataFrame(feeds, FEED_SCHEMA), spark.createDataFrame([(1, "t", 1)], TAG_SCHEMA), spark.createDataFrame(states, STATE_SCHEMA))
    found = sync_round_trip(stored)
    assert {tuple(r) for r in found.collect()} == {("a", "accepted", 0), ("b", "invalid", 0), ("c", "accepted", 0)}
    # What was read is saved, so no step of the report reads YAML again.
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
