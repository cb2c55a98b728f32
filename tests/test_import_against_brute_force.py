"""The document import against brute.py, given the documents as read_documents parses them."""

import brute
import pytest

from feedsync import jobs
from feedsync.plans.sequential import import_in_landing_order
from feedsync.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def parsed(spark, folder):
    return [r.asDict(recursive=True) for r in jobs.read_documents(spark, folder).collect()]


def test_import(spark, folder, parsed):
    decisions, feeds, tags, states = brute.import_documents(folder, parsed)
    got = {
        r["path"]: (r["resource_name"], r["version"], r["stored_version"], r["status"])
        for r in jobs.import_decisions(spark, folder).collect()
    }
    assert got == decisions
    got_feeds = {(r["resource_name"], r["slug"]): r.asDict() for r in jobs.import_documents(spark, folder).collect()}
    assert got_feeds == {k: {c: v[c] for c in brute.FEED} for k, v in feeds.items()}
    got_tags = {r["id"]: r.asDict() for r in jobs.import_tag_dictionary(spark, folder).collect()}
    assert got_tags == tags
    got_states = {r["resource_name"]: r["version_datetime"] for r in jobs.import_resource_versions(spark, folder).collect()}
    assert got_states == states


def test_landing_order_import(spark, folder, parsed):
    decisions, feeds, tags, states = brute.import_documents(folder, parsed, landing_order=True)
    run = import_in_landing_order(jobs.yaml_files(spark, folder), jobs.tables(spark, folder))
    got = {
        r["path"]: (r["resource_name"], r["version"], r["current_version"], r["status"])
        for r in run.decisions.collect()
    }
    assert got == decisions
    got_feeds = {(r["resource_name"], r["slug"]): r.asDict() for r in run.feeds.collect()}
    assert got_feeds == {k: {c: v[c] for c in brute.FEED} for k, v in feeds.items()}
    assert {r["id"]: r.asDict() for r in run.dictionary.collect()} == tags
    assert {r["resource_name"]: r["version_datetime"] for r in run.states.collect()} == states


def test_stream_documents_equal_landing_order(spark, folder, parsed):
    _, feeds, _, _ = brute.import_documents(folder, parsed, landing_order=True)
    got = {(r["resource_name"], r["slug"]): r.asDict() for r in stream_jobs.stream_documents(spark, folder).collect()}
    assert got == {k: {c: v[c] for c in brute.FEED} for k, v in feeds.items()}


def test_unlisted_feeds(spark, folder, parsed):
    decisions, feeds, _, _ = brute.import_documents(folder, parsed)
    newest = {}
    for d in parsed:
        if decisions[d["path"]][3] == "accepted":
            key = (d["version"], d["path"])
            if d["resource_name"] not in newest or newest[d["resource_name"]][0] < key:
                newest[d["resource_name"]] = (key, d)
    want = set()
    for name, (_, d) in newest.items():
        listed = {i["slug"] for i in brute.item_rows(d)}
        want |= {(k[0], k[1], d["path"]) for k in feeds if k[0] == name and k[1] not in listed}
    got = {(r["resource_name"], r["slug"], r["document_path"]) for r in jobs.unlisted_feeds(spark, folder).collect()}
    assert got == want


def test_landing_order_decisions_and_dictionary(spark, folder, parsed):
    decisions, feeds, tags, states = brute.import_documents(folder, parsed, landing_order=True)
    run = import_in_landing_order(jobs.yaml_files(spark, folder), jobs.tables(spark, folder))
    got = {r["path"]: r["status"] for r in run.decisions.collect()}
    assert got == {p: d[3] for p, d in decisions.items()}
    assert {r["id"]: r.asDict() for r in run.dictionary.collect()} == tags
