"""Single-kind merges of the change log and the repair of stored tables, against row-by-row versions."""

import datetime as dt

import brute
import pytest

from feedsync import audits, jobs
from feedsync.plans.repair import repair_tables


class Log:
    """Stored tables, the latest valid upsert and the first valid delete per key, and tag names to ids."""

    def __init__(self, folder):
        changes = {}
        for row in brute.load(folder, "feed_changes"):
            changes.setdefault(row["seq"], row)
        self.feeds = {(r["resource_name"], r["slug"]): r for r in brute.load(folder, "feed_rows")}
        self.tags = {r["id"]: (r["name"], r["feed_counts"]) for r in brute.load(folder, "feed_tags")}
        self.stored_tags = dict(self.tags)
        self.states = {r["resource_name"]: r["version_datetime"] for r in brute.load(folder, "resource_states")}
        ids = {}
        for i in sorted(self.tags):
            ids.setdefault(self.tags[i][0], i)
        self.upserts, self.deletes = {}, {}
        for seq in sorted(changes):
            row = changes[seq]
            op, broken = brute.change_rules(row)
            if broken:
                continue
            key, time = (row["resource_name"], row["slug"]), (row["change_ts"], seq)
            if op == "delete":
                self.deletes[key] = min(self.deletes.get(key, row["change_ts"]), row["change_ts"])
                continue
            for name in row["tag_names"] or []:
                if name not in ids:
                    ids[name] = max(self.tags, default=0) + 1
                    self.tags[ids[name]] = (name, 0)
            if key not in self.upserts or self.upserts[key][0] < time:
                feed = {c: row[c] for c in brute.FEED if c != "tags"}
                self.upserts[key] = (time, {**feed, "tags": [ids[n] for n in row["tag_names"] or []]})

    def compare(self, got, feeds, tags, touched, stamps):
        assert {(r["resource_name"], r["slug"]): r.asDict() for r in got.feeds.collect()} == feeds
        want = {i: (name, sum(i in (f["tags"] or []) for f in feeds.values()) if i in touched else count) for i, (name, count) in tags.items()}
        assert {r["id"]: (r["name"], r["feed_counts"]) for r in got.tags.collect()} == want
        states = dict(self.states)
        for name, time in stamps:
            states[name] = max(states.get(name, time), time)
        assert {r["resource_name"]: r["version_datetime"] for r in got.states.collect()} == states


@pytest.fixture(scope="module")
def log(folder):
    return Log(folder)


def test_insert_only_adds_new_keys(spark, folder, log):
    added = {k: v for k, v in log.upserts.items() if k not in log.feeds}
    tables, refused = jobs.change_run(spark, folder).inserted()
    feeds = {**log.feeds, **{k: row for k, (_, row) in added.items()}}
    touched = {i for _, row in added.values() for i in row["tags"]}
    log.compare(tables, feeds, log.tags, touched, [(k[0], time[0]) for k, (time, _) in added.items()])
    assert {(r["resource_name"], r["slug"]) for r in refused.collect()} == log.upserts.keys() & log.feeds.keys()


def test_update_only_replaces_stored_keys(spark, folder, log):
    applied = {k: v for k, v in log.upserts.items() if k in log.feeds}
    touched = set()
    for k, (_, row) in applied.items():
        if log.feeds[k]["tags"] != row["tags"]:
            touched |= {*(log.feeds[k]["tags"] or []), *row["tags"]}
    feeds = {**log.feeds, **{k: row for k, (_, row) in applied.items()}}
    log.compare(jobs.change_run(spark, folder).updated(), feeds, log.tags, touched, [(k[0], time[0]) for k, (time, _) in applied.items()])


def test_delete_removes_stored_keys(spark, folder, log):
    gone = log.deletes.keys() & log.feeds.keys()
    touched = {i for k in gone for i in log.feeds[k]["tags"] or []}
    feeds = {k: v for k, v in log.feeds.items() if k not in gone}
    log.compare(jobs.change_run(spark, folder).deleted(), feeds, log.stored_tags, touched, [(k[0], log.deletes[k]) for k in gone])


def test_repair(spark, folder, log):
    lowest = {}
    for i in sorted(log.stored_tags):
        lowest.setdefault(log.stored_tags[i][0], i)
    kept = {i: lowest[name] for i, (name, _) in log.stored_tags.items()}
    want = {k: {**f, "tags": None if f["tags"] is None else [kept[i] for i in f["tags"] if i in kept]} for k, f in log.feeds.items()}
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fixed = repair_tables(jobs.tables(spark, folder))
    assert {(r["resource_name"], r["slug"]): r.asDict() for r in fixed.feeds.collect()} == want
    counts = {i: (name, sum(i in (f["tags"] or []) for f in want.values())) for name, i in lowest.items()}
    assert {r["id"]: (r["name"], r["feed_counts"]) for r in fixed.tags.collect()} == counts
    changed = {k[0] for k, f in want.items() if f["tags"] != log.feeds[k]["tags"]}
    states = {r["resource_name"]: r["version_datetime"] for r in fixed.states.collect()}
    assert states.keys() == log.states.keys() | changed
    assert all(states[name] >= before if name in changed else states[name] == log.states[name] for name in states)
    assert audits.dangling_tag_refs(fixed.feeds, fixed.tags).isEmpty()
    assert audits.duplicate_tag_names(fixed.tags).isEmpty()
    assert audits.stale_tag_counts(fixed.feeds, fixed.tags).isEmpty()
