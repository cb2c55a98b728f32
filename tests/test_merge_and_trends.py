"""Merges of documents and table edits, and monthly tag counts, against versions that go row by row."""

import datetime as dt

import brute

from feedsync import jobs
from feedsync.plans.edit_merge import CLASHES, run_merge
from feedsync.sources.tables import new_store, read_store, write_tables

STATE = ["yaml_position", *brute.CONTENT]


def merged(folder, documents):
    """(key to state and clashes, resource to version) after the merge."""
    landed = {r["path"]: r["modified_at"] for r in brute.load(folder, "yaml_files")}
    states = {r["resource_name"]: r["version_datetime"] for r in brute.load(folder, "resource_states")}
    stored = brute.stored_view(folder)
    result = {key: (row, []) for key, row in stored.items()}
    ranked = sorted(filter(brute.document_valid, documents), key=lambda d: (d["version"], landed[d["path"]], d["path"]))
    for name in {d["resource_name"] for d in ranked}:
        mine = [d for d in ranked if d["resource_name"] == name]
        older = [d for d in mine if d["version"] < mine[-1]["version"]]
        new, base = ({i["slug"]: i for i in brute.item_rows(d)} for d in (mine[-1], older[-1] if older else {**mine[-1], "feeds": []}))
        newer = name not in states or states[name] <= mine[-1]["version"]
        states[name] = mine[-1]["version"] if newer else states[name]
        for slug, item in new.items():
            old, before = stored.get((name, slug)), base.get(slug)
            if old is None:
                if before is None or newer and any(item[c] != before[c] for c in brute.CONTENT):
                    result[name, slug] = ({c: item[c] for c in STATE}, [])
                continue
            row, clashes = {"yaml_position": (item if newer else old)["yaml_position"]}, []
            for c in brute.CONTENT:
                if old[c] == item[c] or before is not None and item[c] == before[c]:
                    row[c] = old[c]
                elif before is not None and old[c] == before[c]:
                    row[c] = item[c]
                else:
                    row[c] = (item if newer else old)[c]
                    clashes.append(c)
            result[name, slug] = (row, sorted(clashes))
    return result, states


def keyed(rows):
    return {(r["resource_name"], r["slug"]): ({c: r[c] for c in STATE}, r["clashes"]) for r in rows}


def test_merge_edits(spark, folder):
    parsed = [r.asDict(recursive=True) for r in jobs.read_documents(spark, folder).collect()]
    expected, states = merged(folder, parsed)
    found = jobs.merge_edits(spark, folder).collect()
    assert len(found) == len(expected)
    assert keyed(found) == expected

    store = new_store(spark, "merge-test")
    write_tables(jobs.tables(spark, folder), store)
    clashing = spark.read.parquet(f"{run_merge(jobs.yaml_files(spark, folder), store)}/{CLASHES}")
    assert clashing.count() == sum(bool(clashes) for _, clashes in expected.values())
    after = read_store(spark, store)
    assert {r["resource_name"]: r["version_datetime"] for r in after.states.collect()} == states
    feeds, tags = after.feeds.collect(), after.tags.collect()
    names = {r["id"]: r["name"] for r in tags}
    assert {(r["resource_name"], r["slug"]): [names.get(i) for i in r["tags"] or []] for r in feeds} == {
        key: row["tag_names"] for key, (row, _) in expected.items()}
    held = [i for r in feeds for i in set(r["tags"] or [])]
    old = {r["id"]: r["feed_counts"] for r in brute.load(folder, "feed_tags")}
    assert all(r["feed_counts"] in (held.count(r["id"]), old.get(r["id"], "new")) for r in tags)

    # A second run finds nothing to change.
    run_merge(jobs.yaml_files(spark, folder), store)
    again = read_store(spark, store)
    assert sorted(map(repr, again.feeds.collect())) == sorted(map(repr, feeds))
    assert sorted(map(repr, again.tags.collect())) == sorted(map(repr, tags))


def test_tag_trends(spark, folder):
    times = [r["change_ts"] for r in brute.valid_changes(folder)]
    months, month = [], dt.date(min(times).year, min(times).month, 1)
    while month <= max(times).date():
        months.append(month)
        month = (month + dt.timedelta(days=31)).replace(day=1)
    history = brute.feed_history(folder)
    carried = {(key[:2], name) for key, (begin, _, row) in history.items() if begin is None for name in row["tag_names"] if name is not None}
    expected = {}
    for month in months:
        after = dt.datetime.combine((month + dt.timedelta(days=31)).replace(day=1), dt.time())
        now = {(key[:2], name) for key, (begin, end, row) in history.items() for name in row["tag_names"]
               if name is not None and (begin is None or begin < after) and (end is None or end >= after)}
        for place, pairs in enumerate((now, now - carried, carried - now)):
            for _, name in pairs:
                expected.setdefault((month, name), [0, 0, 0])[place] += 1
        carried = now
    found = jobs.tag_trends(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r["month"], r["name"]): [r["feeds"], r["gained"], r["lost"]] for r in found} == expected
