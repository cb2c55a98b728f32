"""Spark plans against the row-by-row versions in brute.py, on the odd tables and sf0.01."""

import brute

from feedsync import jobs


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_apply_changes(spark, folder):
    feeds, tags, states = brute.apply_changes(folder)
    got = rows(jobs.apply_changes(spark, folder), ["resource_name", "slug"])
    assert got.keys() == feeds.keys()
    for key, row in got.items():
        assert row == {c: feeds[key][c] for c in brute.FEED}, key


def test_apply_changes_tag_counts(spark, folder):
    _, tags, _ = brute.apply_changes(folder)
    got = rows(jobs.apply_changes_tag_counts(spark, folder), ["id"])
    assert {k[0]: (r["name"], r["feed_counts"]) for k, r in got.items()} == {
        i: (t["name"], t["feed_counts"]) for i, t in tags.items()
    }


def test_apply_changes_versions(spark, folder):
    _, _, states = brute.apply_changes(folder)
    got = {r["resource_name"]: r["version_datetime"] for r in jobs.apply_changes_versions(spark, folder).collect()}
    assert got == states


def test_delete_tags(spark, folder):
    feeds, dictionary, states = brute.delete_tags(folder)
    got = rows(jobs.delete_tags(spark, folder), ["resource_name", "slug"])
    assert got == {(f["resource_name"], f["slug"]): f for f in feeds}
    got_tags = sorted(tuple(r) for r in jobs.delete_tags_dictionary(spark, folder).collect())
    assert got_tags == sorted((r["id"], r["name"], r["feed_counts"]) for r in dictionary)
    got_states = {r["resource_name"]: r["version_datetime"] for r in jobs.delete_tags_versions(spark, folder).collect()}
    assert got_states == states


def test_tag_counts(spark, folder):
    got = {r["id"]: (r["name"], r["feed_count"]) for r in jobs.tag_counts(spark, folder).collect()}
    assert got == brute.tag_counts(folder)


def test_export_documents_plain(spark, folder):
    got = {r["resource_name"]: r["value"] for r in jobs.export_documents_plain(spark, folder).collect()}
    assert got == brute.export_plain(folder)
    assembled = {r["resource_name"]: r["value"] for r in jobs.assemble_documents(spark, folder).collect()}
    assert assembled == got


def test_ordered_feeds(spark, folder):
    feeds = brute.load(folder, "feed_rows")
    want = {}
    for name in {f["resource_name"] for f in feeds}:
        mine = sorted(
            (f for f in feeds if f["resource_name"] == name),
            key=lambda f: (f["yaml_position"] is None, f["yaml_position"] or 0, f["slug"]),
        )
        for rank, f in enumerate(mine):
            want[(name, rank)] = f["slug"]
    got = {(r["resource_name"], r["rank"]): r["slug"] for r in jobs.ordered_feeds(spark, folder).collect()}
    assert got == want


def test_quarantined_changes(spark, folder):
    first = {}
    for row in brute.load(folder, "feed_changes"):
        first.setdefault(row["seq"], row)
    want = {}
    for seq, row in first.items():
        _, broken = brute.change_rules(row)
        if broken:
            want[seq] = (row["op"], row["resource_name"], row["slug"], sorted(broken))
    got = {
        r["seq"]: (r["op"], r["resource_name"], r["slug"], list(r["rules"]))
        for r in jobs.quarantined_changes(spark, folder).collect()
    }
    assert got == want
