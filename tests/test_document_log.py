"""Documents as a change log, documents in parts, and a stream over a folder of YAML files."""

import os

import brute
from pyspark.sql import functions as F

from feedsync import jobs
from feedsync.plans.exports import export_parts
from feedsync.plans.sequential import import_in_landing_order
from feedsync.sources.documents import read_documents, read_yaml_folder
from feedsync.sources.tables import read_store, read_table_folder
from feedsync.streaming import runners


def test_document_change_log(spark, folder):
    landed = {r["path"]: r["modified_at"] for r in brute.load(folder, "yaml_files")}
    parsed = [r.asDict(recursive=True) for r in jobs.read_documents(spark, folder).collect()]
    expected, before = {}, {}
    for doc in sorted(filter(brute.document_valid, parsed), key=lambda d: (d["version"], landed[d["path"]], d["path"])):
        now = {item["slug"]: item for item in brute.item_rows(doc)}
        old = before.get(doc["resource_name"], {})
        for slug, item in now.items():
            if slug not in old or any(item[c] != old[slug][c] for c in brute.CONTENT):
                expected[doc["path"], slug] = ("upsert", doc["version"], item["yaml_position"], *[item[c] for c in brute.CONTENT])
        for slug in old.keys() - now.keys():
            expected[doc["path"], slug] = ("delete", doc["version"], *[None] * 7)
        before[doc["resource_name"]] = now
    rows = jobs.document_change_log(spark, folder).collect()
    assert {(r["path"], r["slug"]): (r["op"], r["version"], r["yaml_position"], *[r[c] for c in brute.CONTENT]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_parts_form_one_lossless_document(spark, folder):
    tables = read_table_folder(spark, folder)
    parts = export_parts(tables, 7).collect()
    texts = {}
    for r in sorted(parts, key=lambda r: (r["resource_name"], r["part_no"])):
        texts.setdefault(r["resource_name"], []).append(r)
    assert all([r["part_no"] for r in mine] == list(range(1, len(mine) + 1)) and all(r["n_feeds"] == 7 for r in mine[:-1]) for mine in texts.values())
    files = spark.createDataFrame([(f"resource_name={name}/x", "".join(r["value"] for r in mine)) for name, mine in texts.items()], "path string, content string")
    found = {r["resource_name"]: r for r in read_documents(files).collect()}
    states = {r["resource_name"]: r["version_datetime"] for r in brute.load(folder, "resource_states")}
    assert {name: (r["version"], r["error"]) for name, r in found.items()} == {name: (version, None) for name, version in states.items()}
    stored = {}
    for (name, slug), row in brute.stored_view(folder).items():
        stored.setdefault(name, []).append(((row["yaml_position"] is None, row["yaml_position"] or 0, slug), slug, row))
    for name, r in found.items():
        feeds = [(slug, row["name"], row["description"], [tag for tag in row["tag_names"]]) for _, slug, row in sorted(stored.get(name, []), key=lambda f: f[0])]
        assert [(i["slug"], i["name"], i["description"], i["tags"] or []) for i in r["feeds"]] == feeds


def test_a_stream_over_yaml_files(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "odd")
    inbox, store = tmp_path / "inbox", str(tmp_path / "store")
    rows = sorted(brute.load(odd, "yaml_files"), key=lambda r: (r["modified_at"], r["path"]))[:40]
    runners.start_store(read_table_folder(spark, odd), store)
    for half in (rows[:20], rows[20:]):
        for r in half:
            path = inbox / r["path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(r["content"].encode())
            os.utime(path, (r["modified_at"].timestamp(),) * 2)
        runners.run_document_stream(runners.read_yaml_folder_stream(spark, str(inbox)), store, str(tmp_path / "progress"))
    files = read_yaml_folder(spark, str(inbox))
    expected = import_in_landing_order(files, read_table_folder(spark, odd))
    same = lambda a, b: sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert files.count() == 40 and expected.decisions.where(F.col("status") == "accepted").count() > 5
    assert same(read_store(spark, store).feeds, expected.feeds) and same(read_store(spark, store).states, expected.states)
