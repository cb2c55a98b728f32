"""Reading landed YAML files: scalar text kept as written, errors per file, folder and table sources."""

import datetime as dt
import tracemalloc

import pyarrow as pa

from feedsync.functions.yaml_reader import read_document
from feedsync.sources.documents import read_documents, read_yaml_folder
from feedsync.plans.imports import run_import
from feedsync.schemas import YAML_FILE_SCHEMA
from feedsync.sources.tables import empty_tables, read_store, write_tables

# Made-up documents for the test, one per case.
GOOD = """version: 2024-03-01 10:00:00+02:00
feeds:
  - slug: a
    name: no
    youtube_url: ~
    author:
      name: 12:30
      wikipedia_fr_url: "null"
    tags: [x, 010, x]
    description: |
      line one
      line two
  - slug: b
    name: " lead"
    tags: []
  - slug: c
    name: 'a: b'
    author: null
    tags:
    description:
"""

CASES = {
    "good": GOOD,
    "date_only": "version: 2024-03-01\nfeeds: []\n",
    "fraction_z": "version: 2024-03-01T10:00:00.123456Z\nfeeds:\n",
    "quoted_version": "version: '2024-03-01 10:00:00'\nfeeds: []\n",
    "month_00": "version: 2024-00-01 10:00:00\nfeeds: []\n",
    "second_60": "version: 2024-03-01 10:00:60\nfeeds: []\n",
    "offset_99": "version: 2024-03-01 10:00:00+99:99\nfeeds: []\n",
    "no_version": "feeds: []\n",
    "repeated_version": "version: 2024-03-01\nversion: 2024-03-02\nfeeds: []\n",
    "repeated_item_key": "version: 2024-03-01\nfeeds:\n  - slug: a\n    slug: b\n",
    "broken": "version: 2024-03-01\nfeeds: [\n",
    "not_a_list": "version: 2024-03-01\nfeeds: 3\n",
    "null_tag": "version: 2024-03-01\nfeeds:\n  - slug: a\n    name: n\n    tags: [x, ~]\n",
}


def rows(spark, cases):
    data = [
        (f"inbox/resource_name=r-{k}/2024-{k}.yaml", dt.datetime(2024, 3, 1), len(v.encode()), v)
        for k, v in cases.items()
    ]
    files = spark.createDataFrame(data, YAML_FILE_SCHEMA)
    return {r["resource_name"][2:]: r for r in read_documents(files).collect()}


def test_scalars_stay_text(spark):
    doc = rows(spark, {"good": GOOD})["good"]
    assert doc["error"] is None
    assert doc["version"] == dt.datetime(2024, 3, 1, 8, 0, 0)
    a, b, c = doc["feeds"]
    assert a["name"] == "no" and a["youtube_url"] is None
    assert a["author"]["name"] == "12:30" and a["author"]["wikipedia_fr_url"] == "null"
    assert a["tags"] == ["x", "010", "x"]
    assert a["description"] == "line one\nline two\n"
    assert b["name"] == " lead" and b["tags"] == [] and b["author"] is None
    assert c["name"] == "a: b" and c["author"] is None and c["tags"] is None and c["description"] is None


def test_versions_and_errors(spark):
    docs = rows(spark, CASES)
    assert docs["date_only"]["version"] == dt.datetime(2024, 3, 1)
    assert docs["fraction_z"]["version"] == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert docs["fraction_z"]["feeds"] == []
    assert docs["quoted_version"]["version"] == dt.datetime(2024, 3, 1, 10, 0, 0)
    for bad in ["month_00", "second_60", "offset_99", "no_version", "repeated_version", "repeated_item_key", "broken", "not_a_list"]:
        assert docs[bad]["error"], bad
        assert docs[bad]["feeds"] is None, bad
    assert docs["month_00"]["version"] is None
    assert docs["null_tag"]["error"] is None and docs["null_tag"]["feeds"][0]["tags"] == ["x", None]


def test_short_forms_and_misplaced_lists(spark):
    text = "version: 2024-03-01\nfeeds:\n  - {slug: a, name: n, tags: foo, author: bob}\n  - {slug: [x], name: {y: z}, tags: [[u], v], author: {name: [w]}}\n"
    doc = rows(spark, {"short": text})["short"]
    first, second = doc["feeds"]
    assert doc["error"] is None
    assert first["tags"] == ["foo"] and first["author"] is None
    assert second["slug"] is None and second["name"] is None and second["tags"] == [None, "v"] and second["author"]["name"] is None


def test_a_plain_file_imported_twice_changes_nothing(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "feeds.yaml").write_text(GOOD, encoding="utf-8")
    files = read_yaml_folder(spark, str(tmp_path / "inbox"))
    store = str(tmp_path / "store")
    write_tables(empty_tables(spark), store)
    run_import(files, store)
    once = read_store(spark, store)
    run_import(files, store)
    twice = read_store(spark, store)
    assert {row["resource_name"] for row in twice.feeds.collect()} == {"feeds"}
    for before, after in ((once.feeds, twice.feeds), (once.tags, twice.tags), (once.states, twice.states)):
        assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))


def test_folder_source(spark, tmp_path):
    for name, text in [("one", GOOD), ("two", CASES["date_only"])]:
        folder = tmp_path / f"resource_name={name}"
        folder.mkdir()
        (folder / f"{name}.yaml").write_text(text, encoding="utf-8")
    files = read_yaml_folder(spark, str(tmp_path))
    got = {r["resource_name"]: r for r in read_documents(files).collect()}
    assert set(got) == {"one", "two"}
    assert got["one"]["feeds"][0]["description"] == "line one\nline two\n"
    sizes = {r["path"].rsplit("/", 1)[1]: r["size_bytes"] for r in files.collect()}
    assert sizes["one.yaml"] == len(GOOD.encode())


def test_a_long_document_is_read_item_by_item():
    # Made-up items.
    item = "  - slug: s{0}\n    name: n{0}\n    author:\n      name: a{0}\n    tags: [x{0}, y{0}]\n    description: d{0}\n"
    text = "version: 2024-03-01\nfeeds:\n" + "".join(item.format(i) for i in range(5000))
    tracemalloc.start()
    feeds = read_document(text)["feeds"]
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(feeds) == 5000 and feeds[4999]["tags"] == ["x4999", "y4999"]
    assert peak < 1.5 * kept


def test_aliases_and_repeated_keys_in_any_item():
    text = "version: 2024-03-01\nfeeds:\n  - &a {slug: a, name: n, tags: &t [x]}\n  - {slug: b, tags: *t}\n  - *a\n"
    assert [(item["slug"], item["tags"]) for item in read_document(text)["feeds"]] == [("a", ["x"]), ("b", ["x"]), ("a", ["x"])]
    text = "version: 2024-03-01\nfeeds:\n  - {slug: a, author: {name: b, name: c}}\n  - {slug: b}\n"
    assert read_document(text) == {"version_text": "2024-03-01", "feeds": None, "error": "repeated key 'name' at line 3"}


def test_python_workers_get_small_batches_of_large_files(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    files = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcdefghij', 1000) AS content")
    found = [row["size"] for row in files.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 5_000_000
