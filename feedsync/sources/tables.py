"""The three stored tables, read with declared schemas and written as complete sets.

Parquet tables cannot be changed in place, so every job writes a new set of
tables: feeds, then the tag dictionary, then resource states. It does so in a
folder of its own, which becomes generation `set-<n>` of the store by one
rename. Readers never see a half-written set, and a job that stops leaves the
newest one as it is. The rename fails if that generation exists, so a set never
replaces one that it does not build on: `update_store` then runs the job again
on the newer set. This asks for a file system where renaming a folder is one
step that fails if the target exists, such as HDFS or a local disk.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from feedsync.schemas import FEED_SCHEMA, STATE_SCHEMA, TAG_SCHEMA
from feedsync.session import checkpoint_dir

FEEDS = "feed_rows"
TAGS = "feed_tags"
STATES = "resource_states"

# What jobs keep beside the tables of a set: verdicts on files, rules that files broke, rejected change rows.
DECISIONS = "_decisions"
VIOLATIONS = "_violations"
QUARANTINE = "_quarantine"


@dataclass(frozen=True)
class Tables:
    """The stored feeds, tag dictionary and per-resource versions."""

    feeds: DataFrame
    tags: DataFrame
    states: DataFrame

    def of_resources(self, names: DataFrame) -> Tables:
        """The feeds and versions of the resources in `names`, with the whole dictionary."""
        return Tables(*[df if df is self.tags else df.join(names, "resource_name", "left_semi") for df in (self.feeds, self.tags, self.states)])

    def register(self, prefix: str = "") -> None:
        """Expose the tables and the decoded read view to SQL by name."""
        from feedsync.operators.dictionary import feeds_with_tag_names

        self.feeds.createOrReplaceTempView(prefix + "feeds")
        self.tags.createOrReplaceTempView(prefix + "feed_tags")
        self.states.createOrReplaceTempView(prefix + "resource_states")
        feeds_with_tag_names(self.feeds, self.tags).createOrReplaceTempView(prefix + "feeds_with_tag_names")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, feeds_path: str, tags_path: str, states_path: str) -> Tables:
    """Scan the three tables from explicit paths."""
    return Tables(
        _read(spark, feeds_path, FEED_SCHEMA),
        _read(spark, tags_path, TAG_SCHEMA),
        _read(spark, states_path, STATE_SCHEMA),
    )


def read_table_folder(spark: SparkSession, folder: str, suffix: str = ".parquet") -> Tables:
    """Scan `<folder>/feed_rows<suffix>`, `feed_tags<suffix>` and `resource_states<suffix>`."""
    folder = folder.rstrip("/")
    return read_tables(
        spark,
        f"{folder}/{FEEDS}{suffix}",
        f"{folder}/{TAGS}{suffix}",
        f"{folder}/{STATES}{suffix}",
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


_GENERATION = re.compile(r"set-(\d+)")


class NewerSetError(RuntimeError):
    """Another job has committed a set of this number meanwhile."""


def sets_holding(spark: SparkSession, store: str, part: str) -> list[str]:
    """Names of the `set-*` folders of a store that hold `part` (a relative path), in name order.

    One glob over the store, so the cost does not grow with a call per
    generation as a stream adds them.
    """
    store = store.rstrip("/")
    fs, _, jvm = _fs(spark, store)
    # The store's own characters are matched literally.
    literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", store)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{literal}/set-*/{part}")) or []
    depth = part.count("/") + 1
    names = []
    for status in found:
        path = status.getPath()
        for _ in range(depth):
            path = path.getParent()
        names.append(path.getName())
    return sorted(names)


def complete_folders(spark: SparkSession, store: str) -> dict[int, str]:
    """Generation number to the folder of a complete write of it."""
    found = {}
    for name in sets_holding(spark, store, f"{STATES}/_SUCCESS"):
        m = _GENERATION.fullmatch(name)
        if m:
            found.setdefault(int(m.group(1)), f"{store.rstrip('/')}/{name}")
    return found


def generations(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete generations in a store, ascending."""
    return sorted(complete_folders(spark, store))


def generation_folder(spark: SparkSession, store: str, generation: int) -> str | None:
    """Folder of a complete write of `generation`, or None."""
    return complete_folders(spark, store).get(generation)


def set_parts(spark: SparkSession, store: str, part: str) -> list[str]:
    """Folders `<set>/<part>` of all complete sets that hold one, oldest first."""
    done = complete_folders(spark, store)
    holding = set(sets_holding(spark, store, part))
    return [f"{done[number]}/{part}" for number in sorted(done) if done[number].rsplit("/", 1)[1] in holding]


def new_store(spark: SparkSession, label: str) -> str:
    """A fresh folder for a table store under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def read_store(spark: SparkSession, store: str, generation: int | None = None) -> Tables:
    """Read the newest complete generation of a table store, or the given one."""
    done = complete_folders(spark, store)
    if not done:
        raise FileNotFoundError(f"no complete table set under {store}")
    folder = done[max(done) if generation is None else generation]
    return read_table_folder(spark, folder, suffix="")


def write_tables(tables: Tables, store: str, generation: int | None = None, extras: dict | None = None) -> str:
    """Write and commit a new set, resource_states last; returns its folder.

    `generation` is its number, by default one above the newest there is. If
    the store has that number by the time all is written, NewerSetError is
    raised and the store stays as it is. `extras` map names to DataFrames, such
    as per-file decisions, or to functions that write to a path they are given;
    they go into the folder before the tables.
    """
    spark = tables.feeds.sparkSession
    store = store.rstrip("/")
    if generation is None:
        generation = max(generations(spark, store), default=-1) + 1
    attempt = f"{store}/attempt-{uuid.uuid4().hex}"
    for name, frame in (extras or {}).items():
        frame(f"{attempt}/{name}") if callable(frame) else frame.write.parquet(f"{attempt}/{name}")
    # Sorting by key within files keeps Parquet min/max statistics useful for
    # key lookups without adding a shuffle.
    tables.feeds.sortWithinPartitions("resource_name", "slug").write.parquet(f"{attempt}/{FEEDS}")
    tables.tags.write.parquet(f"{attempt}/{TAGS}")
    tables.states.write.parquet(f"{attempt}/{STATES}")
    target = f"{store}/set-{generation}"
    _rename(spark, attempt, target)
    return target


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in one step, or raise NewerSetError if the target exists."""
    _, path, jvm = _fs(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(path, jvm.org.apache.hadoop.fs.Path(target), options)
    except Py4JJavaError:
        if _fs(spark, target)[0].exists(jvm.org.apache.hadoop.fs.Path(target)):
            raise NewerSetError(target) from None
        raise


def update_store(spark: SparkSession, store: str, job: Callable[[Tables], tuple[Tables, dict] | None]) -> str | None:
    """Run `job` on the newest set and commit what it returns: new tables and extras (see `write_tables`), or None for no change.

    If another set was committed meanwhile, the job runs again on that one, so
    that no change of either is lost. Returns the new set's folder. A job that
    takes longer than the others leave it between two commits never gets
    through: stop streams that write every few minutes before a long import.
    """
    while True:
        newest = max(generations(spark, store), default=None)
        if newest is None:
            raise FileNotFoundError(f"no complete table set under {store}")
        result = job(read_store(spark, store, newest))
        if result is None:
            return None
        try:
            return write_tables(result[0], store, newest + 1, result[1])
        except NewerSetError:
            continue


def materialize(tables: Tables) -> Tables:
    """The tables computed once and kept in the shared checkpoint folder, lineage cut."""
    checkpoint_dir(tables.feeds.sparkSession)
    return Tables(*(df.checkpoint(eager=True) for df in (tables.feeds, tables.tags, tables.states)))


def empty_tables(spark: SparkSession) -> Tables:
    """Empty tables: writing them is the initialise and reset step."""
    return Tables(
        spark.createDataFrame([], FEED_SCHEMA),
        spark.createDataFrame([], TAG_SCHEMA),
        spark.createDataFrame([], STATE_SCHEMA),
    )
