"""Spark session settings the library relies on."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()

# Times are UTC wall-clock values; adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time. Python workers get rows in
# batches of a few megabytes, so that their memory does not grow with a partition.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume to an existing session and ship the package."""
    for key, value in SESSION_CONF.items():
        if not key.startswith("spark.ui."):
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, as `--py-files` would.

    The package is zipped once per SparkContext and added with addPyFile,
    which distributes it to every executor.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    folder = tempfile.mkdtemp(prefix="feedsync-code-")
    path = os.path.join(folder, "feedsync.zip")
    with open(path, "wb") as out:
        out.write(buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def cut(df):
    """`df` computed once and saved in the shared checkpoint folder, its lineage cut.

    Later plans read the saved rows instead of re-planning and re-running the
    steps before, and a lost executor does not send them back to the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, registered for checkpoint().

    Lineage cuts, stream progress and stream table stores live there, so on a
    cluster it must be a folder every executor can reach, and the library
    refuses to run without it. Only a local-mode session without the setting
    gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="feedsync-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder
