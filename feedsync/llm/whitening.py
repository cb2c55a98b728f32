"""Whitening of embeddings: vectors turned and scaled so that their components have unit variance and no correlation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.spectral import EPS, leading_components
from feedsync.session import ship_package

# Entries become whole numbers of 1/64, moved up to be positive, so that sums are exact in any order.
STEPS = 64
OFFSET = 1_000_000

OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """A row for every vector and component: `key`, `component` from 1, and its value in `whitened`.

    Components are the unit eigenvectors of the covariance of all vectors, by
    falling variance; `explained` is the component's share of the variance,
    `n` the number of vectors, `deviation` the exact sum of (n * x - sum of x)
    squared over the entries x of the vector (null beyond the range of a long),
    and `identity_error` how far the covariance of the result is from the
    identity. There are fewer components if the vectors have fewer dimensions,
    and none without variance. Vectors that are null, empty or hold a null,
    infinite or NaN entry are left out, as are those of another length than most
    (the longer, if two are as common). Repeated rows and null keys count like
    others. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    output = f"key {rows.schema['key'].dataType.simpleString()}, {OUTPUT}"
    size, count, sums = _totals(rows)
    variance = _covariance(rows, count, sums, np.eye(size))
    values, axes = leading_components(variance, components)
    spread = values > size * EPS * max(values, default=0)
    values, axes = values[spread], axes[:, spread] / np.sqrt(values[spread])
    error = float(np.abs(_covariance(rows, count, sums, axes) - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(variance) if len(values) else values
    fitted = vectors.sparkSession.sparkContext.broadcast((count, sums, axes, explained, error))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, axes, explained, error = fitted.value
        for batch in batches:
            found, entries = _entries(batch.column("vector"), len(sums))
            moved = count * entries - sums
            white = moved / max(count, 1) @ axes
            large = (moved.astype(float) ** 2).sum(axis=1) >= 2.0 ** 62
            deviation = pa.array((moved ** 2).sum(axis=1), mask=large)
            rows, parts = white.shape
            each = np.repeat(np.arange(rows), parts)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(found[each])), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), count)), deviation.take(pa.array(each)), pa.array(white.ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(len(each), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, output).withColumnRenamed("key", key)


def _entries(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and entries, as whole numbers, of the vectors of one size that have no null or non-finite entry."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    found = np.flatnonzero(sizes == size)
    matrix = flat[(np.cumsum(sizes, dtype=np.int64) - sizes)[found][:, None] + np.arange(size)]
    whole = np.isfinite(matrix).all(axis=1)
    return found[whole], np.floor(STEPS * matrix[whole]).astype(np.int64) + OFFSET


def _totals(rows: DataFrame) -> tuple[int, int, np.ndarray]:
    """Size and number of the vectors of the commonest size, and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for size in pc.unique(pc.list_value_length(batch.column("vector"))).drop_null().to_pylist():
                if size:
                    _, entries = _entries(batch.column("vector"), size)
                    count, sums = totals.get(size, (0, 0))
                    totals[size] = count + len(entries), sums + entries.sum(axis=0)
        yield pa.RecordBatch.from_pylist([{"size": size, "n": count, "sums": sums.tolist()} for size, (count, sums) in totals.items() if count],
                                         schema=pa.schema([("size", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = rows.select("vector").mapInArrow(add, "size int, n long, sums array<long>")
    totals = (parts.select("size", "n", F.posexplode("sums").alias("place", "part")).groupBy("size", "place")
              .agg(F.sum("n").alias("n"), F.sum("part").alias("total")))
    # One row per entry of a vector.
    most = totals.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
    best = most.orderBy(F.desc("n"), F.desc("size")).first()
    return (best["size"], best["n"], np.array([entry["total"] for entry in best["sums"]])) if best else (0, 0, np.zeros(0, np.int64))


def _covariance(rows: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors along `axes` (columns), from vectors centred first."""
    size = axes.shape[1]
    if not size or not count:
        return np.zeros((size, size))
    fitted = rows.sparkSession.sparkContext.broadcast((count, sums, axes))
    schema = pa.schema([("place", pa.int32()), ("products", pa.list_(pa.float64()))])

    def as_rows(places: list[int], products: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(products, pa.list_(pa.float64()))], schema=schema)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, axes = fitted.value
        total = np.zeros((size, size))
        for batch in batches:
            moved = (count * _entries(batch.column("vector"), len(sums))[1] - sums) / count @ axes
            total += moved.T @ moved
        yield as_rows(list(range(size)), list(total))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, products in zip(batch.column("place").to_pylist(), batch.column("products")):
                totals[place] = totals.get(place, 0) + products.values.to_numpy()
        yield as_rows(list(totals), list(totals.values()))

    # Each task brings one row for every row of the matrix; those of a place are added up by one task, a row at a time.
    added = (rows.select("vector").mapInArrow(multiply, "place int, products array<double>").repartition("place")
             .mapInArrow(add, "place int, products array<double>").collect())
    return np.array([row["products"] for row in sorted(added, key=lambda row: row["place"])]) / count
