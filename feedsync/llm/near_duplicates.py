"""Near-duplicate documents: MinHash tables keyed by pairs of bands find candidates, full shingle sets confirm them.

A band is a few MinHash values of a document. Two collections of BANDS bands
each give BANDS * BANDS table keys, one for every pair of a band from either,
so a table costs no MinHash values of its own. Documents that share a table are
in one candidate cluster. Within each cluster all full sets are compared, so
that no link is lost to the choice of a representative.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.components import connected_components
from feedsync.llm.text import LOWER, SubstringHashes, map_blocks, mix, ngrams, utf8, words
from feedsync.session import cut

# Bands in each of the two collections, and MinHash values in a band. A pair at a similarity of 0.85
# shares no band of a collection with a chance of about 1 in 90,000.
BANDS = 12
BAND_VALUES = 3

# A cluster is compared in blocks of at most about this many documents and bytes of text.
BLOCK_DOCUMENTS = 400
BLOCK_TEXT = 8 << 20

_SEEDS = np.random.default_rng(85).integers(1, 1 << 63, 2 * BANDS * BAND_VALUES, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and each text's first plus the end of the last.

    A-Z count as a-z. A text of fewer words than `size` has all its words as
    its one shingle; a text without a word has none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = SubstringHashes(data).of(starts, ends)
    shingles, at = ngrams(hashes, first, size)
    document = np.repeat(np.arange(len(column)), np.diff(first))[at]
    for count in range(1, size):
        short = np.flatnonzero(np.diff(first) == count)
        value = np.full(len(short), count, np.uint64)
        for k in range(count):
            value = mix(value + hashes[first[short] + k])
        shingles, document = np.concatenate([shingles, value]), np.concatenate([document, short])
    order = np.lexsort((shingles, document))
    shingles, document = shingles[order], document[order]
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[fresh], np.searchsorted(document[fresh], np.arange(len(column) + 1))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """`key`, `n_shingles`, `set_id` (equal for equal sets) and the bands of both collections."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, first = shingle_sets(batch.column("text"), size)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        bands = np.zeros((len(full), 2 * BANDS), np.uint64)
        set_id = np.zeros(len(counts), np.uint64)
        if len(full):
            starts = first[:-1][full]
            set_id[full] = mix(np.add.reduceat(mix(shingles), starts) ^ counts[full].astype(np.uint64))
            for number, seed in enumerate(_SEEDS):
                values = shingles * seed
                values ^= values >> np.uint64(32)
                values *= np.uint64(0xD6E8FEB86659FD93)
                band = number // BAND_VALUES
                bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(values, starts) + np.uint64(band + 1))
        sizes = np.zeros(len(counts), np.int64)
        sizes[full] = BANDS
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        sides = [pa.ListArray.from_arrays(offsets, pa.array(bands[:, side].ravel().view(np.int64)))
                 for side in (slice(None, BANDS), slice(BANDS, None))]
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts), pa.array(set_id.view(np.int64)), *sides],
                                          ["key", "n_shingles", "set_id", "left", "right"])

    return map_blocks(docs, sign, f"key {docs.schema['key'].dataType.simpleString()}, n_shingles long, set_id long, "
                                  "left array<long>, right array<long>")


def _clusters(signed: DataFrame) -> DataFrame:
    """`node` and `root` of all candidate clusters, from documents with different sets."""
    bands = signed.select("key", F.explode(F.concat("left", "right")).alias("band"))
    repeated = bands.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1").select("band")
    # Only a band that another document has can be half of a shared table key.
    shared = bands.join(repeated, "band").groupBy("key").agg(F.collect_set("band").alias("bands"))
    tables = (signed.join(shared, "key")
              .select("key", F.explode(F.array_intersect("left", "bands")).alias("a"), F.array_intersect("right", "bands").alias("right"))
              .select("key", "a", F.explode("right").alias("b"))
              .select("key", F.xxhash64("a", "b").alias("table")))
    tables = cut(tables)
    first = tables.groupBy("table").agg(F.min("key").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("table", "first")
    # One shared table suffices: two like documents may meet a different third one in each of theirs.
    met = tables.join(first, "table").where("key <> first").select(F.col("key").alias("a"), F.col("first").alias("b")).distinct()
    return connected_components(met)


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges `a`, `b` that connect all linked documents of each cluster; `members` has key, text and cluster."""
    blocks = (members.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("bytes"))
              .select("cluster", F.ceil(F.greatest(F.col("rows") / BLOCK_DOCUMENTS, F.col("bytes") / BLOCK_TEXT, F.lit(1))).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # Every two blocks of a cluster meet in one group; a cluster of one block is one group.
    paired = (members.join(blocks, "cluster")
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "text", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        linked = link_sets(*shingle_sets(group.column("text").combine_chunks(), size), percent)
        # The smallest key of each linked part stands for it.
        least = pd.Series(keys).groupby(linked).transform("min").to_numpy()
        other = keys != least
        return pa.table({"a": pa.array(keys[other], group.column("key").type), "b": pa.array(least[other], group.column("key").type)})

    kind = members.schema["key"].dataType.simpleString()
    return paired.groupBy("cluster", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def link_sets(shingles: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set, equal for sets that links of at least `percent` similarity connect."""
    counts = np.diff(first)
    _, column, uses = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(counts)), counts)
    several = uses[column] > 1
    _, column = np.unique(column[several], return_inverse=True)
    row = row[several]
    common = np.zeros((len(counts), len(counts)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(counts), width), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    union = counts[:, None] + counts[None, :] - common
    links = (100 * common >= percent * union) & (common > 0)
    np.fill_diagonal(links, True)
    label = np.arange(len(counts))
    while True:
        lower = np.where(links, label[None, :], len(counts)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """`key`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    Two documents are linked if their sets of `size`-word shingles have a
    Jaccard similarity of at least `percent` per cent. `component_id` is the
    smallest key that a document reaches over links, itself included, and
    `kept` marks the documents that are their own `component_id`: one for each
    group. Null, empty and blank texts are linked with nothing. A row with a
    null key is linked with nothing and kept, and has no `component_id`. Other
    columns of `docs` are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = cut(_signatures(docs, size))
    usable = signed.where("key is not null and n_shingles > 0")
    # Documents with equal sets are one from here on, by their smallest key.
    copies = cut(usable.groupBy("set_id").agg(F.min("key").alias("copy_of")))
    distinct = usable.join(copies.select(F.col("copy_of").alias("key")), "key", "left_semi")
    clusters = _clusters(distinct)
    members = clusters.select(F.col("node").alias("key"), F.col("root").alias("cluster"))
    members = members.union(members.select("cluster", "cluster").distinct())
    links = _links(docs.join(members, "key"), size, percent)
    roots = connected_components(links).toDF("copy_of", "root")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "copy_of")).otherwise(F.col("key"))
    return (signed.join(copies, "set_id", "left").join(roots, "copy_of", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("key").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
