"""Long passages that occur more than once, found byte by byte over all documents with suffix arrays.

A match of `least` bytes can only be found where both copies are at hand, so
texts are cut into overlapping pieces by content: every window of `least`
bytes belongs to the piece around its smallest k-gram hash, its anchor, and
equal windows have equal anchors wherever they stand. Pieces whose anchor is
unique hold no match, and equal pieces match as a whole. Only what is left,
different pieces that agree around the same anchor, goes into suffix arrays,
many anchors to an array of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.text import SubstringHashes, map_blocks, output_schema, utf8, with_row
from feedsync.session import cut

# Bytes of an anchor. Longer ones repeat less often by chance, but give more and shorter pieces.
ANCHOR = 40

# Bytes that one suffix array is built over, about.
ARRAY_BYTES = 2 << 20

# An anchor with more different pieces than this is compared window by window, which any number of tasks can share.
MAX_PIECES = 4000

# Bits of the table that tells which documents take part in a join: one megabyte for all tasks.
FILTER_BITS = 1 << 23

_PLACE_BITS = 26


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _pieces(docs: DataFrame, least: int) -> DataFrame:
    """`anchor`, `content` (hashes), `key`, `start` and `size` of every piece of every text, and its `left` and `right`.

    A window holds its anchor and half of its other bytes or more on one side
    of it. `left` and `right` are hashes of the anchor with so many bytes on
    that side, null where the piece has fewer, so pieces with a window in
    common also have one of the two in common.
    """
    half = (least - ANCHOR + 1) // 2

    def side(hashes: SubstringHashes, start: np.ndarray, end: np.ndarray, inside: np.ndarray) -> pa.Array:
        value = hashes.of(np.where(inside, start, 0), np.where(inside, end, 0)) >> np.uint64(32)
        return pa.array(value.astype(np.uint32).view(np.int32), mask=~inside)

    def cut_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        starts = ends = at = np.zeros(0, np.int64)
        hashes = SubstringHashes(data)
        if len(data) >= least:
            place = np.arange(len(data) - ANCHOR + 1)
            value = hashes.of(place, place + ANCHOR)
            # The leftmost of the smallest values: a text position breaks ties.
            bits = np.uint64(max(_PLACE_BITS, int(len(data)).bit_length()))
            lowest = _sliding_minimum(value >> bits << bits | place.astype(np.uint64), least - ANCHOR + 1)
            sizes = np.diff(offsets)
            document = np.repeat(np.arange(len(sizes)), sizes)
            window = np.flatnonzero(document[:len(lowest)] == document[least - 1:])
            anchor = (lowest[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            if len(window):
                new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(window) > 1)))
                starts, at = window[new], anchor[new]
                ends = np.append(window[new[1:] - 1], window[-1]) + least
        owner = np.searchsorted(offsets, starts, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.of(at, at + ANCHOR).view(np.int64)), pa.array(hashes.of(starts, ends).view(np.int64)),
             batch.column("key").take(pa.array(owner)), pa.array(starts - offsets[owner], pa.int32()), pa.array(ends - starts, pa.int32()),
             side(hashes, at - half, at + ANCHOR, at - starts >= half), side(hashes, at, at + ANCHOR + half, ends - at - ANCHOR >= half)],
            ["anchor", "content", "key", "start", "size", "left", "right"])

    return map_blocks(docs, cut_up, f"anchor long, content long, key {docs.schema['key'].dataType.simpleString()}, start int, size int, left int, right int")


def _overlapping(kinds: DataFrame) -> DataFrame:
    """The `kinds` of pieces that may have a window in common with another kind; `hot` marks anchors with very many.

    Most pieces that meet in an anchor share a phrase by chance and nothing
    around it. They leave here, before any text is moved.
    """
    sides = kinds.select("anchor", "content", "first", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("hash")),
                                                                         F.struct(F.lit(1).alias("side"), F.col("right").alias("hash")))).alias("part"))
    sides = sides.select("anchor", "content", "first", "part.*").where("hash is not null")
    common = sides.groupBy("anchor", "side", "hash").agg(F.count("*").alias("kinds")).where("kinds > 1")
    found = cut(sides.join(common, ["anchor", "side", "hash"], "left_semi").groupBy("anchor", "content").agg(F.min("first").alias("first")))
    sizes = found.groupBy("anchor").agg((F.count("*") > MAX_PIECES).alias("hot"))
    return found.join(sizes, "anchor").select("first.*", "anchor", "hot")


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each position in suffix order, by the `depth` bytes that follow it; equal bytes share a rank.

    Ranks by the first 8 bytes are doubled in reach until they cover `depth`.
    """
    value = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        value = value[:-size] << np.uint64(8 * size) | value[size:]
    value, reach = value[:len(data)], min(8, depth)
    if depth < 8:
        value = value >> np.uint64(8 * (8 - depth))
    while True:
        order = np.argsort(value)
        ranked = value[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))[:len(data)]
        if reach == depth:
            return rank
        step = min(reach, depth - reach)
        # Past the end stands a rank below all others.
        follower = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        value, reach = rank * (len(rank) + 1) + follower, reach + step


def _nearest_smaller(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix in suffix order: bytes in common with the nearest suffix before it that has a smaller position.

    `common` holds the bytes shared with the direct neighbour before. Pointers
    jump over larger positions and carry the least common length along.
    """
    target = np.arange(len(position)) - 1
    shared = common.copy()
    waiting = np.flatnonzero((target >= 0) & (shared > 0))
    while len(waiting):
        waiting = waiting[position[target[waiting]] > position[waiting]]
        middle = target[waiting]
        shared[waiting] = np.minimum(shared[waiting], shared[middle])
        target[waiting] = target[middle]
        waiting = waiting[(shared[waiting] > 0) & (target[waiting] >= 0)]
    return shared


def longest_factors(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted `starts`: how many bytes from there on also follow an earlier, and a later, start.

    Lengths are capped at `depth`, and shorter ones are given as 0. The longest
    earlier match of a suffix is with the nearest suffix of smaller position on
    one of its two sides in suffix order; likewise for later ones.
    """
    rank = suffix_ranks(data, depth)[starts]
    place = np.argsort(rank, kind="stable")
    common = np.where(np.append(False, rank[place[1:]] == rank[place[:-1]])[:len(place)], depth, 0)
    turned = np.append(0, common[1:][::-1])[:len(place)]
    results = []
    for position in (place, -place):
        longest = np.empty(len(starts), np.int64)
        longest[place] = np.maximum(_nearest_smaller(position, common), _nearest_smaller(position[::-1], turned)[::-1])
        results.append(longest)
    return results[0], results[1]


def _matching_windows(texts: list[bytes], least: int, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of each window of `least` bytes that another window equals (an earlier one, if `keep_first`)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    windows = sizes - least + 1
    piece = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(piece)) - (np.cumsum(windows) - windows)[piece]
    earlier, later = longest_factors(data, (np.cumsum(sizes) - sizes)[piece] + offset, least)
    found = earlier >= least if keep_first else (earlier >= least) | (later >= least)
    return piece[found], offset[found]


def _joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans merged where they touch or overlap."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.append(True, start[1:] > end[:-1])[:len(start)]
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)] if len(start) else end


def _likely(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """`docs` with `likely`: true for every row whose key is in `keys`, and for few others.

    Keys set bits in a table of fixed size that all tasks hold, so that a join
    need not move the texts of documents it would drop.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    bit = (F.col("slot") % 64).cast("int")
    words = (keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))
    return (docs.withColumn("slot", slot).withColumn("word", F.floor(F.col("slot") / 64)).join(F.broadcast(words), "word", "left")
            .withColumn("likely", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("slot", "word", "bits"))


def _compared(docs: DataFrame, pieces: DataFrame, least: int, keep_first: bool) -> DataFrame:
    """Spans `key`, `start`, `end` that partly equal pieces around one anchor have in common."""
    kind = docs.schema["key"].dataType.simpleString()
    totals = pieces.where("not hot").agg(F.sum("size")).first()[0] or 0
    arrays = max(totals // ARRAY_BYTES, 1)
    lists = pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "size", "anchor", "hot"))).alias("pieces"))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text, wanted in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "pieces"))):
            text = text.encode()
            rows += [(p["anchor"], p["hot"], key, p["start"], text[p["start"]:p["start"] + p["size"]]) for p in wanted]
        anchor, hot, key, start, content = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(hot, pa.bool_()), pa.array(key, batch.column("key").type), pa.array(start, pa.int32()), pa.array(content, pa.binary())],
            ["anchor", "hot", "key", "start", "content"])

    wanted = _likely(docs, pieces.select("key")).where("likely").drop("likely")
    texts = map_blocks(wanted.join(lists, "key"), read, f"anchor long, hot boolean, key {kind}, start int, content binary")

    def match(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("start", "ascending")])
        piece, offset = _matching_windows(group.column("content").to_pylist(), least, keep_first)
        # Neighbouring windows make one span.
        new = np.append(True, (np.diff(piece) != 0) | (np.diff(offset) != 1))[:len(piece)]
        last = np.append(np.flatnonzero(new)[1:] - 1, len(piece) - 1)[:new.sum()]
        start = group.column("start").to_numpy()[piece[new]]
        return pa.table({"key": group.column("key").take(pa.array(piece[new])),
                         "start": pa.array(start + offset[new], pa.int32()), "end": pa.array(start + offset[last] + least, pa.int32())})

    spans = (texts.where("not hot").withColumn("array", F.pmod(F.xxhash64("anchor"), F.lit(arrays)))
             .select("array", "key", "start", "content").groupBy("array").applyInArrow(match, f"key {kind}, start int, end int"))
    if not pieces.where("hot").limit(1).count():
        return spans

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("content"))
        sizes = np.diff(offsets) - least + 1
        piece = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece]
        starts = offsets[piece] + offset
        return pa.RecordBatch.from_arrays(
            [pa.array(SubstringHashes(data).of(starts, starts + least).view(np.int64)), batch.column("key").take(pa.array(piece)),
             pa.array(batch.column("start").to_numpy()[piece] + offset, pa.int32())], ["window", "key", "start"])

    windows = cut(map_blocks(texts.where("hot").select("key", "start", "content"), split, f"window long, key {kind}, start int", "content"))
    several = windows.groupBy("window").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")).where("copies > 1")
    found = windows.join(several, "window")
    if keep_first:
        found = found.where(F.struct("key", "start") != F.col("first"))
    return spans.union(found.select("key", "start", (F.col("start") + least).alias("end")))


def repeated_spans(docs: DataFrame, least: int = 200, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `spans`: byte ranges (start, end) covered by strings of `least` bytes that also start elsewhere.

    Elsewhere is any other place in any text, the same one included. With
    `keep_first`, the first copy in the order of key and position stays out of
    the spans. Spans are sorted and may overlap. Texts without a repeated
    string have no row; keys must be unique and rows without one are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("key").isNotNull() & F.col("text").isNotNull())
    pieces = _pieces(docs, least)
    repeated = pieces.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1").select("anchor")
    shared = cut(pieces.join(repeated, "anchor", "left_semi"))
    kinds = cut(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "size")).alias("first"),
                                                            F.min("left").alias("left"), F.min("right").alias("right")))
    to_compare = cut(_overlapping(kinds))
    copies = shared.join(kinds.where("copies > 1").select("content", "first"), "content")
    if keep_first:
        copies = copies.where((F.col("key") != F.col("first.key")) | (F.col("start") != F.col("first.start")))
    spans = copies.select("key", "start", (F.col("start") + F.col("size")).alias("end")).union(_compared(docs, to_compare, least, keep_first))
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).withColumnRenamed("key", key)


def remove_repeats(docs: DataFrame, least: int = 200, keep_first: bool = True, whole_characters: bool = True,
                   key: str = "doc_id", text: str = "text", beside: list[str] | None = None) -> DataFrame:
    """`key`, `n_bytes`, `removed` and `kept` for every row of `docs`: its UTF-8 text without its `repeated_spans`.

    `removed` lists the maximal removed byte ranges in order and `kept` is what
    is left, as bytes. With `whole_characters`, a character that lies only
    partly in a range stays, so that `kept` is valid UTF-8. A null text counts
    as empty, and a text with a null key loses nothing. Repeated rows of one key
    and text stay as often as they come. The columns named in `beside` come
    along in the struct `row`; others are ignored.
    """
    spans = repeated_spans(docs, least, keep_first, key, text)

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for content, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = (content or "").encode()
            ranges = []
            if found:
                start, end = _joined(np.array([s["start"] for s in found]), np.array([s["end"] for s in found]))
                if whole_characters:
                    edge = np.append((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, True)
                    edges = np.flatnonzero(edge)
                    start, end = edges[np.searchsorted(edges, start)], edges[np.searchsorted(edges, end, side="right") - 1]
                ranges = list(zip(start.tolist(), end.tolist()))
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in ranges])
            borders = [0, *(x for pair in ranges for x in pair), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        rows = [name for name in batch.schema.names if name == "row"]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary()), *map(batch.column, rows)],
            ["key", "n_bytes", "removed", "kept", *rows])

    spans = cut(spans.withColumnRenamed(key, "key"))
    texts = with_row(docs, key, text, beside)
    flagged = _likely(texts, spans)
    joined = (flagged.where("likely").drop("likely").join(spans, "key", "left")
              .unionByName(flagged.where("not likely").drop("likely").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))))
    output = output_schema(texts, "n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
    return map_blocks(joined, remove, output).withColumnRenamed("key", key)
