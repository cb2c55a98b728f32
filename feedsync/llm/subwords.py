"""Byte-pair subword encoding and decoding of whole texts by merge rounds over flat numpy arrays.

Ids equal those of the SentencePiece library for models that leave the text as
it is (identity normalisation, one space put before the text, byte fallback).
"""

from __future__ import annotations

import codecs
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.text import map_blocks, output_schema, with_row
from feedsync.llm.vocabulary import SPACE_MARK, Vocabulary

_NO_PAIR = np.iinfo(np.int32).max


def _each_byte(error: UnicodeError):
    """One replacement character for each byte that is no valid UTF-8."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("feedsync-each-byte", _each_byte)


# Encoded segments that a task keeps for its next texts, at most.
KEPT_SEGMENTS = 400_000


# Slots by which pairs are looked up: several times as many as a vocabulary has pairs.
_SLOT_BITS = 20


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class _Numbering(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class SubwordCoder:
    """Encodes and decodes with one vocabulary. Small enough to be sent to every task.

    A text is cut where no piece can reach across: before a run of spaces, and
    around line feeds when no piece holds one. Equal segments are encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        texts = vocabulary.ids
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in texts):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.end_id = vocabulary.end_id
        self.first_byte = vocabulary.first_byte_id
        alone = "" if any("\n" in piece for piece in texts) else "\n"
        self.segments = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}{alone}]+|{SPACE_MARK}+" + ("|\n" if alone else ""))
        self.letters = {ord(piece): i for piece, i in texts.items() if len(piece) == 1}
        order = {score: rank for rank, score in enumerate(sorted({vocabulary.scores[i] for i in texts.values()}, reverse=True))}
        self.size = len(pieces)
        pairs = sorted(
            (texts[piece[:cut]] * self.size + texts[piece[cut:]], i, order[vocabulary.scores[i]])
            for piece, i in texts.items() for cut in range(1, len(piece))
            if piece[:cut] in texts and piece[cut:] in texts)
        self.pairs, self.merged, self.ranks = (np.array(column, np.int64) for column in zip(*pairs))
        self.ranks = self.ranks.astype(np.int32)
        self.slots = None
        raw = [bytes([i - self.first_byte]) if kind == "byte" else b"" if kind == "control" else
               " ⁇ ".encode() if kind == "unknown" else piece.replace(SPACE_MARK, " ").encode()
               for i, (piece, kind) in enumerate(zip(pieces, vocabulary.kinds))]
        self.raw = np.array(raw, object)
        self.marked = np.array([piece.startswith(SPACE_MARK) for piece in pieces])

        self._forget()

    def _forget(self):
        """Drop the segments encoded so far."""
        self.numbers, self.ids, self.sizes = _Numbering(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _slots(self) -> np.ndarray:
        """The place of the pair in each slot, -1 for slots that several share, and any place for empty ones."""
        slot = _slot(self.pairs)
        slots = np.zeros(1 << _SLOT_BITS, np.int64)
        slots[slot] = np.arange(len(slot))
        slots[np.bincount(slot, minlength=len(slots)) > 1] = -1
        return slots

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair's merge, the lowest first, and the pair's place in the table."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        if self.slots is None:
            self.slots = self._slots()
        # Most pairs are found, or known to have no merge, by one look at their slot.
        at = self.slots.take(_slot(key))
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.pairs, key[shared]), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NO_PAIR), at

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all segments and the number of ids of each.

        Every round merges, in each segment at once, the pair of lowest rank at
        its leftmost places, and drops segments without a pair from the work.
        """
        points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        # A character without a piece is held as a negative number; it never merges.
        by_point = np.zeros(points.max(initial=0) + 1, np.int64)
        by_point[points] = 1
        known = np.flatnonzero(by_point)
        by_point[known] = [self.letters.get(p, -p - 1) for p in known.tolist()]
        symbols = by_point[points]
        owner = np.repeat(np.arange(len(segments)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # Each symbol holds the rank of its pair with the next one; a merge changes only the pairs beside it.
        rank, at = np.full(len(symbols), _NO_PAIR, np.int32), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols) - 1)
        while len(symbols):
            found, at[changed] = self._rank(symbols[changed], symbols[changed + 1])
            rank[changed] = np.where(owner[changed] == owner[changed + 1], found, _NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(lowest, sizes)
            chosen = self._leftmost(symbols, owner, rank, at, np.flatnonzero((rank == lowest) & (rank != _NO_PAIR)))
            finished = lowest == _NO_PAIR
            done.append((owner[finished], symbols[finished]))
            symbols[chosen] = self.merged[at[chosen]]
            # The merged symbol takes over the place of the pair that its second half formed.
            rank[chosen] = _NO_PAIR
            keep = ~finished
            keep[chosen + 1] = False
            place = np.cumsum(keep)[chosen] - 1
            symbols, owner, rank, at = symbols[keep], owner[keep], rank[keep], at[keep]
            changed = np.concatenate([place[place > 0] - 1, place[place < len(symbols) - 1]])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(segments), np.int64)
        owner, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(owner[order], symbols[order], len(segments))

    def _leftmost(self, symbols, owner, rank, at, chosen):
        """The places to merge in this round.

        Later places of the same pair join the first only if no merge makes a
        pair that would have its turn before them.
        """
        later = np.append(False, owner[chosen[1:]] == owner[chosen[:-1]]) if len(chosen) else np.zeros(0, bool)
        if not later.any():
            return chosen
        several = np.isin(owner[chosen], owner[chosen[later]])
        place = chosen[several]
        new = self.merged[at[place]]
        before, after = np.maximum(place - 1, 0), np.minimum(place + 2, len(symbols) - 1)
        next_pair = np.minimum(place + 2, len(at) - 1)
        unsafe = np.append(np.diff(place) == 1, False) & np.append(owner[place[1:]] == owner[place[:-1]], False)
        for left, right, inside in (
            (symbols[before], new, owner[before] == owner[place]),
            (new, symbols[after], owner[after] == owner[place]),
            (new, new, np.full(len(place), True)),
            (new, self.merged[at[next_pair]], (rank[next_pair] == rank[place]) & (owner[next_pair] == owner[place])),
        ):
            unsafe |= inside & (self._rank(left, right)[0] <= rank[place])
        single = np.isin(owner[chosen], owner[place[unsafe]])
        return chosen[~(single & later)]

    def _with_bytes(self, owner, symbols, count):
        """Replace characters without a piece by the ids of their bytes."""
        missing = np.flatnonzero(symbols < 0)
        if len(missing):
            raw = [chr(-p - 1).encode() for p in symbols[missing].tolist()]
            repeats = np.ones(len(symbols), np.int64)
            repeats[missing] = [len(r) for r in raw]
            first = np.cumsum(repeats) - repeats
            owner, symbols = np.repeat(owner, repeats), np.repeat(symbols, repeats)
            sizes = repeats[missing]
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            symbols[np.repeat(first[missing], sizes) + offset] = np.frombuffer(b"".join(raw), np.uint8) + self.first_byte
        return symbols, np.bincount(owner, minlength=count)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, each closed by the end id, and each text's start plus the end of the last."""
        found = [self.segments.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        if len(self.numbers) > KEPT_SEGMENTS:
            self._forget()
        known = len(self.numbers)
        codes = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(found)), np.int64)
        new_ids, new_sizes = self.encode_segments(list(islice(self.numbers, known, None)))
        ids = self.ids = np.concatenate([self.ids, new_ids])
        sizes = self.sizes = np.concatenate([self.sizes, new_sizes])
        starts = np.cumsum(sizes) - sizes
        # Copy each segment's ids to every place where it stands, then add the end ids.
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        offset = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        placed = ids[np.repeat(starts[codes], counts) + offset]
        bounds = ends[np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int64)]
        return np.insert(placed, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids; the space put before the text is taken away again."""
        raw = b"".join(self.raw[ids])
        first = next((i for i in ids if self.raw[i]), self.end_id)
        if self.marked[first]:
            raw = raw[1:]
        return raw.decode("utf-8", "feedsync-each-byte")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", beside: list[str] | None = None) -> DataFrame:
    """`key`, the ids of every whole text with an end id, and the text that those ids decode to.

    One row per input row. A null text counts as empty and gives just the end
    id. A null key stays null. The columns named in `beside` come along in the
    struct `row`; others are ignored.
    """
    coder = SubwordCoder(vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = coder.encode(batch.column("text").to_pylist())
        decoded = [coder.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("key"), lists, pa.array(decoded, pa.string()), *batch.columns[2:]],
                                          ["key", "ids", "decoded", *batch.schema.names[2:]])

    texts = with_row(docs, key, text, beside)
    output = output_schema(texts, "ids array<int>, decoded string")
    return map_blocks(texts, encode, output).withColumnRenamed("key", key)
