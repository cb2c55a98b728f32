"""Scores of texts under a language model: log-probabilities from a causal attention model over subword ids.

A text is its words in lower case (A-Z), encoded word by word, and an end
token. The attention model gives the class of the next subword; counts over the
whole training corpus give the subword within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.llm.attention import GROUPS, MEMBERS, WIDTH, WINDOW, AttentionModel, windows
from feedsync.llm.sampling import thin
from feedsync.llm.subwords import KEPT_SEGMENTS, SubwordCoder
from feedsync.llm.text import LOWER, SubstringHashes, map_blocks, map_parts, per_text, utf8, words
from feedsync.llm.vocabulary import SPACE_MARK, Vocabulary
from feedsync.session import cut

# Texts that the attention weights start from, about, at most, and context windows from each. All texts refine them.
TRAINING_TEXTS = 3000
TEXT_WINDOWS = 64

# Classes of subwords that are told apart by context, and the frequent subwords whose nearness decides.
CLASSES = GROUPS * MEMBERS
NEIGHBOURS = 128

# The most frequent words, whose counts every task holds. Counts of all other words are joined.
FREQUENT_WORDS = 100_000

# Windows scored at once: few enough that their class scores stay in a core's cache.
_BATCH = 192


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place of each, and each value's index among them; only distinct values are sorted."""
    found = pa.array(values).dictionary_encode()
    distinct, number = found.dictionary.to_numpy(), found.indices.to_numpy()
    order = np.argsort(distinct)
    index = np.empty(len(order), np.int64)
    index[order] = np.arange(len(order))
    one = np.empty(len(order), np.int64)
    one[number] = np.arange(len(number))
    return distinct[order], one[order], index[number]


class _WordCoder:
    """Subword ids of the words of a block; a word seen before in the same task is not encoded again."""

    def __init__(self, vocabulary: Vocabulary):
        self.coder = SubwordCoder(vocabulary)
        self._forget()

    def _forget(self):
        """Drop the words encoded so far: their hashes in order, the number of each, and the ids by number."""
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def distinct(self, data: np.ndarray, offsets: np.ndarray):
        """Hashes of the distinct words, a function that spells those at given places, each word's index among them, and each text's first word."""
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        hashes, one, inverse = _distinct(SubstringHashes(data).of(starts, ends))

        def spell(at) -> pa.Array:
            begin, sizes = starts[one[at]], (ends - starts)[one[at]]
            borders = np.concatenate([[0], np.cumsum(sizes)])
            letters = data[np.repeat(begin - borders[:-1], sizes) + np.arange(borders[-1])]
            return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(letters))

        return hashes, spell, inverse, first

    def encode(self, spellings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of words, and each word's start plus the end of the last."""
        if not any(SPACE_MARK in word for word in spellings):
            # Each word is one segment.
            ids, sizes = self.coder.encode_segments([SPACE_MARK + word for word in spellings])
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        ids, bounds = self.coder.encode(spellings)
        # The coder closes every text with an end id; here only whole texts end.
        return np.delete(ids, bounds[1:] - 1), bounds - np.arange(len(bounds))

    def _numbered(self, hashes: np.ndarray, spell) -> np.ndarray:
        """Numbers of distinct words given by their hashes in order; new ones are encoded."""
        if len(self.hashes) > KEPT_SEGMENTS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            ids, bounds = self.encode(spell(new).to_pylist())
            self.numbers = np.insert(self.numbers, at[new], len(self.bounds) - 1 + np.arange(len(new)))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids, self.bounds = np.concatenate([self.ids, ids]), np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            at = np.searchsorted(self.hashes, hashes)
        return self.numbers[at]

    def sequences(self, data: np.ndarray, offsets: np.ndarray):
        """Hashes and inverse of the words, word bounds, and the ids of whole texts with an end id, with their bounds."""
        hashes, spell, inverse, first = self.distinct(data, offsets)
        number = self._numbered(hashes, spell)[inverse]
        begin = self.bounds[number]
        counts = self.bounds[number + 1] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = self.ids[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        borders = ends[first]
        return hashes, inverse, first, np.insert(flat, borders[1:], self.coder.end_id), borders + np.arange(len(borders))


def _id_type(vocabulary: Vocabulary) -> type:
    """The smallest type that holds every subword id, for saved texts."""
    return np.uint16 if len(vocabulary.pieces) <= 1 << 16 else np.int32


def _pack(ids: np.ndarray, first: np.ndarray, kind: type) -> pa.Array:
    """The ids of each text as one binary value."""
    offsets = (first * np.dtype(kind).itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))])


def _unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of packed texts, and the bounds of the texts."""
    data, offsets = utf8(column)
    return data.view(kind).astype(np.int64), offsets // np.dtype(kind).itemsize


def _before(ids: np.ndarray, first: np.ndarray, start_id: int) -> np.ndarray:
    """The subword before each one; a text begins after `start_id`."""
    before = np.concatenate([[start_id], ids[:-1]]).astype(np.int64)
    before[first[:-1]] = start_id
    return before


@dataclass
class LanguageModel:
    """`classes` and `within` give each subword's class and its log-probability there."""

    vocabulary: Vocabulary
    attention: AttentionModel
    classes: np.ndarray
    within: np.ndarray
    start_id: int

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, given flat ids and the bounds of the texts."""
        before = _before(ids, first, self.start_id)
        place, scored = windows(first)
        result = self.within[ids].astype(np.float64)
        classes = self.classes[ids]
        for at in range(0, len(place), _BATCH):
            here, on = place[at:at + _BATCH], scored[at:at + _BATCH]
            result[here[on]] += self.attention.log_chance(before[here], classes[here], on)
        return per_text(result, first) / np.log(10)


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`word` (hash), `text` and `uses` of every distinct word of the texts."""
    coder = _WordCoder(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, spell, inverse, _ = coder.distinct(*utf8(batch.column("text")))
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), spell(slice(None)), pa.array(np.bincount(inverse, minlength=len(hashes)))],
                                          ["word", "text", "uses"])

    return (map_blocks(docs.select("text"), count, "word long, text string, uses long")
            .groupBy("word", "text").agg(F.sum("uses").alias("uses")))


def _subword_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Uses of every subword in all training texts, from the words and their counts."""
    coder = _WordCoder(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = coder.encode(batch.column("text").to_pylist())
        uses = np.bincount(ids, np.repeat(batch.column("uses").to_numpy(), np.diff(bounds)), minlength=len(vocabulary.pieces))
        used = np.flatnonzero(uses)
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used])], ["id", "uses"])

    rows = map_blocks(counts.select("text", "uses"), count, "id int, uses double").groupBy("id").agg(F.sum("uses").alias("uses")).toPandas()
    total = np.zeros(len(vocabulary.pieces))
    total[rows.id.to_numpy(int)] = rows.uses.to_numpy(float)
    return total


def encode_documents(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Subword ids of every whole text, packed, and how well training texts know its words; all later steps read these.

    `docs` has `key`, `text` and `learned`. Beside key and `learned` the result
    has `ids`, `n_tokens`, and for the frequent words `n_known` and `uses_log`,
    the sum of log10(uses + 1). `rare` holds the hashes of all other words.
    """
    frequent = counts.orderBy(F.desc("uses"), "word").select("word", "uses").limit(FREQUENT_WORDS).toPandas()
    known = frequent.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, known_uses = known[order], frequent.uses.to_numpy(np.int64)[order]
    coder, kind = _WordCoder(vocabulary), _id_type(vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, inverse, first, ids, bounds = coder.sequences(*utf8(batch.column("text")))
        uses = np.zeros(len(hashes), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            uses = np.where(known[at] == hashes, known_uses[at], 0)
        found = uses > 0
        rare = np.flatnonzero(~found[inverse])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(hashes[inverse[rare]].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("learned"), _pack(ids, bounds, kind), pa.array(np.diff(first) + 1),
             pa.array(per_text(found[inverse], first)), pa.array(per_text(np.log10(uses + 1.0)[inverse], first)), lists],
            ["key", "learned", "ids", "n_tokens", "n_known", "uses_log", "rare"])

    key = docs.schema["key"].dataType.simpleString()
    return map_blocks(docs.select("key", "learned", "text"), encode,
                      f"key {key}, learned boolean, ids binary, n_tokens long, n_known long, uses_log double, rare array<long>")


def _count_company(docs: DataFrame, uses: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How often each subword stands before and after each of the most frequent ones, in all texts."""
    kind = _id_type(vocabulary)
    top = np.argsort(-uses, kind="stable")[:NEIGHBOURS]
    column = np.full(len(uses), -1)
    column[top] = np.arange(len(top))
    width = 2 * NEIGHBOURS

    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        company = np.zeros(len(column) * width, np.int32)
        for batch in found:
            ids, first = _unpack(batch.column("ids"), kind)
            before = _before(ids, first, vocabulary.end_id)
            for one, other, side in ((before, ids, 0), (ids, before, NEIGHBOURS)):
                near = column.take(other)
                known = np.flatnonzero(near >= 0)
                # A one of the counts' own type is added without conversions.
                np.add.at(company, one.take(known) * width + near.take(known) + side, company.dtype.type(1))
        cells = np.flatnonzero(company)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(company[cells], pa.int64())], ["cell", "uses"])

    rows = map_parts(docs.select("ids"), count, "cell int, uses long", "ids").groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas()
    company = np.zeros(len(uses) * width, np.float32)
    company[rows.cell.to_numpy(int)] = rows.uses.to_numpy()
    return company.reshape(-1, width)


def _context_classes(company: np.ndarray) -> np.ndarray:
    """Group subwords by the company they keep, with k-means over shares of frequent neighbours on either side."""
    seen = np.flatnonzero(company.sum(axis=1) >= 8)
    weight = company[seen].sum(axis=1)
    points = np.sqrt(company[seen] / weight[:, None])
    # The last class takes subwords too rare to place; the others start from the most frequent ones.
    classes = np.full(len(company), CLASSES - 1)
    if len(seen) < CLASSES:
        classes[seen] = np.arange(len(seen))
        return classes
    centres = points[np.argsort(-weight, kind="stable")[:CLASSES - 1]]
    for _ in range(12):
        nearest = (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points * np.sqrt(weight)[:, None])
        mass = np.bincount(nearest, np.sqrt(weight), len(centres))
        centres = np.where(mass[:, None] > 0, total / np.maximum(mass, 1e-9)[:, None], centres).astype(np.float32)
    classes[seen] = nearest
    return classes


def _in_groups(classes: np.ndarray, company: np.ndarray) -> np.ndarray:
    """Number the classes so that each group of the model holds classes that keep similar company.

    The classes are halved again and again along the direction in which they differ most.
    """
    total = np.zeros((CLASSES, company.shape[1]))
    np.add.at(total, classes, company)
    points = np.sqrt(total / np.maximum(total.sum(axis=1, keepdims=True), 1))
    parts = [np.arange(CLASSES)]
    while len(parts) < GROUPS:
        along = [(points[part] - points[part].mean(axis=0)) for part in parts]
        ordered = [part[np.argsort(apart @ np.linalg.svd(apart, full_matrices=False)[2][0], kind="stable")] for part, apart in zip(parts, along)]
        parts = [half for part in ordered for half in np.split(part, 2)]
    number = np.empty(CLASSES, np.int64)
    number[np.concatenate(parts)] = np.arange(CLASSES)
    return number[classes]


def _refine_everywhere(docs: DataFrame, model: LanguageModel) -> None:
    """Every partition goes on learning from all its texts; the model takes the mean of their weights.

    A weight counts as often as the partition used it, so that a subword found
    in few partitions keeps what they learned about it.
    """
    kind = _id_type(model.vocabulary)
    values = [f"v{number}" for number in range(WIDTH)]

    def learn(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, tokens = model.attention, len(model.classes)
        uses = np.zeros(len(attention.rows()))
        for batch in found:
            ids, first = _unpack(batch.column("ids"), kind)
            place, scored = windows(first)
            before = _before(ids, first, model.start_id)[place]
            attention.refine(before, model.classes[ids[place]], scored)
            uses[:tokens] += np.bincount(before.ravel(), minlength=tokens)
            uses[tokens:] += scored.sum()
        used = np.flatnonzero(uses)
        weighted = attention.rows()[used] * uses[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used]), *map(pa.array, weighted.T.copy())], ["row", "uses", *values])

    sums = (map_parts(docs.select("ids"), learn, "row int, uses double, " + ", ".join(f"{name} double" for name in values), "ids")
            .groupBy("row").agg(*(F.sum(name).alias(name) for name in ["uses", *values])).toPandas())
    rows = model.attention.rows()
    rows[sums.row.to_numpy(int)] = sums[values].to_numpy() / sums[["uses"]].to_numpy()
    model.attention.replace_rows(rows)


def train_model(docs: DataFrame, counts: DataFrame, texts: int, vocabulary: Vocabulary) -> LanguageModel:
    """Fit a model to encoded training texts (key, ids), given their word counts and number.

    Classes and weights learn from all texts; a sample only gives the weights a common start.
    """
    start_id, kind = vocabulary.end_id, _id_type(vocabulary)

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, first = _unpack(batch.column("ids"), kind)
        before = _before(ids, first, start_id)
        place, scored = windows(first)
        text = np.searchsorted(first, place[:, 0], side="right") - 1
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        # Evenly spread windows of a long text.
        step = -(-np.bincount(text, minlength=len(first)) // TEXT_WINDOWS)[text]
        kept = np.flatnonzero(rank % np.maximum(step, 1) == 0)
        pack = lambda values: pa.array([row.tobytes() for row in values.astype(np.int32)], pa.binary())
        return pa.RecordBatch.from_arrays([pack(before[place[kept]]), pack(np.where(scored, ids[place], -1)[kept])], ["before", "next"])

    rows = map_blocks(thin(docs, "key", TRAINING_TEXTS).select("ids"), sample, "before binary, next binary", "ids").toPandas().sort_values(["before", "next"])
    uses = _subword_counts(counts, vocabulary)
    uses[vocabulary.end_id] += texts
    width = WINDOW
    before, following = (np.frombuffer(b"".join(rows[name]), np.int32).reshape(-1, width).astype(np.int64) for name in ("before", "next"))
    scored = following >= 0
    company = _count_company(docs, uses, vocabulary)
    classes = _in_groups(_context_classes(company), company)
    smoothed = uses + 0.5
    within = np.log(smoothed / np.bincount(classes, smoothed, CLASSES)[classes]).astype(np.float32)
    model = LanguageModel(vocabulary, AttentionModel(len(uses)), classes, within, start_id)
    if len(before):
        model.attention.train(before, classes[np.maximum(following, 0)], scored)
    _refine_everywhere(docs, model)
    return model


def score_texts(docs: DataFrame, learned: Column, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Model and base scores of every whole text of `docs`, one row per input row; rows where `learned` is true are learned from.

    Columns: `key`, `n_tokens` (words and an end token), `n_known` (those that
    training texts have), `train_tokens`, `base_score` (log10 probability by
    word counts plus one) and `score` (log10 probability by the attention
    model). A null text counts as empty: just the end token. Keys must be
    unique; a row with a null key lacks the known words outside the most
    frequent. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = cut(count_words(docs.where("learned"), vocabulary))
    encoded = cut(encode_documents(docs, counts, vocabulary))
    training = encoded.where("learned")
    texts = training.count()
    totals = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    tokens, distinct = totals[0] + texts, totals[1] + (texts > 0)
    model, kind = train_model(training, counts, texts, vocabulary), _id_type(vocabulary)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array(model.score(*_unpack(batch.column("ids"), kind)))
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    columns = ["key", "n_tokens", "n_known", "uses_log"]
    types = ", ".join(f"{name} {encoded.schema[name].dataType.simpleString()}" for name in columns)
    scored = map_blocks(encoded.select(*columns, "ids"), score, f"{types}, score double", "ids")
    rest = (encoded.select("key", F.explode("rare").alias("word")).join(counts.select("word", "uses"), "word")
            .groupBy("key").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("uses") + 1)).alias("more_log")))
    base = (F.col("uses_log") + F.coalesce("more_log", F.lit(0.0)) + float(np.log10(texts + 1))
            - F.col("n_tokens") * float(np.log10(tokens + distinct + 1)))
    return scored.join(rest, "key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
