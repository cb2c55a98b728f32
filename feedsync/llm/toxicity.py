"""Toxicity scores: boosted trees over dense features of a text, calibrated to probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.llm.boosting import CalibratedTrees, train_trees
from feedsync.llm.sampling import thin
from feedsync.llm.text import LOWER, SubstringHashes, map_blocks, per_text, runs, utf8, words
from feedsync.session import cut

# Labelled rows that the model is fitted to, about, at most.
TRAINING_ROWS = 20_000

# Most terms in the learned lexicon.
LEXICON_TERMS = 5000

# A term enters the lexicon if it follows at least so many different words in toxic texts
# and is at least so many times as frequent in toxic texts as in others.
MIN_CONTEXTS = 6
MIN_RATIO = 12.0

# Words that address the reader, in English, German, French, Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos "
                 "tú ti tuyo usted ustedes vosotros")

# How many words around such a word count as near.
NEAR = 5

# Digits and signs written for letters.
DISGUISE = LOWER.copy()
DISGUISE[np.frombuffer(b"013457@$!", np.uint8)] = np.frombuffer(b"oieastasi", np.uint8)
DISGUISE_SIGNS = np.isin(np.arange(256), np.frombuffer(b"013457@$!*", np.uint8))
LETTERS = (LOWER >= 97) & (LOWER <= 122) | (np.arange(256) >= 128)
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))

# Whole words and their beginnings of so many bytes are terms, so that inflected forms meet in one term.
PREFIXES = (4, 5, 6, 7)

FEATURES = ("term_share", "terms", "strongest", "mean_weight", "near_second_person", "second_person", "capitals",
            "shouted_words", "punctuation", "exclamations", "disguised", "log_words")


@dataclass
class _Terms:
    """Words of a block without their punctuation, and the hashes of their terms, one column per kind of term."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> _Terms:
    starts, ends, first = words(data, offsets)
    # Trim signs at both ends of a word; what stands inside may be a disguise.
    letter = np.flatnonzero(LETTERS[data] | (data >= 48) & (data <= 57))
    if len(letter):
        left = letter[np.minimum(np.searchsorted(letter, starts), len(letter) - 1)]
        right = letter[np.maximum(np.searchsorted(letter, ends) - 1, 0)] + 1
        full = (left >= starts) & (right <= ends) & (left < right)
        starts, ends = np.where(full, left, starts), np.where(full, right, ends)
    substrings = SubstringHashes(DISGUISE[data])
    kinds = [substrings.of(starts, ends)]
    for size in PREFIXES:
        # A shorter word has no beginning of that size; its whole form stands in.
        kinds.append(substrings.of(starts, np.where(ends - starts > size, starts + size, ends)) + np.uint64(size))
    return _Terms(first, starts, ends, np.stack(kinds, axis=1))


def _second_person_hashes() -> np.ndarray:
    data, offsets = utf8(pa.array(SECOND_PERSON.split()))
    return np.sort(SubstringHashes(DISGUISE[data]).of(offsets[:-1], offsets[1:]))


def features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text. `lexicon` holds sorted term hashes, `weights` their log ratios."""
    terms = _terms(data, offsets)
    count = len(terms.starts)
    weight = np.zeros(count)
    if len(lexicon):
        for column in terms.hashes.T:
            at = np.minimum(np.searchsorted(lexicon, column), len(lexicon) - 1)
            weight = np.maximum(weight, np.where(lexicon[at] == column, weights[at], 0))
    second = _second_person_hashes()
    whole = terms.hashes[:, 0]
    person = second[np.minimum(np.searchsorted(second, whole), len(second) - 1)] == whole
    people = np.concatenate([[0], np.cumsum(person)])
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(terms.first))
    low = np.maximum(np.arange(count) - NEAR, terms.first[document])
    high = np.minimum(np.arange(count) + NEAR + 1, terms.first[document + 1])
    near = (people[high] - people[low] > 0) & (weight > 0)

    size = np.maximum(np.diff(terms.first), 1)
    length = np.maximum(np.diff(offsets), 1)
    capital = (data >= 65) & (data <= 90)
    capitals = np.concatenate([[0], np.cumsum(capital)])
    letters = np.concatenate([[0], np.cumsum(LETTERS[data])])
    signs = np.concatenate([[0], np.cumsum(DISGUISE_SIGNS[data])])
    inside = terms.ends - terms.starts
    word_letters = letters[terms.ends] - letters[terms.starts]
    shouted = (capitals[terms.ends] - capitals[terms.starts] >= np.maximum(word_letters, 2))
    disguised = (signs[terms.ends] - signs[terms.starts] > 0) & (word_letters * 2 >= inside) & (word_letters >= 2)
    hits = per_text(weight > 0, terms.first)
    strongest = np.zeros(len(offsets) - 1)
    np.maximum.at(strongest, document, weight)
    return np.stack([
        hits / size, hits, strongest, per_text(weight, terms.first) / size,
        per_text(near, terms.first) / size, per_text(person, terms.first) / size,
        per_text(capital, offsets) / length, per_text(shouted, terms.first) / size,
        per_text(PUNCTUATION[data], offsets) / length, per_text(data == 33, offsets) / size,
        per_text(disguised, terms.first) / size, np.log1p(np.diff(terms.first)),
    ], axis=1)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    trees: CalibratedTrees


def _contexts(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of a block with the word before each (0 at the start of a text); only the `wanted` terms, if given (sorted)."""
    terms = _terms(*utf8(batch.column("text")))
    if not len(terms.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    term = terms.hashes.ravel()
    before = np.roll(terms.hashes[:, 0], 1)
    before[terms.first[:-1][np.diff(terms.first) > 0]] = 0
    before = np.repeat(before, terms.hashes.shape[1])
    if wanted is not None:
        known = wanted[np.minimum(np.searchsorted(wanted, term), len(wanted) - 1)] == term
        term, before = term[known], before[known]
    order = np.lexsort([before, term])
    term, before = term[order], before[order]
    fresh = np.ones(len(term), bool)
    fresh[1:] = (term[1:] != term[:-1]) | (before[1:] != before[:-1])
    return term[fresh], before[fresh]


def _pairs(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """`term` and `before` of every text, repeated at most once a block."""
    def emit(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)) for part in _contexts(batch, wanted)], ["term", "before"])

    return map_blocks(texts.select("text"), emit, "term long, before long")


def _learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms typical of toxic texts.

    Support is the number of different words that a term follows, so many
    copies of one toxic text don't bring its other words into the lexicon.

    Common words follow so many others that their pairs would make up nearly
    all rows to shuffle. What a term follows within one block of clean texts is
    a lower bound of all it follows there, and already rules those words out;
    only the terms left are counted in full.
    """
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).first()
    if not total["toxic"] or total["toxic"] == total["rows"]:
        return np.zeros(0, np.uint64), np.zeros(0)
    others = (total["rows"] - total["toxic"]) / total["toxic"]

    def ratio(misses: str) -> Column:
        return F.col("hits") * others / (F.coalesce(misses, F.lit(0)) + 0.5 * others)

    def bound(batch: pa.RecordBatch) -> pa.RecordBatch:
        term, counts = np.unique(_contexts(batch)[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(counts, pa.int64())], ["term", "seen"])

    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    hits = (_pairs(toxic).distinct().groupBy("term").agg(F.count("*").alias("hits")).where(F.col("hits") >= MIN_CONTEXTS))
    least = map_blocks(clean.select("text"), bound, "term long, seen long").groupBy("term").agg(F.max("seen").alias("least"))
    likely = hits.join(least, "term", "left").where(ratio("least") >= MIN_RATIO).select("term", "hits").toPandas()
    if likely.empty:
        return np.zeros(0, np.uint64), np.zeros(0)
    wanted = np.sort(likely.term.to_numpy(np.int64).view(np.uint64))
    misses = _pairs(clean, wanted).distinct().groupBy("term").agg(F.count("*").alias("misses"))
    found = (labelled.sparkSession.createDataFrame(likely).join(misses, "term", "left").withColumn("ratio", ratio("misses"))
             .where(F.col("ratio") >= MIN_RATIO)
             .orderBy(F.desc("ratio"), "term").limit(LEXICON_TERMS).toPandas())
    lexicon = found.term.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(lexicon)
    return lexicon[order], np.log(found.ratio.to_numpy(float))[order]


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model to the documents that have a label of 0 or 1.

    About TRAINING_ROWS labelled rows are read, chosen by a hash of their key.
    A key labelled several times counts once, as toxic if any label says so.
    Without a usable label, every text scores the same.
    """
    usable = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
              .groupBy("key").agg(F.max("toxic").alias("toxic")))
    sample = F.broadcast(thin(usable, "key", TRAINING_ROWS))
    labelled = cut(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key"))
    lexicon, weights = _learn_lexicon(labelled)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = features(*utf8(batch.column("text")), lexicon, weights)
        return pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("held"), *map(pa.array, rows.T.copy())],
                                          ["toxic", "held", *FEATURES])

    held = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held")
    rows = map_blocks(labelled.select("text", "toxic", held), measure,
                      "toxic int, held boolean, " + ", ".join(f"{name} double" for name in FEATURES)).toPandas()
    rows = rows.sort_values(list(rows.columns))
    if rows.empty:
        return ToxicityModel(lexicon, weights, CalibratedTrees(0.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), np.zeros(1), np.zeros(1)))
    trees = train_trees(rows[list(FEATURES)].to_numpy(float), rows.toxic.to_numpy() == 1, rows.held.to_numpy(bool))
    return ToxicityModel(lexicon, weights, trees)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `score` (0 to 1, the chance that the text is toxic) of every whole text, one row per input row.

    Null and empty texts are scored like a text without words. Other columns of
    `docs` are ignored; a null key stays null.
    """
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = features(*utf8(batch.column("text")), model.lexicon, model.weights)
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.trees.predict(rows), pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return map_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), score,
                      f"key {kind}, score double").withColumnRenamed("key", key)
