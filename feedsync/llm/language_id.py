"""Language identification: first the family, then one-versus-one linear support vector machines within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.sampling import thin
from feedsync.llm.text import LOWER, map_blocks, utf8

# Training rows read for all languages together, at most; they are shared out evenly.
TRAINING_ROWS = 4000

# Most languages that a model tells apart; every one needs training rows on the caller.
MAX_LANGUAGES = 400

UNDETERMINED = "und"

# From this score on, the language found in a text overrules another one that it is labelled with.
SURE = 0.9

# Families of common languages, by ISO 639-1 code. Any other code is a family of its own.
FAMILIES = {
    "Romance": "ca es fr gl it oc pt ro",
    "Germanic": "af da de en fy is lb nb nl nn no sv",
    "Slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az kk tr uz",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Semitic": "am ar he mt",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Hashed byte pairs and triples make up a text's profile.
_DIMENSIONS = 2048


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each text's hashed byte pairs and triples; a row has length 1, or 0 without any."""
    folded = LOWER[data]
    # Digits, punctuation and white space all count as one gap between words.
    folded = np.where((folded >= 97) & (folded <= 122) | (folded >= 128), folded, 32).astype(np.uint32)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.zeros((len(offsets) - 1) * _DIMENSIONS, np.float32)
    code = folded
    for size in (2, 3):
        code = code[:-1] * np.uint32(256) + folded[size - 1:]
        inside = (rows[:len(code)] == rows[size - 1:]) & ((code & np.uint32(0xFFFF)) != 0x2020)
        slot = (code * np.uint32(2654435761)) >> np.uint32(21)
        total += np.bincount(rows[:len(code)][inside] * _DIMENSIONS + slot[inside], minlength=len(total))
    total = total.reshape(-1, _DIMENSIONS)
    return np.sqrt(total / np.maximum(total.sum(axis=1, keepdims=True), 1))


def train_linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated descent.

    Both classes weigh the same, whatever their sizes.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        gradient = penalty * ahead - 2 * (x.T @ (weight * slack * sign))
        new = ahead - 0.25 * gradient
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Languages by family, a machine per family against the rest, and one per pair of languages within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each profile; a close call at either level lowers the confidence."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family_weights.T
        family = margins.argmax(axis=1)
        score = _confidence(margins.max(axis=1))
        language = np.empty(len(x), object)
        for number, members in enumerate(self.families):
            at = np.flatnonzero(family == number)
            votes = np.zeros((len(at), len(members)))
            weakest = np.full((len(at), len(members)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                margin = x[at] @ self.pair_weights[members[a], members[b]]
                votes[:, a] += margin > 0
                votes[:, b] += margin <= 0
                weakest[:, a] = np.minimum(weakest[:, a], margin)
                weakest[:, b] = np.minimum(weakest[:, b], -margin)
            # Most duels won; the larger smallest margin decides a tie.
            best = (votes + _confidence(np.where(np.isinf(weakest), 0, weakest)) * 0.5).argmax(axis=1)
            language[at] = np.array(members, object)[best]
            score[at] = np.minimum(score[at], _confidence(weakest[np.arange(len(at)), best]))
        return language, score


def _confidence(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))


def train_language_model(labelled: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text") -> LanguageModel:
    """Fit a model to the rows whose text and language are not null.

    Reads about TRAINING_ROWS rows, the same number per language where there
    are enough. No usable row gives a model that calls every text undetermined.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    languages = [row.language for row in usable.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to tell apart")
    if not languages:
        return LanguageModel([[UNDETERMINED]], np.zeros((1, _DIMENSIONS + 1), np.float32), {})

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = profiles(*utf8(batch.column("text"))).astype(np.float16)
        return pa.RecordBatch.from_arrays([batch.column("language"), pa.array([row.tobytes() for row in rows], pa.binary())],
                                          ["language", "profile"])

    sample = thin(usable, "key", max(TRAINING_ROWS // len(languages), 1), "language").select("text", "language")
    rows = map_blocks(sample, profile, "language string, profile binary").toPandas().sort_values(["language", "profile"])
    x = np.frombuffer(b"".join(rows.profile), np.float16).reshape(-1, _DIMENSIONS).astype(np.float32)
    labels = rows.language.to_numpy()
    members: dict[str, list[str]] = {}
    for name in sorted(set(labels)):
        members.setdefault(_FAMILY_OF.get(name, name), []).append(name)
    families = list(members.values())
    family_weights = np.array([train_linear_svm(x, np.isin(labels, family)) for family in families])
    pairs = {(a, b): train_linear_svm(x[either := np.isin(labels, (a, b))], labels[either] == a)
             for family in families for a, b in combinations(family, 2)}
    return LanguageModel(families, family_weights, pairs)


def _wordless(texts: pa.Array) -> np.ndarray:
    return np.array([t is None or not any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def _identify(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    language, score = model.predict(profiles(*utf8(texts)))
    wordless = _wordless(texts)
    language[wordless], score[wordless] = UNDETERMINED, 0
    return language, score


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `lang_pred` and `score` (0 to 1) of every whole text, one row per input row.

    A null text and a text without a letter are `und`, with score 0. Other
    columns of `docs` are ignored; a null key stays null.
    """
    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = _identify(batch.column("text"), model)
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                          ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return map_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), identify,
                      f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, language: str = "lang", text: str = "text") -> DataFrame:
    """The rows of `docs` whose text has a letter, with `language` as identified from every whole text.

    A given language stays where the model is not SURE of another one. Without
    any labelled row the model cannot tell languages, and all stay as they are.
    Other columns are kept.
    """
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, score = _identify(batch.column(text), model)
        given = batch.column(language)
        missing = given.is_null().to_numpy(zero_copy_only=False)
        told = (found != UNDETERMINED) & (missing | (score >= SURE))
        settled = np.where(told, found, np.array(given.to_pylist(), object))
        batch = batch.set_column(batch.schema.get_field_index(language), language, pa.array(settled, given.type))
        return batch.filter(pa.array(~_wordless(batch.column(text))))

    return map_blocks(docs, keep, docs.schema, text)
