"""Quality rules from repetition: how much of a text lies inside repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.llm.text import SubstringHashes, map_blocks, mix, ngrams, per_text, runs, utf8, words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Largest share of a text's characters that may lie inside repeated runs of so many words.
# Longer runs repeat by chance less often, so their limits are lower.
NGRAM_LIMITS = {5: 0.45, 7: 0.42, 10: 0.40}

# Largest share of a text's characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30

# Most symbols per word: running text has next to none, tables and debris have many.
SYMBOL_LIMIT = 0.1

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_share double, " + ", ".join(f"dup_{n}gram_share double" for n in NGRAM_LIMITS))


def repetition_coverage(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and repetition shares of every text, one row per input row.

    Words end at ASCII white space. `n_repeat_words` counts the words inside
    three-word runs found twice or more in the text. The `share` columns say
    which part of the characters in words lies inside repeated runs of words
    (first copies included) or inside lines equal to an earlier line. A null,
    empty or blank text has 0 everywhere. A null key stays null; other columns
    of `docs` are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    return map_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), _measure,
                      f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)


def acceptable() -> Column:
    """True where no share in the output of `repetition_coverage` passes its limit."""
    rule = (F.col("dup_line_share") <= LINE_LIMIT) & (F.col("n_symbols") <= SYMBOL_LIMIT * F.col("n_words"))
    for n, limit in NGRAM_LIMITS.items():
        rule &= F.col(f"dup_{n}gram_share") <= limit
    return rule


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether it occurs again, and whether it occurred before."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    again[order[:-1]] = same
    return again | later, later


def _covered(hashes: np.ndarray, first: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Which words lie inside a run of `n` words that the text holds twice or more."""
    grams, at = ngrams(hashes, first, n)
    repeated, _ = _repeated(grams ^ mix(document[at].astype(np.uint64)))
    change = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(change, at[repeated], 1)
    np.add.at(change, at[repeated] + n, -1)
    return np.cumsum(change)[:-1] > 0


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = words(data, offsets)
    substrings = SubstringHashes(data)
    hashes = substrings.of(starts, ends)
    document = np.repeat(np.arange(batch.num_rows), np.diff(first))
    # Continuation bytes of UTF-8 are no characters of their own.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    length = characters[ends] - characters[starts]
    total = per_text(length, first)

    # Lines that hold a word; equal lines of one text share a hash.
    line_starts, line_ends = runs(data != 10, offsets)
    word_at = np.searchsorted(starts, line_starts)
    filled = word_at < np.searchsorted(starts, line_ends)
    line_starts, line_ends, word_at = line_starts[filled], line_ends[filled], word_at[filled]
    line_document = document[word_at]
    _, later = _repeated(substrings.of(line_starts, line_ends) ^ mix(line_document.astype(np.uint64)))
    line_chars = np.concatenate([[0], np.cumsum(length)])
    line_chars = line_chars[np.searchsorted(starts, line_ends)] - line_chars[word_at]
    lines_first = np.searchsorted(line_starts, offsets)

    share = np.maximum(total, 1)
    columns = [
        np.diff(first), total, per_text(SYMBOLS[data], offsets), per_text(later, lines_first),
        per_text(_covered(hashes, first, document, 3), first),
        per_text(line_chars * later, lines_first) / share,
        *(per_text(length * _covered(hashes, first, document, n), first) / share for n in NGRAM_LIMITS),
    ]
    names = ["key", *(part.split()[0] for part in SCHEMA.split(", "))]
    return pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, columns)], names)
