"""Greedy longest-match token counts by an automaton that reads every byte once."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.text import SubstringHashes, map_blocks, per_text, utf8, words
from feedsync.llm.vocabulary import SPACE_MARK, Vocabulary


class LongestMatchCounter:
    """Counts the pieces of greedy longest-match splitting without building them.

    The trie holds the UTF-8 bytes of all pieces and every single byte. Each
    node knows its failure link: the node for what is left of its string after
    the longest pieces are taken from its front, and how many pieces that took.
    Reading a byte without a matching child follows the links and adds up their
    counts, so each byte is read once.
    """

    def __init__(self, vocabulary: Vocabulary):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        spellings = [bytes([value]) for value in range(256)]
        spellings += [piece.encode() for piece in vocabulary.ids]
        for spelling in spellings:
            node = 0
            for value in spelling:
                if value not in children[node]:
                    children[node][value] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][value]
            is_piece[node] = True
        link, taken = [0] * len(children), [0] * len(children)
        rest = [0] * len(children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for value, node in children[parent].items():
                waiting.append(node)
                if is_piece[node]:
                    taken[node] = 1
                else:
                    count, at = taken[parent], link[parent]
                    while value not in children[at]:
                        count, at = count + taken[at], link[at]
                    link[node], taken[node] = children[at][value], count
                rest[node] = taken[node] + rest[link[node]]
        edges = sorted((node * 256 + value, child) for node, below in enumerate(children) for value, child in below.items())
        self.edges, self.targets = (np.array(column, np.int64) for column in zip(*edges))
        self.link, self.taken, self.rest = (np.array(column, np.int64) for column in (link, taken, rest))
        # A word is read as if the mark stood before it.
        self.start, self.start_count = self._walk(SPACE_MARK.encode())

    def _walk(self, spelling: bytes) -> tuple[int, int]:
        state, count = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for value in spelling:
            self._step(state, count, np.array([value]))
        return int(state[0]), int(count[0])

    def _step(self, state: np.ndarray, count: np.ndarray, value: np.ndarray) -> None:
        """Read one byte in every state, in place."""
        left = np.arange(len(state))
        while len(left):
            key = state[left] * 256 + value[left]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[at] == key
            state[left[found]] = self.targets[at[found]]
            left = left[~found]
            count[left] += self.taken[state[left]]
            state[left] = self.link[state[left]]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each byte range; all ranges advance together, the longest to the last."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        state = np.full(len(starts), self.start)
        count = np.full(len(starts), self.start_count)
        for offset in range(int(lengths[0]) if len(lengths) else 0):
            alive = int(np.searchsorted(-lengths, -offset, side="left"))
            self._step(state[:alive], count[:alive], data[starts[:alive] + offset])
        result = np.empty(len(starts), np.int64)
        result[order] = count + self.rest[state]
        return result


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `n_words` and `n_tokens` of every whole text, one row per input row.

    A word is split greedily: the longest piece of the vocabulary that starts
    it, then the longest that continues, and so on; a character without a piece
    counts as its UTF-8 bytes. Null, empty and blank texts have 0 tokens. Other
    columns of `docs` are ignored; a null key stays null.
    """
    counter = LongestMatchCounter(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = words(data, offsets)
        # Equal words are counted once.
        _, one, inverse = np.unique(SubstringHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        tokens = counter.count(data, starts[one], ends[one])[inverse]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(first)), pa.array(per_text(tokens, first))],
            ["key", "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return map_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), count,
                      f"key {kind}, n_words long, n_tokens long").withColumnRenamed("key", key)
