"""Secrets in texts: what fixed patterns match, and strings of the formats that such secrets have.

The strings that the patterns find are labelled credentials. A probabilistic
automaton is inferred from those of each kind, and one from the other long
strings of the texts. Every long string is then scored by how much likelier its
format is among credentials.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.automata import FormatAutomaton
from feedsync.llm.sampling import thin
from feedsync.llm.text import map_blocks
from feedsync.session import cut

# Kind, pattern, the group that holds the credential, and its least length. A match that is too short is
# dropped, and what it covers is not searched again.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Shorter runs would be dropped anyway.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]

# Texts without this hold no match.
HINT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}"""

# Strings to be scored, and the kind under which those that look like credentials are reported.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
LEARNED = "format"
OTHER = "other"

# Distinct strings that an automaton is inferred from, per kind, and the longest such string.
SAMPLE_STRINGS = 3000
SAMPLE_LENGTH = 100

# Least natural logarithm of the odds that a format is a credential's: about 20,000 to one.
LEAST_ODDS = 10.0

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `spans` for every row of `docs`: kind, start and end (exclusive) in code points, and score.

    Spans are ordered by start, then by kind: `assign`, `access` and `hex` for
    the patterns, whose matches may overlap between kinds, and `format` for
    strings outside them that only the automata tell, with their log odds as
    `score`. Null and empty texts have no spans. Without any match in the whole
    table nothing is learned and nothing added. Repeated rows give repeated
    rows; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    formats = learn_formats(texts)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores: dict[str, float] = {}
        spans = []
        for string, hinted in _texts(batch):
            found = [(start, KINDS.index(kind), end, None) for kind, start, end, _ in (_matches(string) if hinted else ())]
            if formats:
                for start, end in _others(string, found):
                    word = string[start:end]
                    if word not in scores:
                        scores[word] = _odds(formats, word)
                    if scores[word] >= LEAST_ODDS:
                        found.append((start, len(KINDS), end, scores[word]))
            spans.append([{"kind": [*KINDS, LEARNED][kind], "start": start, "end": end, "score": score}
                          for start, kind, end, score in sorted(found, key=lambda span: span[:3])])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, pa.list_(kind))], ["key", "spans"])

    return map_blocks(texts, find, f"key {texts.schema['key'].dataType.simpleString()}, spans {SPANS}").withColumnRenamed("key", key)


def learn_formats(texts: DataFrame) -> dict[str, FormatAutomaton]:
    """An automaton for each kind of credential found in the texts, and one for other strings; none without credentials.

    The strings are gathered from all texts; about SAMPLE_STRINGS distinct ones of each kind are used.
    """
    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = set()
        for string, hinted in _texts(batch):
            matches = list(_matches(string)) if hinted else []
            found.update((kind, value) for kind, _, _, value in matches)
            spans = [(start, 0, end, None) for _, start, end, _ in matches]
            found.update((OTHER, string[start:end]) for start, end in _others(string, spans))
        kept = [pair for pair in found if len(pair[1]) <= SAMPLE_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in kept], pa.string()) for i in (0, 1)], ["kind", "value"])

    strings = cut(map_blocks(texts.select("text"), gather, "kind string, value string").distinct())
    samples: dict[str, list[str]] = {}
    for kind, value in thin(strings, "value", SAMPLE_STRINGS, "kind").select("kind", "value").collect():
        samples.setdefault(kind, []).append(value)
    return {kind: FormatAutomaton(sorted(values)) for kind, values in samples.items()} if samples.keys() - {OTHER} else {}


def _texts(batch: pa.RecordBatch) -> zip:
    """Each text, and whether it may hold a match."""
    texts = pc.fill_null(batch.column("text"), "")
    return zip(texts.to_pylist(), pc.match_substring_regex(texts, HINT).to_pylist())


def _matches(string: str):
    """Kind, start, end and credential of every match of the patterns."""
    for kind, pattern, group, least in PATTERNS:
        for match in pattern.finditer(string):
            if len(match[group]) >= least:
                yield kind, match.start(), match.end(), match[group]


def _others(string: str, found: list[tuple]):
    """Start and end of the candidates that no span in `found` touches."""
    covered = sorted((start, end) for start, _, end, _ in found)
    for match in CANDIDATE.finditer(string):
        start, end = match.span()
        if not any(a < end and start < b for a, b in covered):
            yield start, end


def _odds(formats: dict[str, FormatAutomaton], string: str) -> float:
    likely = max(automaton.log_likelihood(string) for kind, automaton in formats.items() if kind != OTHER)
    return likely - formats[OTHER].log_likelihood(string) if OTHER in formats else likely
