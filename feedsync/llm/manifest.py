"""A Merkle manifest of a table: one digest for all rows, one per group, and a proof for every row.

Tree nodes are worked off in the order of their labels (time-forward
processing): a priority queue delivers the digests of its children to each
node, then a sweep in the reverse order delivers to each node the part of the
proof above it. The queue is spread out: the nodes below one node eight levels
up form a block, which one task holds with a heap of its own, and what goes
from block to block are rows that Spark shuffles by their recipient. So a
group of any size takes one round of blocks for every eight levels.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.operators.ranking import number_rows, number_within
from feedsync.session import cut, ship_package

# Children of a node.
FAN = 3

# Levels of a block, which holds up to FAN ** BLOCK_LEVELS nodes: 6,561.
BLOCK_LEVELS = 8

PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of values in order: `-` for null, else the number of UTF-8 bytes, `:` and the value as text."""
    texts = [part.cast("string") for part in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if neither was altered."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]).cast("binary"), 256))


def proof_text(proof: Column) -> Column:
    """The digests of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def build_manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "source",
                   extra: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """`key`, `leaf`, `subroot`, `root` and `proof` for every row of `docs`, and the `extra` columns by their names.

    A leaf is the digest of the `fields`. Within a group, rows ascend by key
    (null first; rows that share a key by leaf), and every three nodes in a row,
    or what is left at the end, become the digest of their joined digests until
    one is left, the `subroot`. The subroots, ordered by group (null first, then
    by UTF-8 bytes), give the `root` in the same way. `proof` has a step for
    every level, with the digests beside the row's own. Repeated rows are leaves
    of their own. An empty table gives an empty result. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    extra = extra or {}
    named = [value.alias(f"x{i}") for i, value in enumerate(extra.values())]
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
                       digest(*[F.col(name) for name in fields]).alias("digest"), *named)
    rows = cut(_from_zero(number_within(rows, ["tree"], ["key", "digest"], "place")))
    rounds = _rise(rows.select("tree", "place", "digest"), block_levels)
    tops = cut(_from_zero(number_rows(rounds[-1].select(F.col("tree").alias("name"), "digest"), [F.col("name")], "place"))
               .withColumn("tree", F.lit("")))
    above = _rise(tops.select("tree", "place", "digest"), block_levels)
    # The last node of all has an empty proof and is the root.
    proofs = above[-1].select("tree", "place", F.col("digest").alias("root"), F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(above[1:-1]):
        proofs = _descend(nodes, proofs, block_levels)
    subroots = _descend(tops, proofs, block_levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "root", F.col("digest").alias("subroot"), "proof")
    proofs = cut(subroots)
    for nodes in reversed(rounds[1:-1]):
        proofs = cut(_descend(nodes, proofs, block_levels))
    return _descend(rows, proofs, block_levels).select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                                         *[F.col(f"x{i}").alias(name) for i, name in enumerate(extra)])


def _from_zero(rows: DataFrame) -> DataFrame:
    return rows.withColumn("place", F.col("place") - 1)


def _depth(nodes: int) -> int:
    """Levels that join so many nodes into one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _levels(key: tuple, digests: list[str], most: int) -> int:
    # Only a tree's first block can be all of it; a full one takes the same number of levels either way.
    return _depth(len(digests)) if key[1].as_py() == 0 else most


def _sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level: each takes its children's digests from a queue ordered by label."""
    nodes = [digests] + [[] for _ in range(levels)]
    queue = [((1, at // FAN), at, digest) for at, digest in enumerate(digests)] if levels else []
    while queue:
        level, place = label = queue[0][0]
        joined = ""
        while queue and queue[0][0] == label:
            joined += heapq.heappop(queue)[2]
        digest = sha256(joined.encode()).hexdigest()
        nodes[level].append(digest)
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN), place, digest))
    return nodes


def _sweep_down(nodes: list[list[str]], proof: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proofs of a block's lowest nodes: each node hands its own and the siblings' digests down, from the top label on."""
    found = [[]] * len(nodes[0])
    queue = [((1 - len(nodes), 0), proof)]
    while queue:
        (below, place), proof = heapq.heappop(queue)
        if below == 0:
            found[place] = proof
            continue
        children = nodes[-below - 1][FAN * place:FAN * (place + 1)]
        for k in range(len(children)):
            step = ("".join(children[:k]), "".join(children[k + 1:]))
            heapq.heappush(queue, ((below + 1, FAN * place + k), [step, *proof]))
    return found


def _rise(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """`nodes` (tree, place, digest), then the nodes that end each round of blocks; the last has one node a tree, at place 0."""
    def top(key: tuple, block: pa.Table) -> pa.Table:
        digests = block.sort_by("place").column("digest").to_pylist()
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "digest": _sweep_up(digests, _levels(key, digests, block_levels))[-1]})

    rounds = [nodes]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("place")).first()[0] or 0) > 0:
        blocks = rounds[-1].groupBy("tree", F.expr(f"place div {FAN ** block_levels}").alias("block"))
        rounds.append(cut(blocks.applyInArrow(top, "tree string, place long, digest string")))
    return rounds


def _descend(nodes: DataFrame, proofs: DataFrame, block_levels: int) -> DataFrame:
    """`nodes` with their `root`, `subroot` and `proof`, given those of the nodes that end their blocks."""
    def fill(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests = block.column("digest").to_pylist()
        end = above.to_pylist()[0]
        steps = [(step["before"], step["after"]) for step in end["proof"]]
        found = _sweep_down(_sweep_up(digests, _levels(key, digests, block_levels)), steps)
        flat = [step for proof in found for step in proof]
        offsets = [0]
        for proof in found:
            offsets.append(offsets[-1] + len(proof))
        pairs = pa.StructArray.from_arrays([pa.array([step[i] for step in flat], pa.string()) for i in (0, 1)], ["before", "after"])
        for name in ("root", "subroot"):
            block = block.append_column(name, pa.array([end[name]] * len(found), pa.string()))
        return block.append_column("proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs))

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    blocks = nodes.groupBy("tree", F.expr(f"place div {FAN ** block_levels}").alias("block"))
    return blocks.cogroup(proofs.groupBy("tree", F.col("place").alias("block"))).applyInArrow(
        fill, f"{columns}, root string, subroot string, proof {PROOF}")
