"""The Merkle manifest against a plain version that holds everything. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedsync.llm import manifest


def sha(text):
    return sha256(text.encode()).hexdigest()


def tree(digests):
    """Root and, for every leaf, the list of (siblings before, siblings after)."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
        for leaf, at in enumerate(places):
            run, k = runs[at // 3], at % 3
            proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            places[leaf] = at // 3
        digests = [sha("".join(run)) for run in runs]
    return digests[0], proofs


@pytest.mark.parametrize("levels", [8, 2])
def test_manifest_equals_plain_trees(spark, levels):
    rows = [(i, "hot" if i % 3 else [None, "ü", "z", "a"][i // 3 % 4], None if i % 7 == 0 else f"té {i}\n") for i in range(100)]
    rows += [(200, "one", ""), (5, "hot", "again"), (5, "hot", "again"), (None, "hot", None)] + [(300 + i, f"s{i}", "x") for i in range(12)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, source string, text string, tree string")
    found = manifest.build_manifest(docs, ["doc_id", "text"], extra={"root2": F.col("source")}, block_levels=levels)
    found = found.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for key, source, text in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, sha(field(key) + field(text))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    expected = []
    for name, high in zip(names, above):
        subroot, proofs = trees[name]
        for (known, key, leaf), proof in zip(sorted(groups[name]), proofs):
            expected.append((key if known else None, leaf, subroot, root, proof + high, name, root))
    assert sorted(map(repr, expected)) == sorted(repr((*row[:4], [tuple(step) for step in row["proof"]], *row[5:])) for row in found)
    assert manifest.build_manifest(docs.limit(0), ["text"]).count() == 0
