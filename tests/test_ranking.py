"""Exact numbering, global and within groups, against Python sorting."""

import random

from pyspark.sql import functions as F

from feedsync.operators import ranking

def expected_within(rows):
    out = {}
    groups = {}
    for g, a, b in rows:
        groups.setdefault(g, []).append((a is None, a if a is not None else 0, b))
    for g, items in groups.items():
        for i, item in enumerate(sorted(items), 1):
            out[(g, item[2])] = i
    return out

def test_number_within(spark):
    rng = random.Random(7)
    # Made-up rows: a hot group "h" holding most rows, a NULL group, NULL and tied positions.
    rows = [("h" if rng.random() < 0.7 else rng.choice([None, "a", "b", "c"]), rng.choice([None, 1, 2, 3]), f"s{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, a int, b string").repartition(7)
    keyed = df.withColumn("m", F.col("a").isNull())
    got = ranking.number_within(keyed, ["g"], ["m", "a", "b"], "r").collect()
    assert {(r["g"], r["b"]): r["r"] for r in got} == expected_within(rows)

def test_number_rows(spark):
    rows = [(i * 7919 % 1000, f"n{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, n string").repartition(5)
    got = {r["n"]: r["r"] for r in ranking.number_rows(df, [F.col("k"), F.col("n")], "r").collect()}
    want = {n: i for i, (_, n) in enumerate(sorted(rows), 1)}
    assert got == want

def test_running_max_before(spark):
    rows = [(i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, v int").repartition(6)
    got = {r["seq"]: r["m"] for r in ranking.running_max_before(df, "seq", "v", "m").collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)



def test_previous_and_running_max_within(spark):
    rng = random.Random(3)
    # Made-up rows: a hot group holding most rows, a NULL group, NULL values among them.
    rows = [("h" if rng.random() < 0.7 else rng.choice([None, "a", "b"]), i, rng.choice([None, 1, 5, 9, 2])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(6)
    prev = {r["t"]: (r["p"], r["__first_in_group"]) for r in ranking.previous_within(df, ["g"], ["t"], "v", "p").collect()}
    top = {r["t"]: r["m"] for r in ranking.running_max_within(df, ["g"], ["t"], F.col("v"), "m").collect()}
    last, best = {}, {}
    for g, t, v in rows:
        assert prev[t] == (last.get(g), g not in last)
        assert top[t] == best.get(g)
        last[g] = v
        if v is not None:
            best[g] = v if best.get(g) is None else max(best[g], v)
        else:
            best.setdefault(g, None)


def test_scan_within(spark):
    rng = random.Random(5)
    # Made-up rows: a hot group, a NULL group, NULL values.
    rows = [("h" if rng.random() < 0.7 else rng.choice([None, "a", "b"]), i, rng.choice([None, 1, 5, 9, 2])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(6)
    found = ranking.scan_within(df, ["g"], ["t"], {"before": F.col("v")}, {"after": F.struct("v")}, {"most": F.col("v")}, {"ones": F.col("v") == 1})
    for row in found.collect():
        group = [(t, v) for g, t, v in rows if g == row["g"]]
        earlier = [v for t, v in group if t < row["t"]]
        later = [v for t, v in group if t > row["t"]]
        assert row["before"] == (earlier[-1] if earlier else None)
        assert row["after"] == ((later[0],) if later else None)
        assert row["most"] == max((v for v in earlier if v is not None), default=None)
        assert row["ones"] == earlier.count(1)
