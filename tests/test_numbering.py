"""Global and per-group numbering against a brute-force enumeration."""

import random

from pyspark.sql import functions as F

from sharescope.operators.numbering import number_rows, number_within


def _rows(n, hot_share=0.4, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < hot_share else rng.randint(2, 40)
        rows.append((key, f"t{rng.randint(0, 10_000):05d}", i))
    return rows


def test_number_rows_matches_sorted_enumeration(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "k long, t string, i long").repartition(17)
    got = number_rows(df, [F.col("k"), F.col("t"), F.col("i")], "n").collect()
    want = {r[2]: pos + 1 for pos, r in enumerate(sorted(rows))}
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    assert all(want[r.i] == r.n for r in got)


def test_number_rows_ties_take_consecutive_numbers(spark):
    df = spark.createDataFrame([(1,), (0,), (1,), (1,), (0,)], "k int").repartition(3)
    got = sorted((r.k, r.n) for r in number_rows(df, [F.col("k")], "n").collect())
    assert [k for k, _ in got] == [0, 0, 1, 1, 1]
    assert sorted(n for _, n in got) == [1, 2, 3, 4, 5]
    assert max(n for k, n in got if k == 0) < min(n for k, n in got if k == 1)


def test_number_rows_of_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")], "n").count() == 0


def test_number_within_matches_per_group_enumeration(spark):
    rows = list({(k, t) for k, t, _ in _rows(4000)}) + [(7, None)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(13)
    got = {(r.k, r.t): r.n for r in number_within(df, ["k"], [F.col("t").asc_nulls_last()], "n").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        texts = sorted((t for kk, t in rows if kk == k), key=lambda t: (t is None, t or ""))
        for pos, t in enumerate(texts):
            want[(k, t)] = pos + 1
    assert got == want
