"""Keys, de-duplication and running maxima on made-up rows, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartlens.operators.dedup import conflicting_rows, consistent_rows, key_violations
from cartlens.operators.scan import running_max_before


def test_consistent_and_conflicting_rows(spark):
    # Made-up deliveries: 1 repeated exactly, 2 with a conflicting copy, 3 once, 4 with NULLs repeated.
    rows = [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "b", 2), (3, "c", 3), (4, None, None), (4, None, None)]
    df = spark.createDataFrame(rows, "id long, s string, n int")
    kept = sorted(tuple(r) for r in consistent_rows(df, "id").collect())
    assert kept == [(1, "a", None), (3, "c", 3), (4, None, None)]
    bad = sorted(tuple(r) for r in conflicting_rows(df, "id").collect())
    assert bad == [(2, "b", 1), (2, "b", 2)]
    viol = sorted(tuple(r) for r in key_violations(df, "id").collect())
    assert viol == [(1, 2, 1), (2, 2, 2), (4, 2, 1)]


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 300), rng.randint(0, 10_000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {(r.k, r.v, r.m) for r in running_max_before(df, "k", "v", "m", partitions=5).collect()}
    want = set()
    for k, v in rows:
        before = [w for kk, w in rows if kk < k]
        want.add((k, v, max(before) if before else None))
    assert got == want


def test_next_in_group_matches_lead_with_a_hot_key(spark):
    from pyspark.sql import Window

    from cartlens.operators.scan import next_in_group

    rng = random.Random(9)
    # Made-up versions: key 7 holds a third of the rows; times repeat and are sometimes NULL.
    rows = [(7 if i % 3 == 0 else rng.randint(1, 40), rng.choice([None] + list(range(50))), i) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, t long, c long")
    got = {(r.k, r.t, r.c, r.nxt) for r in next_in_group(df, "k", ["t", "c"], "t", "nxt", partitions=6).collect()}
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("c").asc_nulls_first())
    want = {(r.k, r.t, r.c, r.nxt) for r in df.withColumn("nxt", F.lead("t").over(w)).collect()}
    assert got == want
