"""Hard-negative mining against a plain version. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from cartlens.llm import negatives

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>, id STRING, a INT, r INT, score INT"


def plain_negatives(rows, every):
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, m == label) for i, (m, w) in whole.items() if i != a)
        for s, p, _ in [x for x in scores if x[2]][:5]:
            near = [(n, -t) for t, n, same in scores if not same and 50 * -s <= -100 * t <= 95 * -s][:3]
            out += [(a, p, k, n, -s, t) for k, (n, t) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_mining_matches_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block // 8)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.gauss(0.3, 0.5) for _ in range(6)]) for i in range(-50, 250)]
    rows += [(i, i % 2, [0.5] * 6) for i in range(300, 340)]  # equal vectors, so all scores tie
    rows += [(i, i % 3, [0.0] * 6) for i in range(400, 406)] + [(410, 1, []), (411, 1, [1.0])]
    rows += [(500, None, [1.0] * 6), (501, 1, None), (502, 1, [1.0, None]), (503, 1, [float("nan")]), (504, 1, [float("inf")])]
    rows += rows[:20] + [(5, 2, [9.0] * 6), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)
    got = negatives.mine_hard_negatives(df, anchor_every=10)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)


def test_blocks_meet_however_many_partitions_they_are_dealt_to(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROW_BLOCK", 40)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 5)
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.gauss(0.3, 0.5) for _ in range(6)]) for i in range(200)]
    df = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert sorted(map(tuple, negatives.mine_hard_negatives(df, anchor_every=10).collect())) == plain_negatives(rows, 10)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_huge_components_are_scored_exactly(spark):
    rows = [(50, 1, [3e9, 1.0]), (1, 1, [1e4, 0.0]), (2, 2, [8e3, 1.0]), (3, 2, [8e3, 2.0]), (4, 2, [1e30, 0.0])]
    df = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)
    assert sorted(map(tuple, negatives.mine_hard_negatives(df).collect())) == plain_negatives(rows, 50)


def test_one_label_or_no_rows_give_nothing(spark):
    df = spark.createDataFrame([(i, 1, [1.0], "x", 1, 2, 3) for i in range(60)], SCHEMA)
    assert negatives.mine_hard_negatives(df).count() == 0
    assert negatives.mine_hard_negatives(df.limit(0)).count() == 0
