"""Turning points against all possible divisions. The series are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from cartlens.plans.trends import best_division, turning_points


def cost(x, cuts):
    parts = np.split(x, cuts)
    if min(map(len, parts)) < 3:
        return np.inf
    noise = np.mean(np.diff(x) ** 2) / 2
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(x)) * noise * len(cuts)


def test_division_is_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for n in (12, 14, 15):
        for _ in range(12):
            x = rng.poisson(9, n) + rng.integers(0, 40) * (np.arange(n) >= rng.integers(2, n)).astype(float)
            least = min(cost(x, list(c)) for k in range(5) for c in combinations(range(1, n), k))
            assert cost(x, best_division(x)) <= least + 1e-6
    assert best_division(np.full(40, 7.0)) == []


def test_planted_moves_are_found_and_steady_families_have_none(spark):
    rows = []
    for month in range(24):
        day = dt.date(2020 + month // 12, month % 12 + 1, 3)
        rows += [("moved", day, 10 + month % 2 + 50 * (month >= 9)), ("steady", day, 5), (None, day, 1 + 90 * (month > 5))]
        if month >= 13:
            rows.append(("young", day, 1 + 50 * (month > 18)))
        if month < 12:
            rows.append(("ended", day, 20 + month % 2))
    sales = spark.createDataFrame(rows, "family STRING, sold_on DATE, quantity INT")
    got = sorted(map(tuple, turning_points(sales.unionByName(sales)).collect()))
    assert got == [("ended", dt.date(2021, 1, 1), 41.0, 0.0), ("moved", dt.date(2020, 10, 1), 2 * (10 + 4 / 9), 2 * (60 + 8 / 15))]
    assert turning_points(sales.limit(0)).count() == 0


def test_families_are_divided_many_at_a_time(spark):
    # Made-up sales: every family sells one unit a month for a year and ten from then on.
    sales = spark.range(300 * 24).selectExpr(
        "concat('F', id % 300) AS family", "add_months(DATE'2022-01-15', CAST(id DIV 300 AS INT)) AS sold_on", "IF(id DIV 300 < 12, 1, 10) AS quantity"
    )
    turns = turning_points(sales)
    assert {(str(r.month), r.level_before, r.level_after) for r in turns.collect()} == {("2023-01-01", 1.0, 10.0)} and turns.count() == 300
    assert "FlatMapGroupsInPandas" not in turns._jdf.queryExecution().toString()
