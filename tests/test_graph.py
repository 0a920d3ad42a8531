"""Co-purchase graph algorithms against brute force on the small tables and made-up graphs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import frames
from cartlens import jobs
from cartlens.plans import graph as G


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _pagerank(vertices, edges, d=0.85):
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    a = np.zeros((n, n))
    for x, y in edges:
        a[idx[x], idx[y]] = a[idx[y], idx[x]] = 1
    deg = a.sum(0)
    m = np.where(deg > 0, a / np.where(deg > 0, deg, 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] for v in vertices}


def _random_graph(spark, seed, n=60, m=70):
    rng = random.Random(seed)
    vs = list(range(100, 100 + n))
    es = set()
    while len(es) < m:
        a, b = rng.sample(vs, 2)
        es.add((min(a, b), max(a, b)))
    vdf = spark.createDataFrame([(v,) for v in vs], "v long")
    edf = spark.createDataFrame(sorted(es), "src long, dst long")
    return vs, sorted(es), vdf, edf


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    vs, es, vdf, edf = _random_graph(spark, seed)
    got = {r.v: r.component_id for r in G.connected_components(vdf, edf).collect()}
    assert got == _union_find(vs, es)


def test_components_on_a_long_path(spark):
    vs = list(range(1, 41))
    es = [(i, i + 1) for i in range(1, 40)]
    got = {r.v: r.component_id for r in G.connected_components(
        spark.createDataFrame([(v,) for v in vs], "v long"), spark.createDataFrame(es, "src long, dst long")
    ).collect()}
    assert set(got.values()) == {1}


def test_pagerank_matches_linear_solve(spark):
    vs, es, vdf, edf = _random_graph(spark, 3, n=40, m=30)
    got = {r.v: r.rank for r in G.pagerank(vdf, edf).collect()}
    want = _pagerank(vs, es)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in vs:
        assert abs(got[v] - want[v]) / want[v] < 1e-4


def test_copurchase_queries_on_small_tables(spark):
    folder = frames.data_dir("sf0.001")
    sales = jobs._sales(spark, folder).select("customer_id", "sold_on", "product_id").distinct().collect()
    baskets = {}
    for r in sales:
        baskets.setdefault((r.customer_id, r.sold_on), set()).add(r.product_id)
    vs = sorted({p for b in baskets.values() for p in b})
    es = sorted({pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2)})
    got_cc = {r.product_id: r.component_id for r in jobs.copurchase_components(spark, folder).collect()}
    assert got_cc == _union_find(vs, es)
    got_pr = {r.product_id: r.rank for r in jobs.product_copurchase_rank(spark, folder).collect()}
    want_pr = _pagerank(vs, es)
    assert max(abs(got_pr[v] - want_pr[v]) / want_pr[v] for v in vs) < 1e-4


def test_family_itemsets_match_brute_force(spark):
    folder = frames.data_dir("sf0.001")
    sales = jobs._sales(spark, folder).filter("family IS NOT NULL").select("customer_id", "sold_on", "family").collect()
    baskets = {}
    for r in sales:
        baskets.setdefault((r.customer_id, r.sold_on), set()).add(r.family)
    n = len(baskets)
    counts = {}
    for b in baskets.values():
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    want = {c: v for c, v in counts.items() if v >= 0.001 * n}
    got = {tuple(r.items): r.baskets for r in jobs.frequent_family_itemsets(spark, folder).collect()}
    assert got == want


def test_a_basket_of_thousands_gives_every_pair_once(spark):
    # Made-up baskets: one of 3,000 products and one of three.
    large = spark.range(3000).selectExpr("1L AS customer_id", "DATE'2024-01-01' AS sold_on", "id AS product_id")
    small = spark.range(3).selectExpr("2L AS customer_id", "DATE'2024-01-01' AS sold_on", "id AS product_id")
    pairs = G.product_pairs(large.union(small))
    total = pairs.selectExpr("count(*) AS n", "sum(baskets) AS b", "count_if(baskets = 2) AS both").first()
    assert (total.n, total.b, total.both) == (3000 * 2999 // 2, 3000 * 2999 // 2 + 3, 3)


def test_large_baskets_give_the_same_ranks_and_pairs_as_all_their_pairs(spark):
    # Made-up baskets: large and small ones that share products, some pairs in several of them.
    rng = random.Random(5)
    baskets = [rng.sample(range(40), size) for size in (1, 1, 2, 2, 3, 3, 4, 9, 9, 12, 15)] + [[50], [60, 61], [0, 1], list(range(5))]
    rows = [(1, dt.date(2024, 1, day + 1), p) for day, items in enumerate(baskets) for p in items]
    items = spark.createDataFrame(rows, "customer_id BIGINT, sold_on DATE, product_id BIGINT")
    counts = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    vs = sorted({p for b in baskets for p in b})
    want = _pagerank(vs, counts)
    for large in (1, 4, 50):
        got = {(r.product_a, r.product_b): r.baskets for r in G.product_pairs(items, 2, large=large).collect()}
        assert got == {pair: n for pair, n in counts.items() if n > 1}
    ranks = {r.v: r.rank for r in G.basket_rank(items, large=4).collect()}
    assert ranks == pytest.approx(want, rel=1e-5)


def test_a_product_of_one_large_basket_makes_no_pairs(spark, monkeypatch):
    # A made-up basket of 3,000 products beside another large one that shares two of them.
    made = []
    pairs = G.basket_pairs
    monkeypatch.setattr(G, "basket_pairs", lambda *a: made.append(pairs(*a)) or made[-1])
    days = [spark.range(a, b).selectExpr("1L AS customer_id", f"DATE'{day}' AS sold_on", "id AS product_id") for a, b, day in ((0, 3000, "2024-01-01"), (2998, 3100, "2024-01-02"))]
    assert [tuple(r) for r in G.product_pairs(days[0].union(days[1]), 2).collect()] == [(2998, 2999, 2)]
    assert sum(p.count() for p in made) == 2


def test_baskets_of_families_are_built_once(spark):
    read = spark.sparkContext.accumulator(0)

    def family(i):
        read.add(1)
        return "ab"[i % 2]

    # Made-up sales: ten baskets of two families.
    rows = spark.range(20).selectExpr("CAST(id / 2 AS INT) AS customer_id", "DATE'2024-01-01' AS sold_on", "id")
    sales = rows.withColumn("family", F.udf(family).asNondeterministic()("id"))
    assert {(tuple(r.items), r.baskets) for r in G.family_itemsets(sales).collect()} == {(("a",), 10), (("b",), 10), (("a", "b"), 10)}
    assert read.value == 20
