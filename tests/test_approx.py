"""Approximate queries stay within their promised error of the exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import frames
from cartlens import jobs


def test_approx_distinct_buyers(spark):
    folder = frames.data_dir("sf0.01")
    sales = jobs._sales(spark, folder)
    per = sales.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n"))
    exact = {r.product_id: r.n for r in per.collect()}
    for query in (jobs.approx_distinct_buyers_per_product, jobs.buyers_from_daily_sketches):
        got = {r.product_id: r.buyers_estimate for r in query(spark, folder).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approx_monthly_active(spark):
    folder = frames.data_dir("sf0.01")
    con = frames.duck(folder)
    from cartlens.plans.sales import with_sales

    exact = dict(con.sql(with_sales(
        "SELECT CAST(date_trunc('month', sold_on) AS DATE), count(DISTINCT customer_id) FROM sales GROUP BY 1"
    )).fetchall())
    got = {r.month: r.active_estimate for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_approx_basket_quantiles(spark):
    folder = frames.data_dir("sf0.01")
    from cartlens.plans.sales import baskets

    b = baskets(jobs._sales(spark, folder)).select("segment", "value").toPandas()
    got = jobs.approx_basket_value_quantiles(spark, folder).toPandas()
    for _, row in got.iterrows():
        seg = b[b.segment.isna()] if row.segment is None or np.isnan(row.segment) else b[b.segment == row.segment]
        values = np.sort(seg.value.astype(float).to_numpy())
        n = len(values)
        assert row.baskets == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = np.nonzero(np.isclose(values, row[col]))[0] + 1
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row.segment, col)
