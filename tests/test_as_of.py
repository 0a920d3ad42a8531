"""Look-ups of the state at a moment, and storage by two columns."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from frames import data_dir, duck
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators.scan import carry_last
from cartlens.plans.sales import SALES_LINES_SQL


@pytest.mark.parametrize("partitions", [1, 7])
def test_last_values_are_carried_within_their_key(spark, partitions):
    rng = random.Random(9)
    # One key holds most of the rows, and values are rare, so they are carried over partitions.
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), n, rng.choice([None] * 30 + ["x", "y"]), rng.choice([None, None, n])) for n in range(900)]
    df = spark.createDataFrame(rows, "k INT, n INT, a STRING, b INT")
    want, last = set(), {}
    for k, n, a, b in rows:
        before = last.get(k, (None, None))
        last[k] = (before[0] if a is None else a, before[1] if b is None else b)
        want.add((k, n, *last[k]))
    assert set(map(tuple, carry_last(df, "k", ["n"], ["a", "b"], partitions).collect())) == want
    assert carry_last(df.limit(0), "k", ["n"], ["a", "b"], partitions).count() == 0


def test_both_kinds_of_filters_skip_most_files(spark):
    folder = data_dir("sf0.01")
    stored = jobs.cart_time_and_customer_layout(spark, folder)
    order = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert order(stored) == order(jobs.keyed_cart(spark, folder))
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in stored.inputFiles()]
    assert len(files) >= 64 and max(m.num_rows for m in files) <= 3 * stored.count() / len(files)

    def opened(column, low, high):
        spans = []
        for m in files:
            groups = [m.row_group(i).column(m.schema.names.index(column)).statistics for i in range(m.num_row_groups)]
            spans.append((min(s.min for s in groups if s.has_min_max), max(s.max for s in groups if s.has_min_max)) if any(s.has_min_max for s in groups) else None)
        return sum(s is not None and s[0] <= high and s[1] >= low for s in spans)

    for (customer,) in stored.filter("customer_id IS NOT NULL").groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").select("customer_id").limit(20).collect():
        assert opened("customer_id", customer, customer) <= len(files) / 3
