"""Physical plans: pruned scans, partition pruning, bucketed joins without a shuffle."""

from __future__ import annotations

import frames
import pytest
from cartlens import jobs
from cartlens.plans import learning
from cartlens.sources import warehouse as W
from cartlens.sources.feeds import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.top_products_by_revenue(spark, frames.data_dir("sf0.001")))
    # The product scan reads id and price for the join and name for the answer, never sku or dates.
    assert "ReadSchema: struct<id:bigint,price:string>" in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan
    assert "SinglePartition" not in plan.split("TakeOrderedAndProject")[-1]


def test_month_read_prunes_other_partitions(spark):
    folder = frames.data_dir("sf0.001")
    carts = jobs.cart_time_partitioned_write(spark, folder)
    assert carts.count() > 1
    stored = spark.read.parquet(spark.conf.get("spark.cartlens.output.dir") + "/cart_by_month")
    one_month = stored.filter(W.partition_filter("2021-03-01 00:00:00", "2021-03-31 23:59:59"))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    months = {(r.year, r.month) for r in one_month.select("year", "month").distinct().collect()}
    assert months == {(2021, 3)}


def test_bucketed_tables_join_without_exchange(spark):
    folder = frames.data_dir("sf0.001")
    customers = read_feed(spark, folder, "customers")
    a = W.write_bucketed(customers, "customers_a", "id", 8)
    b = W.write_bucketed(customers.select("id", "name"), "customers_b", "id", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(a.join(b, "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", [jobs.cart_lines_with_product, jobs.template_mapping_load, jobs.build_product])
def test_lines_are_not_sorted_to_join_small_tables(spark, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = job(spark, frames.data_dir("sf0.001"))
        assert lines.collect()
        plan = _plan(lines).split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_feed_profile_does_not_copy_rows_for_each_column(spark):
    assert "Expand" not in _plan(jobs.feed_quality_report(spark, frames.data_dir("sf0.001")))


def test_recommendations_shuffle_no_candidates(spark):
    ratings = spark.range(50).selectExpr("id % 5 AS user_id", "id AS movie_id")
    movies = spark.range(80).selectExpr("id AS movie_id", "if(id % 2 = 0, 'a|b', 'b') AS genres")
    plan = _plan(learning.recommend(ratings, movies))
    assert "explode(sequence" in plan
    assert "Exchange" not in plan.split("Generate explode(sequence")[0].replace("BroadcastExchange", "")
