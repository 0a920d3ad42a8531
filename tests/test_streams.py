"""Streams and the incremental load: any batch split, and restarts, give the batch answer."""

from __future__ import annotations

import os
import shutil

import frames
from pyspark.sql import functions as F
from cartlens.sources import warehouse as W
from cartlens.sources.feeds import read_feed
from cartlens.streaming import feeds as S


def _split_feed(spark, folder: str, name: str, target: str, parts: int) -> None:
    """Write a feed as ``parts`` Parquet files so a stream sees several batches."""
    df = read_feed(spark, folder, name)
    df.repartition(parts).write.mode("overwrite").parquet(target)


def test_ingest_and_totals_over_many_batches_and_a_restart(spark, tmp_path):
    folder = frames.data_dir("odd")
    con = frames.duck(folder)
    staged, src = str(tmp_path / "all"), str(tmp_path / "carts")
    _split_feed(spark, folder, "carts", staged, 5)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(src)
    ingest_out, ingest_ckpt = str(tmp_path / "ingested"), str(tmp_path / "ck_ingest")
    # The feed arrives in three drops; the job stops after each and resumes from its checkpoint.
    for drop in (parts[:2], parts[2:3], parts[3:]):
        for f in drop:
            shutil.copy(os.path.join(staged, f), os.path.join(src, f))
        S.ingest_distinct(S.read_feed_stream(spark, src, "carts", files_per_batch=1), ingest_out, ingest_ckpt)
    got = spark.read.schema(read_feed(spark, folder, "carts").schema).parquet(ingest_out)
    frames.assert_same(got, con, S.STREAM_CART_INGEST_SQL)

    sessions_out, sessions_ckpt = str(tmp_path / "sessions"), str(tmp_path / "ck_sessions")
    S.keep_sessions(S.read_feed_stream(spark, src, "carts"), sessions_out, sessions_ckpt)
    frames.assert_same(W.read_current(spark, sessions_out, S.SESSION_KEYS), con, S.STREAM_CART_SESSIONS_SQL)

    hourly_out, hourly_ckpt = str(tmp_path / "hourly"), str(tmp_path / "ck_hourly")
    lines = S.read_feed_stream(spark, src, "carts", files_per_batch=2)
    result = S.hourly_sales(lines, read_feed(spark, folder, "products"), read_feed(spark, folder, "customers"))
    S.run_update(result, hourly_out, hourly_ckpt, ["window_start"])
    frames.assert_same(W.read_current(spark, hourly_out, ["window_start"]), con, S.STREAM_HOURLY_SALES_SQL)


def test_a_backlog_of_small_files_is_one_micro_batch(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / name) for name in ("ratings", "counts", "ck"))
    spark.range(60).selectExpr("id AS user_id", "id % 3 AS movie_id", "1D AS rating", "timestamp'2020-01-01' AS rated_at").repartition(
        6
    ).write.parquet(src)
    S.run_update(S.rating_counts(S.read_feed_stream(spark, src, "ratings")), out, ckpt, ["movie_id", "decade"])
    assert os.listdir(f"{out}/changes").count("batch=0") == 1 and not os.path.exists(f"{out}/changes/batch=1")
    got = W.read_current(spark, out, ["movie_id", "decade"]).select("movie_id", "decade", "ratings").collect()
    assert sorted(map(tuple, got)) == [(m, 2020, 20) for m in range(3)]


def test_repeats_and_orders_meet_rows_of_earlier_batches_without_a_state_store(spark, tmp_path):
    """Made-up lines: a copy, another version and a late order each come a run after the first line."""
    feeds, out = tmp_path / "feeds", tmp_path / "out"
    carts = "id BIGINT, product_id BIGINT, customer_id BIGINT, quantity INT, created_at STRING, delete_at STRING"
    first = (1, 7, None, 2, "2024-01-01 10:00:00", None)
    (out / "carts" / "_temporary").mkdir(parents=True)  # left by a first run that was stopped while writing
    drops = [([first, first], [(2, 50)]), ([first, (1, 7, None, 3, "2024-01-01 10:10:00", None), (2, 8, 5, 1, None, None)], [(1, 51), (1, None)])]
    for lines, orders in drops:
        spark.createDataFrame(lines, carts).coalesce(1).write.mode("append").parquet(str(feeds / "carts.parquet"))
        rows = [(cart, order, None) for cart, order in orders]
        spark.createDataFrame(rows, "cart_id BIGINT, order_id BIGINT, ordered_at TIMESTAMP").coalesce(1).write.mode("append").parquet(
            str(feeds / "order_lines.parquet")
        )
        carts_stream, orders_stream = (S.read_feed_stream(spark, S.feed_source(str(feeds), n), n) for n in ("carts", "order_lines"))
        S.match_ordered_lines(carts_stream, orders_stream, str(out / "matches"), str(out / "ck_matches"))
        S.keep_totals(carts_stream, lambda new: new.groupBy("product_id").agg(F.sum("quantity").alias("units")), str(out / "units"), str(out / "ck"), ["product_id"])
        S.ingest_distinct(carts_stream, str(out / "carts"), str(out / "ck_carts"))
    matches = S.read_ordered_lines(spark, str(out / "matches")).select("order_id", "cart_id", "quantity").collect()
    assert sorted(map(tuple, matches)) == [(50, 2, 1), (51, 1, 2), (51, 1, 3)]
    assert sorted(map(tuple, W.read_current(spark, str(out / "units"), ["product_id"]).collect())) == [(7, 5), (8, 1)]
    assert spark.read.parquet(str(out / "carts")).count() == 3
    assert not [p for p in out.rglob("state") if any(p.iterdir())]
