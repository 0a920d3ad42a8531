"""Stored tables, archives and prices in the cases that once went wrong. All rows are made up for the tests."""

from __future__ import annotations

import glob
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.plans import learning, mapping
from cartlens.sources import warehouse
from cartlens.streaming.feeds import merge_sessions


def test_prices_are_cut_not_rounded(spark):
    cases = {"1.99999999999": (1, 99), "-0.5": (0, -50), ".5": (0, 50), "7.": (7, 0), " 3.129 ": (3, 12), "n/a": (None, None)}
    df = spark.createDataFrame([(t,) for t in cases], "p STRING")
    got = {r.p: (r.units, r.cents) for r in df.select("p", C.price_units("p").alias("units"), C.price_cents("p").alias("cents")).collect()}
    assert got == cases


def test_changes_replace_and_remove_rows_by_key(spark, tmp_path):
    path = str(tmp_path / "changes")

    def add(batch, rows):
        df = spark.createDataFrame(rows, "id BIGINT, name STRING, removed BOOLEAN")
        warehouse.append_changes(df, path, batch, ["id"], publish_every=2)

    def names(batches=None):
        return {r.id: r.name for r in warehouse.read_current(spark, path, ["id"], batches).collect()}

    assert warehouse.read_current(spark, path, ["id"]) is None
    add(0, [(1, "a", False), (2, "b", False), (None, "n", False)])
    for _ in range(2):  # a retried batch changes nothing, although the state after it is stored
        add(1, [(2, None, True), (1, None, False)])
        assert names() == {1: None, None: "n"}
    add(2, [(2, "back", False)])
    assert names() == {1: None, None: "n", 2: "back"}
    assert names(2) == {1: None, None: "n"}
    assert names(1) == {1: "a", 2: "b", None: "n"}


def test_sessions_bridged_by_late_lines(spark):
    def sessions(*rows):
        texts = spark.createDataFrame(rows, "customer_id BIGINT, s STRING, e STRING, lines BIGINT, units BIGINT")
        return texts.select(
            "customer_id", F.to_timestamp("s").alias("session_start"), F.to_timestamp("e").alias("session_end"), "lines", "units"
        )

    stored = sessions(
        (1, "2024-01-01 10:00:00", "2024-01-01 10:10:00", 2, 3),
        (1, "2024-01-01 11:00:00", "2024-01-01 11:20:00", 4, None),
        (1, "2024-01-01 15:00:00", "2024-01-01 15:00:00", 1, 1),
        (2, "2024-01-01 10:00:00", "2024-01-01 10:00:00", 1, 1),
    )
    # Exactly 30 minutes after the first session, and 20 before the second.
    new = sessions((1, "2024-01-01 10:40:00", "2024-01-01 10:40:00", 1, 5))
    got = {(r.customer_id, r.session_start.strftime("%H:%M"), r.removed): r for r in merge_sessions(stored, new).collect()}
    assert set(got) == {(1, "10:00", False), (1, "11:00", True)}
    whole = got[1, "10:00", False]
    assert (whole.session_end.strftime("%H:%M"), whole.lines, whole.units) == ("11:20", 7, 8)


def test_one_long_year_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"))
    rows = rows.withColumn("at", F.lit("2024-05-01").cast("timestamp"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        warehouse.write_time_partitioned(rows, str(tmp_path / "t"), "at", grain="year")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(glob.glob(str(tmp_path / "t/year=2024/*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000


def test_each_bucket_is_one_sorted_file(spark, tmp_path):
    rows = spark.range(1000, numPartitions=4).withColumn("id", (F.col("id") * 7919) % 1000)
    warehouse.write_bucketed(rows, "bucket_test", "id", 4, path=str(tmp_path / "b"))
    files = glob.glob(str(tmp_path / "b/*.parquet"))
    assert len(files) == 4
    for f in files:
        ids = [r.id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)
    spark.sql("DROP TABLE bucket_test")


def _zip(members, damage=False):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    data = bytearray(out.getvalue())
    if damage:  # deliberately corrupt the first member's compressed bytes
        data[45:60] = b"\xff" * 15
    return bytes(data)


@pytest.mark.parametrize("n", [1, 3])
def test_recommendations_reach_beyond_the_most_popular(spark, n):
    movies = [(i, "Drama") for i in range(100)] + [(200 + i, "Noir|Crime") for i in range(3)]
    ratings = [(u, m) for u in range(1000, 1040) for m in range(100)] + [(u, 200) for u in range(1000, 1038)]
    fan = [(1, 201), (1, 202)]
    train = spark.createDataFrame(ratings + fan, "user_id BIGINT, movie_id BIGINT").withColumn("rating", F.lit(4.0))
    table = spark.createDataFrame(movies, "movie_id BIGINT, genres STRING")
    recs = learning.recommend(train, table, n=n).filter("user_id = 1").orderBy("rank").collect()
    assert [r.movie_id for r in recs] == [200, 0, 1][:n]  # 100 movies have more ratings


@pytest.mark.parametrize("fmt", mapping.FORMATS)
def test_configured_targets_keep_values_in_every_format(spark, tmp_path, fmt):
    rows = [(1, 'two\nlines, "quoted"', 2020), (2, "", 2020), (3, None, 2021), (4, " blanks ", 2021)]
    source = spark.createDataFrame(rows, "id BIGINT, name STRING, year INT")
    config = {
        "name": f"target_{fmt}",
        "format": fmt,
        "schema": "id BIGINT, name STRING, year INT",
        "partition_by": ["year"],
        "mapping": {"from": {"source": "rows"}, "columns": {"id": "id", "name": "name", "year": "year"}},
    }
    stored = mapping.target_from_config({"rows": source}, config, str(tmp_path))
    assert sorted(tuple(r) for r in stored.collect()) == rows
