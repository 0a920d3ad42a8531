"""Column functions on hand-written edge cases (made-up values)."""

from __future__ import annotations

from decimal import ROUND_DOWN, Decimal

from pyspark.sql import functions as F

from cartlens.functions import columns as C


def test_sku_parts(spark):
    df = spark.createDataFrame([("a-b-c",), ("a-",), ("abc",), (None,), ("  Ab-123 ",)], "sku string")
    rows = df.select(C.sku_family("sku"), C.sku_variation("sku"), C.normal_family("sku"), C.normal_variation("sku")).collect()
    assert [tuple(r) for r in rows] == [
        ("a", "b", "a", "b"),
        ("a", "", "a", ""),
        ("abc", None, "abc", None),
        (None, None, None, None),
        ("  Ab", "123 ", "ab", "123"),
    ]


def test_price_parts(spark):
    prices = ["4562.2", "-1.25", "1.999", "n/a", "", None, " 42 ", "9616.47", "-0.5"]
    df = spark.createDataFrame([(p,) for p in prices], "price string")
    rows = df.select(C.price_units("price"), C.price_cents("price")).collect()
    assert [tuple(r) for r in rows] == [
        (4562, 20), (-1, -25), (1, 99), (None, None), (None, None), (None, None), (42, 0), (9616, 47), (0, -50),
    ]
    # Units and cents together give the price in cents, truncated toward zero.
    for (u, c), p in zip([tuple(r) for r in rows], prices):
        if u is not None:
            cents = (Decimal(p.strip()) * 100).to_integral_value(rounding=ROUND_DOWN)
            assert u * 100 + c == cents


def test_price_cents_double_loses_a_cent(spark):
    df = spark.createDataFrame([("9616.47",), ("4562.2",)], "price string")
    rows = df.select(C.price_cents("price", exact=False)).collect()
    assert [r[0] for r in rows] == [46, 19]


def test_epochs_and_strict_times(spark):
    texts = ["2023-07-27 11:05:03", "2021-02-03 04:05:06", "", "2021-02-03", "2021-02-03 04:05:06.5",
             "2021-02-03T04:05:06", "2021-02-30 01:00:00", "2038-01-19 03:14:08", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = [r[0] for r in df.select(C.epoch_seconds("t")).collect()]
    assert rows == [1690455903, 1612325106, None, None, None, None, None, 2147483648, None]
    back = df.select(C.epoch_to_timestamp(C.epoch_seconds("t")).cast("string")).collect()
    assert back[0][0] == "2023-07-27 11:05:03"


def test_price_and_date_parsing(spark):
    df = spark.createDataFrame(
        [("12.34", "2024-02-29"), ("12.349", "2024/02/29"), ("-3", "2023-02-29"), (" 7.5 ", None)],
        "p string, d string",
    )
    rows = df.select(C.parse_price("p").cast("string"), C.parse_date("d").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("12.34", "2024-02-29"), (None, None), ("-3.00", None), ("7.50", None)]


def test_url_file_names(spark):
    urls = [
        "https://h/f/a+b%20c.zip?x=1",
        "https://h/f/name%3Fq.csv",
        "https://h/f/bad%zzescape.csv",
        "https://h/f/",
        "https://h/f/data.zip#part",
        "https://h/F/UPPER%5Fcase.ZIP",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = [r[0] for r in df.select(C.url_file_name("url")).collect()]
    assert rows == ["a+b c.zip", "name", "bad%zzescape.csv", "", "data.zip#part", "UPPER_case.ZIP", None]


def test_text_length_counts_characters(spark):
    df = spark.createDataFrame([("ä" * 50,), ("ä" * 51,)], "s string")
    assert [r[0] for r in df.select(C.too_long("s")).collect()] == [False, True]
    assert df.select(F.length("s")).first()[0] == 50


def test_download_file_names_match_python(spark):
    import urllib.parse

    import frames
    from cartlens import jobs

    for scale in ("sf0.01", "odd"):
        folder = frames.data_dir(scale)
        rows = jobs.read_feed(spark, folder, "downloads").select("link_id", "url").collect()
        want = {
            r.link_id: None if r.url is None else urllib.parse.unquote(r.url).split("?", 1)[0].rsplit("/", 1)[-1]
            for r in rows
        }
        got = {r.link_id: r.file_name for r in jobs.download_file_names(spark, folder).collect()}
        assert got == want
