"""Load targets, pairing, upsert and warehouse DDL on made-up rows."""

from __future__ import annotations

import pytest
from cartlens.plans import model as M
from cartlens.sources import warehouse as W

CART = "id long, product_id long, customer_id long, quantity int, created_at string, delete_at string"


@pytest.fixture()
def feeds(spark):
    # Made-up feeds: product 10 has three cart lines, product 11 none; customer 99 is unknown.
    products = spark.createDataFrame(
        [(10, "Saw", "4562.2", "abc-001", "2020-01-01"), (11, "Drill", "-1.25", "xyz-", "2020-01-02")],
        "id long, name string, price string, sku string, created_at string",
    )
    customers = spark.createDataFrame([(1, "Ann", "2021-01-01 00:00:00")], "id long, name string, created_at string")
    carts = spark.createDataFrame(
        [
            (100, 10, 1, 2, "2022-01-01 10:00:00", None),
            (101, 10, 1, 1, "2022-01-02 10:00:00", "2022-01-01 09:00:00"),
            (102, 10, 99, 5, "2022-01-03 10:00:00", None),
            (103, None, 1, 1, "2022-01-04 10:00:00", None),
            (104, 12, 1, 1, "2022-01-05 10:00:00", None),
        ],
        CART,
    )
    return products, customers, carts


def test_targets_keep_line_grain_and_point_at_own_variation(spark, feeds):
    products, customers, carts = feeds
    assert M.build_product(products, customers, carts).count() == 2  # unknown customer dropped
    numbered = M.numbered_variation_lines(products, carts)
    variations = M.build_product_variation(numbered)
    assert sorted(r.id for r in variations.collect()) == [1, 2, 3]
    assert {(r.price, r.decimal_part, r.sku) for r in variations.collect()} == {(4562, 20, "001")}
    cart = M.build_cart(numbered)
    assert cart.count() == 3
    assert sorted(r.product_variation_id for r in cart.collect()) == [1, 2, 3]
    paired = M.pair_lines_with_variations(carts, variations)
    assert paired.count() == 9
    assert paired.agg({"quantity": "sum"}).first()[0] == 3 * (2 + 1 + 5)


def test_upsert_replaces_adds_and_refuses_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    got = sorted(tuple(r) for r in W.upsert(target, changes, ["id"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(ValueError):
        W.upsert(target, changes.unionByName(changes), ["id"])


def test_create_warehouse_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "wh")
    names = W.create_warehouse(spark, "shop_test", location)
    spark.sql("INSERT INTO shop_test.customer VALUES (1, 'Ann', TIMESTAMP '2021-01-01 00:00:00')")
    assert W.create_warehouse(spark, "shop_test", location) == names
    assert spark.table("shop_test.customer").count() == 1
    assert {t.name for t in spark.catalog.listTables("shop_test")} == {"product", "product_variation", "customer", "cart"}


def test_keyed_cart_conserves_quantity(spark):
    import frames
    from cartlens.plans.sales import cart_lines
    from cartlens.sources.feeds import read_feed
    from pyspark.sql import functions as F

    folder = frames.data_dir("odd")
    products, carts = read_feed(spark, folder, "products"), read_feed(spark, folder, "carts")
    keyed = M.keyed_cart(M.keyed_lines(carts, products))
    lines = cart_lines(carts).join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    assert keyed.agg(F.sum("quantity")).first()[0] == lines.agg(F.sum("quantity")).first()[0]
    assert keyed.count() == keyed.select("id").distinct().count()
