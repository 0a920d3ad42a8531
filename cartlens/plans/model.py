"""The warehouse model: the load job's four targets and their keyed forms.

Two families of tables are built from the product, customer and cart feeds.

* The *load targets* (``build_*``) keep the grain of the nightly load job:
  one row per delivered cart line, repeats included. Their variation ids are
  gap-free and reproducible (ordered by the full cart row), and each cart row
  points at its own variation row rather than at every row of its product.
* The *keyed tables* (``keyed_*``) are the declared warehouse: one row per
  distinct cart line, unique keys, real timestamps.

Both start from cart lines with a known product. The cart feed is the large
side; the product feed is joined by key, and Spark chooses between broadcast
and sort-merge from the measured size of the product side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q
from cartlens.operators.keys import sequential_ids
from cartlens.plans.sales import cart_lines

CART_ORDER = ["id", "product_id", "customer_id", "quantity", "created_at", "delete_at"]


def _product_attrs(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
        F.col("sku").alias("product_sku"),
    )


def _variation_attrs(products: DataFrame) -> DataFrame:
    """What a variation row takes from its product, ready before the lines are sorted and stored."""
    return products.select(
        F.col("id").alias("product_id"),
        C.price_units("price").alias("price"),
        C.price_cents("price").alias("decimal_part"),
        C.sku_variation("sku").alias("sku"),
    )


def cart_lines_with_product(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart row (repeats kept) whose product is known, with the product's raw fields."""
    joined = carts.join(_product_attrs(products), "product_id")
    return joined.select(
        F.col("id").alias("cart_id"),
        "product_id",
        "customer_id",
        "quantity",
        "created_at",
        "delete_at",
        "product_name",
        F.col("product_price").alias("price"),
        F.col("product_sku").alias("sku"),
    )


def build_product(products: DataFrame, customers: DataFrame, carts: DataFrame) -> DataFrame:
    """Load target ``product``: one row per cart row with known product and customer."""
    known_customers = customers.select(F.col("id").alias("customer_id"))
    lines = carts.join(known_customers, "customer_id", "left_semi").join(
        _product_attrs(products), "product_id"
    )
    return lines.select(
        F.col("product_id").alias("id"),
        "customer_id",
        F.col("product_name").alias("name"),
        C.sku_family("product_sku").alias("sku"),
        C.epoch_seconds("created_at").alias("create_time"),
    )


def numbered_variation_lines(products: DataFrame, carts: DataFrame) -> DataFrame:
    """Cart rows with a known product, numbered 1..N in full cart-row order.

    Both ``build_product_variation`` and ``build_cart`` select from this one
    frame, so a cart row and its variation row always carry the same number.
    """
    lines = carts.join(_variation_attrs(products), "product_id")
    return sequential_ids(lines, CART_ORDER, id_col="variation_id")


def build_product_variation(numbered: DataFrame) -> DataFrame:
    """Load target ``product_variation`` from :func:`numbered_variation_lines`."""
    return numbered.select(
        F.col("variation_id").alias("id"),
        "product_id",
        "customer_id",
        "price",
        "decimal_part",
        "sku",
        C.epoch_seconds("created_at").alias("create_time"),
    )


def build_customer(customers: DataFrame) -> DataFrame:
    """Load target ``customer``: every customer row with its sign-up epoch."""
    return customers.select(
        "id", "name", C.epoch_seconds("created_at").alias("create_time")
    )


def build_cart(numbered: DataFrame) -> DataFrame:
    """Load target ``cart``: each cart row pointing at its own variation row."""
    return numbered.select(
        F.col("variation_id").alias("product_variation_id"),
        "customer_id",
        "quantity",
        F.col("created_at").alias("create_time"),
        C.epoch_seconds("delete_at").alias("delete_time"),
    )


def cart_variation_fanout_summary(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the size of a cart-to-variation join on product id alone.

    n lines pair with n variation rows each, so the join has n squared rows
    and reports n times the quantity. Computed from per-product counts, never
    by building the join.
    """
    lines = carts.join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("qty")
    )
    return per_product.select(
        "product_id",
        "line_count",
        (F.col("line_count") * F.col("line_count")).alias("fanout_rows"),
        (F.col("line_count") * F.col("qty")).cast("bigint").alias("fanout_quantity"),
    )


def keyed_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct cart lines (conflicting ids dropped) with a known product, numbered by cart id."""
    lines = cart_lines(carts).join(_variation_attrs(products), "product_id")
    return sequential_ids(lines, ["id"], id_col="variation_id")


def keyed_product_variation(numbered: DataFrame) -> DataFrame:
    """Declared ``product_variation`` table from :func:`keyed_lines`."""
    return numbered.select(
        F.col("variation_id").alias("id"),
        F.col("id").alias("cart_id"),
        "product_id",
        "customer_id",
        "price",
        "decimal_part",
        "sku",
        C.parse_time("created_at").alias("create_time"),
    )


def keyed_cart(numbered: DataFrame) -> DataFrame:
    """Declared ``cart`` table from :func:`keyed_lines`."""
    return numbered.select(
        "id",
        F.col("variation_id").alias("product_variation_id"),
        "customer_id",
        "quantity",
        C.parse_time("created_at").alias("create_time"),
        C.parse_time("delete_at").alias("delete_time"),
    )


def keyed_customer(customers: DataFrame) -> DataFrame:
    """Declared ``customer`` table: every customer with a typed sign-up time."""
    return customers.select("id", "name", C.parse_time("created_at").alias("create_time"))


def keyed_product(products: DataFrame, customers: DataFrame, carts: DataFrame) -> DataFrame:
    """Declared ``product`` table: each product described by its earliest line."""
    return keyed_product_of(products, customers, cart_lines(carts))


def keyed_product_of(products: DataFrame, customers: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """:func:`keyed_product` from distinct cart lines; those of :func:`keyed_lines` will do.

    The earliest line has the smallest parsed time (unparseable times last),
    ties by cart id. ``min_by`` folds each product map-side, so the product
    holding a tenth of all lines costs one partial row per task.
    """
    known_customers = customers.select(F.col("id").alias("customer_id"))
    lines = (
        distinct_lines
        .join(known_customers, "customer_id", "left_semi")
        .withColumn("t", C.parse_time("created_at"))
    )
    order = F.struct(F.col("t").isNull(), F.col("t"), F.col("id"))
    first = lines.groupBy("product_id").agg(
        F.min_by(F.struct("customer_id", "t"), order).alias("first")
    )
    return first.join(_product_attrs(products), "product_id").select(
        F.col("product_id").alias("id"),
        F.col("first.customer_id").alias("customer_id"),
        F.col("product_name").alias("name"),
        C.sku_family("product_sku").alias("sku"),
        F.col("first.t").alias("create_time"),
    )


# Equivalent statements in DuckDB SQL over the tables, for the queries above.

BUILD_PRODUCT_SQL = f"""
SELECT p.id, c.customer_id, p.name, {Q.family_raw('p.sku')} AS sku, {Q.epoch('c.created_at')} AS create_time
FROM carts c JOIN products p ON p.id = c.product_id
WHERE c.customer_id IN (SELECT id FROM customers)
"""

_VARIATION_LINES = """
SELECT c.*, p.price AS product_price, p.sku AS product_sku,
       row_number() OVER (ORDER BY c.id NULLS FIRST, c.product_id NULLS FIRST, c.customer_id NULLS FIRST,
                          c.quantity NULLS FIRST, c.created_at NULLS FIRST, c.delete_at NULLS FIRST) AS variation_id
FROM carts c JOIN products p ON p.id = c.product_id
"""

BUILD_PRODUCT_VARIATION_SQL = f"""
WITH v AS ({_VARIATION_LINES})
SELECT variation_id AS id, product_id, customer_id, {Q.units('product_price')} AS price,
       {Q.cents('product_price')} AS decimal_part, {Q.variation_raw('product_sku')} AS sku,
       {Q.epoch('created_at')} AS create_time
FROM v
"""

BUILD_CUSTOMER_SQL = f"SELECT id, name, {Q.epoch('created_at')} AS create_time FROM customers"

BUILD_CART_SQL = f"""
WITH v AS ({_VARIATION_LINES})
SELECT variation_id AS product_variation_id, customer_id, quantity, created_at AS create_time,
       {Q.epoch('delete_at')} AS delete_time
FROM v
"""

CART_VARIATION_FANOUT_SUMMARY_SQL = """
SELECT product_id, count(*) AS line_count, count(*) * count(*) AS fanout_rows,
       CAST(count(*) * sum(quantity) AS BIGINT) AS fanout_quantity
FROM carts WHERE product_id IN (SELECT id FROM products) GROUP BY product_id
"""

CART_LINES_WITH_PRODUCT_SQL = """
SELECT c.id AS cart_id, c.product_id, c.customer_id, c.quantity, c.created_at, c.delete_at,
       p.name AS product_name, p.price, p.sku
FROM carts c JOIN products p ON p.id = c.product_id
"""

PRODUCT_PRICE_SKU_PARTS_SQL = f"""
SELECT id, {Q.family_raw('sku')} AS family, {Q.variation_raw('sku')} AS variation,
       {Q.units('price')} AS units, {Q.cents('price')} AS cents
FROM products
"""

_KEYED_LINES = f"""
{Q.LINES_CTE},
k AS (SELECT l.*, p.price AS product_price, p.sku AS product_sku,
             row_number() OVER (ORDER BY l.id) AS variation_id
      FROM lines l JOIN products p ON p.id = l.product_id)
"""

KEYED_PRODUCT_VARIATION_SQL = f"""
WITH {_KEYED_LINES}
SELECT variation_id AS id, id AS cart_id, product_id, customer_id, {Q.units('product_price')} AS price,
       {Q.cents('product_price')} AS decimal_part, {Q.variation_raw('product_sku')} AS sku,
       {Q.ts('created_at')} AS create_time
FROM k
"""

KEYED_CART_SQL = f"""
WITH {_KEYED_LINES}
SELECT id, variation_id AS product_variation_id, customer_id, quantity,
       {Q.ts('created_at')} AS create_time, {Q.ts('delete_at')} AS delete_time
FROM k
"""

KEYED_CUSTOMER_SQL = f"SELECT id, name, {Q.ts('created_at')} AS create_time FROM customers"

KEYED_PRODUCT_SQL = f"""
WITH {Q.LINES_CTE},
t AS (SELECT l.*, {Q.ts('l.created_at')} AS t FROM lines l WHERE l.customer_id IN (SELECT id FROM customers)),
first AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY t ASC NULLS LAST, id) = 1)
SELECT p.id, f.customer_id, p.name, {Q.family_raw('p.sku')} AS sku, f.t AS create_time
FROM first f JOIN products p ON p.id = f.product_id
"""

CART_TIME_EPOCHS_SQL = f"""
SELECT id, {Q.epoch('created_at')} AS create_epoch, {Q.epoch('delete_at')} AS delete_epoch,
       to_timestamp({Q.epoch('delete_at')})::TIMESTAMP AS delete_time
FROM carts
"""

CART_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST,
            quantity NULLS FIRST, created_at NULLS FIRST, delete_at NULLS FIRST) AS INTEGER) AS position, *
FROM carts
ORDER BY id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, quantity NULLS FIRST,
         created_at NULLS FIRST, delete_at NULLS FIRST
LIMIT 20
"""

CUSTOMER_FEED_SQL = "SELECT id, name, created_at FROM customers"


def pair_lines_with_variations(carts: DataFrame, variations: DataFrame) -> DataFrame:
    """Every cart row with every variation row of its product, joined on product id alone.

    This is the nightly load's historical cart pairing: a product with n cart
    rows yields n * n rows and n times its quantity. Use it only to reproduce
    that table; :func:`build_cart` points each row at its own variation and
    :func:`cart_variation_fanout_summary` sizes the pairing without building it.
    """
    v = variations.select("product_id", F.col("id").alias("product_variation_id"))
    joined = carts.join(v, "product_id")
    return joined.select(
        "product_variation_id",
        "customer_id",
        "quantity",
        F.col("created_at").alias("create_time"),
        C.epoch_seconds("delete_at").alias("delete_time"),
    )
