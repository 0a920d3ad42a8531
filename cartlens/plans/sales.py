"""The sales view behind every analysis, and the basket built from it.

A *line* is one cart line id whose deliveries all agree. A *sale* is a live
line (never removed) with a positive quantity, a well-formed creation time, a
known customer and a known product whose list price is a positive amount. A
*basket* is one customer's sales on one UTC day.

Cart lines are the large, growing side; products and customers are dimensions
joined by key. Joins carry no broadcast hint: Spark broadcasts a dimension only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merges, with adaptive execution splitting the partition of a
hot product or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q
from cartlens.operators.dedup import consistent_rows

SALES_COLUMNS = [
    "cart_id",
    "customer_id",
    "product_id",
    "family",
    "variation",
    "segment",
    "quantity",
    "price",
    "revenue",
    "sold_at",
    "sold_on",
]


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per cart id whose deliveries are identical, as delivered."""
    return consistent_rows(carts, "id")


def live_lines(carts: DataFrame) -> DataFrame:
    """Lines never removed, with a positive quantity and a parseable time."""
    lines = cart_lines(carts)
    return (
        lines.filter(F.col("delete_at").isNull() & (F.col("quantity") > 0))
        .withColumn("sold_at", C.parse_time("created_at"))
        .filter(F.col("sold_at").isNotNull())
    )


def _segment_of(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"),
        F.year(C.parse_time("created_at")).alias("segment"),
    )


def sales_lines(
    carts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    require_price: bool = True,
) -> DataFrame:
    """The sales view: one row per sale with family, variation, segment, revenue.

    ``require_price=False`` keeps sales of products whose list price is not a
    positive amount; their price and revenue are then NULL.
    """
    prods = products.select(
        F.col("id").alias("product_id"),
        C.parse_price("price").alias("price"),
        C.normal_family("sku").alias("family"),
        C.normal_variation("sku").alias("variation"),
    )
    if require_price:
        prods = prods.filter(F.col("price") > 0)
    else:
        prods = prods.withColumn("price", F.when(F.col("price") > 0, F.col("price")))
    lines = live_lines(carts).select(
        F.col("id").alias("cart_id"), "customer_id", "product_id", "quantity", "sold_at"
    )
    sales = lines.join(_segment_of(customers), "customer_id").join(prods, "product_id")
    return sales.select(
        "cart_id",
        "customer_id",
        "product_id",
        "family",
        "variation",
        F.col("segment").cast("int").alias("segment"),
        "quantity",
        F.col("price").cast("decimal(12,2)").alias("price"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("price"))
        .cast("decimal(38,2)")
        .alias("revenue"),
        "sold_at",
        F.to_date("sold_at").alias("sold_on"),
    )


def baskets(sales: DataFrame) -> DataFrame:
    """One row per basket: customer, day, segment, lines, units and value."""
    return sales.groupBy("customer_id", "sold_on").agg(
        F.first("segment").alias("segment"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("value"),
    )


# The sales view as a DuckDB SQL statement (tables as views named like them).
SALES_LINES_SQL = f"""
WITH {Q.LINES_CTE},
sales AS (
  SELECT l.id AS cart_id, l.customer_id, l.product_id,
         {Q.family('p.sku')} AS family, {Q.variation('p.sku')} AS variation,
         CAST(year({Q.ts('c.created_at')}) AS INTEGER) AS segment,
         l.quantity, {Q.price('p.price')} AS price,
         CAST(l.quantity * {Q.price('p.price')} AS DECIMAL(38,2)) AS revenue,
         {Q.ts('l.created_at')} AS sold_at, CAST({Q.ts('l.created_at')} AS DATE) AS sold_on
  FROM lines l JOIN customers c ON c.id = l.customer_id JOIN products p ON p.id = l.product_id
  WHERE l.delete_at IS NULL AND l.quantity > 0 AND {Q.ts('l.created_at')} IS NOT NULL
    AND {Q.price('p.price')} > 0
)
SELECT * FROM sales
"""


def with_sales(sql: str) -> str:
    """A statement over the sales view: ``sql`` may select from ``sales``."""
    body = SALES_LINES_SQL.strip().rsplit("SELECT * FROM sales", 1)[0]
    return body + sql
