"""Price history: validity intervals, sales at the price in force, change impact.

A product's first interval starts at its catalogue date with its list price;
each price change opens a further one. Sales meet intervals through an equi-join
on the product id followed by a range condition on the sale day. Each product
has only a handful of intervals, so the join emits a few candidate rows per
sale even for the product that holds a tenth of all lines, and adaptive
execution splits that product's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q


def price_intervals(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Per product: ``valid_from``, ``valid_to`` (exclusive) and ``price``.

    A NULL ``valid_from`` means since always and a NULL ``valid_to`` until
    always. Repeated changes count once; of several prices on one day the
    highest wins. Equal consecutive prices are not merged.
    """
    first = products.select(
        F.col("id").alias("product_id"),
        C.parse_date("created_at").alias("valid_from"),
        C.parse_price("price").alias("price"),
    )
    changes = (
        price_changes.filter(F.col("price").isNotNull())
        .join(first.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", "valid_from")
        .agg(F.max("price").alias("price"))
    )
    intervals = first.unionByName(changes.select("product_id", "valid_from", "price"))
    w = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    return intervals.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.lag("price").over(w).cast("decimal(12,2)").alias("previous_price"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )


def _covers(day) -> F.Column:
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to"))
    )


def sales_at_effective_price(sales: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each sale valued at the price of the interval containing its day."""
    iv = intervals.select(
        F.col("product_id").alias("iv_product"), "valid_from", "valid_to", F.col("price").alias("iv_price")
    )
    cond = (F.col("product_id") == F.col("iv_product")) & _covers(F.col("sold_on"))
    priced = sales.join(iv, cond, "left")
    return priced.select(
        "cart_id",
        "product_id",
        "customer_id",
        "sold_at",
        "sold_on",
        "quantity",
        F.col("iv_price").alias("price"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("iv_price")).cast("decimal(38,2)").alias("revenue"),
    )


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def price_change_impact(priced_sales: DataFrame, intervals: DataFrame, days: int = 180) -> DataFrame:
    """Units, revenue and buyers in the ``days`` before and after each price change.

    A change is listed under each month that its window touches and meets only
    the sales of its product in those months, so a product with many sales and
    changes is spread over months and sales far from a change are never compared
    with it. Sales are summed per buyer first, which also counts the buyers.
    """
    change = ["ch_product", "change_day", "old_price", "new_price"]
    window = F.sequence(_month(F.date_sub("change_day", days)), _month(F.date_add("change_day", days - 1)))
    changes = intervals.filter(~F.col("is_first")).select(
        F.col("product_id").alias("ch_product"),
        F.col("valid_from").alias("change_day"),
        F.col("previous_price").alias("old_price"),
        F.col("price").alias("new_price"),
    ).withColumn("ch_month", F.explode_outer(window))
    s = priced_sales.select("product_id", "customer_id", "sold_on", "quantity", "revenue")
    cond = (
        (F.col("product_id") == F.col("ch_product"))
        & (_month(F.col("sold_on")) == F.col("ch_month"))
        & (F.col("sold_on") >= F.date_sub("change_day", days))
        & (F.col("sold_on") < F.date_add("change_day", days))
    )
    before = F.col("sold_on") < F.col("change_day")
    after = F.col("sold_on") >= F.col("change_day")
    per_buyer = changes.join(s, cond, "left").groupBy(*change, "customer_id").agg(
        F.sum(F.when(before, F.col("quantity"))).alias("units_before"),
        F.sum(F.when(after, F.col("quantity"))).alias("units_after"),
        F.sum(F.when(before, F.col("revenue"))).alias("revenue_before"),
        F.sum(F.when(after, F.col("revenue"))).alias("revenue_after"),
        F.max(before).alias("bought_before"),
        F.max(after).alias("bought_after"),
    )
    buyer = F.col("customer_id").isNotNull()

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (
        per_buyer.groupBy(*change)
        .agg(
            total("units_before", "bigint"),
            total("units_after", "bigint"),
            total("revenue_before", "decimal(38,2)"),
            total("revenue_after", "decimal(38,2)"),
            F.count_if(buyer & F.col("bought_before")).alias("buyers_before"),
            F.count_if(buyer & F.col("bought_after")).alias("buyers_after"),
        )
        .withColumnsRenamed({"ch_product": "product_id", "change_day": "valid_from"})
    )


# Equivalent statements in DuckDB SQL over the tables, for the queries above.

_INTERVALS = f"""
iv0 AS (
  SELECT id AS product_id, {Q.day('created_at')} AS valid_from, {Q.price('price')} AS price FROM products
  UNION ALL
  SELECT product_id, valid_from, max(price) FROM price_changes
  WHERE price IS NOT NULL AND product_id IN (SELECT id FROM products) GROUP BY product_id, valid_from
),
iv AS (
  SELECT product_id, valid_from,
         lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to,
         CAST(price AS DECIMAL(12,2)) AS price,
         CAST(lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS DECIMAL(12,2)) AS old_price,
         row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS n
  FROM iv0
)
"""

PRICE_HISTORY_INTERVALS_SQL = f"WITH {_INTERVALS} SELECT product_id, valid_from, valid_to, price FROM iv"

_PRICED_SALES = f"""
{Q.LINES_CTE},
{_INTERVALS},
s AS (
  SELECT l.id AS cart_id, l.product_id, l.customer_id, l.quantity,
         {Q.ts('l.created_at')} AS sold_at, CAST({Q.ts('l.created_at')} AS DATE) AS sold_on
  FROM lines l WHERE l.delete_at IS NULL AND l.quantity > 0 AND {Q.ts('l.created_at')} IS NOT NULL
    AND l.customer_id IN (SELECT id FROM customers) AND l.product_id IN (SELECT id FROM products)
),
priced AS (
  SELECT s.*, iv.price, CAST(s.quantity * iv.price AS DECIMAL(38,2)) AS revenue
  FROM s LEFT JOIN iv ON iv.product_id = s.product_id
   AND (iv.valid_from IS NULL OR iv.valid_from <= s.sold_on) AND (iv.valid_to IS NULL OR s.sold_on < iv.valid_to)
)
"""

SALES_AT_EFFECTIVE_PRICE_SQL = f"""
WITH {_PRICED_SALES}
SELECT cart_id, product_id, sold_at, quantity, price, revenue FROM priced
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH {_PRICED_SALES},
ch AS (SELECT product_id, valid_from, old_price, price AS new_price FROM iv WHERE n > 1)
SELECT ch.product_id, ch.valid_from, ch.old_price, ch.new_price,
  CAST(coalesce(sum(p.quantity) FILTER (WHERE p.sold_on < ch.valid_from), 0) AS BIGINT) AS units_before,
  CAST(coalesce(sum(p.quantity) FILTER (WHERE p.sold_on >= ch.valid_from), 0) AS BIGINT) AS units_after,
  CAST(coalesce(sum(p.revenue) FILTER (WHERE p.sold_on < ch.valid_from), 0) AS DECIMAL(38,2)) AS revenue_before,
  CAST(coalesce(sum(p.revenue) FILTER (WHERE p.sold_on >= ch.valid_from), 0) AS DECIMAL(38,2)) AS revenue_after,
  count(DISTINCT p.customer_id) FILTER (WHERE p.sold_on < ch.valid_from) AS buyers_before,
  count(DISTINCT p.customer_id) FILTER (WHERE p.sold_on >= ch.valid_from) AS buyers_after
FROM ch LEFT JOIN priced p ON p.product_id = ch.product_id
  AND p.sold_on >= ch.valid_from - INTERVAL 180 DAY AND p.sold_on < ch.valid_from + INTERVAL 180 DAY
GROUP BY ALL
"""
