"""Sales, basket and customer analytics over the sales view.

Every function takes the rows of :func:`cartlens.plans.sales.sales_lines` (and
dimension tables where needed) and returns a lazy DataFrame. Aggregations are
written so that Spark combines partial results map-side before any shuffle:
a hot product or customer is folded to one row per task before it moves.
Rankings break ties by ascending id or name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q
from cartlens.plans.sales import baskets, cart_lines, with_sales


def _ranked_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products(
    sales: DataFrame, products: DataFrame, by: str = "revenue", n: int = 10
) -> DataFrame:
    """The ``n`` best-selling products by ``revenue`` or ``units``."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    top = _ranked_top(per_product, [F.col(by).desc(), F.col("product_id").asc()], n)
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    other = "units" if by == "revenue" else "revenue"
    return top.join(names, "product_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", by, other
    )


def monthly_family_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per family and month, with the change from the month before.

    A month without sales counts as zero, so after a gap the change equals the value.
    """
    monthly = (
        sales.filter(F.col("family").isNotNull())
        .groupBy("family", F.trunc("sold_on", "month").alias("month"))
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )
    w = Window.partitionBy("family").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    prev_units = F.when(follows, F.lag("units").over(w)).otherwise(F.lit(0))
    prev_rev = F.when(follows, F.lag("revenue").over(w)).otherwise(F.lit(0))
    return monthly.select(
        "family",
        "month",
        "units",
        "revenue",
        (F.col("units") - prev_units).cast("bigint").alias("units_change"),
        (F.col("revenue") - prev_rev).cast("decimal(38,2)").alias("revenue_change"),
    )


def customer_purchase_quantity(sales: DataFrame) -> DataFrame:
    """Per buying customer: sales lines, units and mean units per line."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        (F.sum("quantity") / F.count(F.lit(1))).cast("double").alias("mean_units"),
    )


def seasonal_family_sales(sales: DataFrame) -> DataFrame:
    """Mean units per family and month of year, and its ratio to the family's mean month.

    Each month of year is divided by the number of calendar months of that
    kind between the first and the last sale, so a part year biases nothing.
    """
    fam = sales.filter(F.col("family").isNotNull())
    span = fam.agg(
        F.trunc(F.min("sold_on"), "month").alias("first"),
        F.trunc(F.max("sold_on"), "month").alias("last"),
    )
    covered = (
        span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("m"))
        .groupBy(F.month("m").alias("month_of_year"))
        .agg(F.count(F.lit(1)).alias("covered"))
        .withColumn("all_months", F.sum("covered").over(Window.partitionBy()))
    )
    per_moy = fam.groupBy("family", F.month("sold_on").alias("month_of_year")).agg(
        F.sum("quantity").alias("units")
    )
    totals = fam.groupBy("family").agg(F.sum("quantity").alias("total"))
    grid = totals.withColumn("month_of_year", F.explode(F.sequence(F.lit(1), F.lit(12))))
    joined = grid.join(F.broadcast(covered), "month_of_year").join(
        per_moy, ["family", "month_of_year"], "left"
    )
    mean_units = F.coalesce(F.col("units"), F.lit(0)).cast("double") / F.col("covered")
    family_mean = F.col("total").cast("double") / F.col("all_months")
    return joined.select(
        "family",
        F.col("month_of_year").cast("int").alias("month_of_year"),
        mean_units.alias("mean_units"),
        (mean_units / family_mean).alias("seasonal_index"),
    )


def most_active_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most baskets, then most revenue."""
    per_day = sales.groupBy("customer_id", "sold_on").agg(F.sum("revenue").alias("rev"))
    per_customer = per_day.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("rev").cast("decimal(38,2)").alias("revenue"),
    )
    return top_customers(per_customer, n)


def top_customers(per_customer: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most baskets, then most revenue, from each one's sums."""
    top = _ranked_top(
        per_customer,
        [F.col("baskets").desc(), F.col("revenue").desc(), F.col("customer_id").asc()],
        n,
    )
    return top.select(F.col("rank").cast("int"), "customer_id", "baskets", "revenue")


def purchase_frequency_by_segment(sales: DataFrame) -> DataFrame:
    """Baskets per buyer and mean days between a buyer's consecutive baskets.

    The consecutive gaps of one customer telescope to last minus first basket
    day over baskets minus one, so no per-customer ordering is needed.
    """
    per_customer = (
        sales.groupBy("customer_id", "sold_on")
        .agg(F.first("segment").alias("segment"))
        .groupBy("customer_id")
        .agg(
            F.first("segment").alias("segment"),
            F.count(F.lit(1)).alias("baskets"),
            F.datediff(F.max("sold_on"), F.min("sold_on")).alias("span_days"),
        )
    )
    agg = per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("baskets").cast("bigint").alias("baskets"),
        F.sum("span_days").alias("gap_days"),
        F.sum(F.col("baskets") - 1).alias("gaps"),
    )
    return purchase_frequency(agg)


def purchase_frequency(segments: DataFrame) -> DataFrame:
    """Baskets per buyer and mean days between baskets from each segment's sums."""
    return segments.select(
        F.col("segment").cast("int"),
        "buyers",
        "baskets",
        (F.col("baskets") / F.col("buyers")).cast("double").alias("baskets_per_buyer"),
        F.when(F.col("gaps") > 0, F.col("gap_days") / F.col("gaps"))
        .cast("double")
        .alias("mean_days_between"),
    )


def variation_preference_by_segment(sales: DataFrame) -> DataFrame:
    """Per segment, family and variation: buyers, share of the family, and lift."""
    s = sales.filter(F.col("family").isNotNull() & F.col("variation").isNotNull())
    per_buyer = s.groupBy("segment", "family", "variation", "customer_id").agg(
        F.sum("quantity").alias("units")
    )
    cells = per_buyer.groupBy("segment", "family", "variation").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("units").cast("bigint").alias("units"),
    )
    return variation_preference(cells)


def variation_preference(cells: DataFrame) -> DataFrame:
    """Share and lift of each variation from buyers and units per segment, family and variation."""
    in_family = Window.partitionBy("segment", "family")
    var_all = Window.partitionBy("family", "variation")
    fam_all = Window.partitionBy("family")
    share = F.col("units") / F.sum("units").over(in_family)
    overall = F.sum("units").over(var_all) / F.sum("units").over(fam_all)
    return cells.select(
        F.col("segment").cast("int"),
        "family",
        "variation",
        "buyers",
        "units",
        share.cast("double").alias("share"),
        overall.cast("double").alias("overall_share"),
    ).withColumn("lift", F.col("share") / F.col("overall_share"))


def basket_size_by_segment(sales: DataFrame) -> DataFrame:
    """Mean lines, units and value per basket, per customer segment."""
    b = baskets(sales)
    agg = b.groupBy("segment").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("value").alias("value"),
    )
    return basket_sizes(agg)


def basket_sizes(segments: DataFrame) -> DataFrame:
    """Mean lines, units and value per basket from each segment's sums."""
    return segments.select(
        F.col("segment").cast("int"),
        "baskets",
        (F.col("lines") / F.col("baskets")).cast("double").alias("mean_lines"),
        (F.col("units") / F.col("baskets")).cast("double").alias("mean_units"),
        (F.col("value").cast("double") / F.col("baskets")).alias("mean_value"),
    )


def top_variations_per_family(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` variations with most units in each family."""
    per_var = (
        sales.filter(F.col("family").isNotNull() & F.col("variation").isNotNull())
        .groupBy("family", "variation")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("family").orderBy(F.col("units").desc(), F.col("variation").asc())
    return (
        per_var.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("family", F.col("rank").cast("int"), "variation", "units")
    )


def time_to_first_purchase(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per family: mean days from a product's catalogue date to its first sale and its sales."""
    created = products.select(
        F.col("id").alias("product_id"), C.parse_date("created_at").alias("created")
    ).filter(F.col("created").isNotNull())
    days = (
        sales.filter(F.col("family").isNotNull())
        .join(created, "product_id")
        .withColumn("days", F.datediff("sold_on", "created"))
        .filter(F.col("days") >= 0)
    )
    per_product = days.groupBy("family", "product_id").agg(
        F.min("days").alias("first_days"),
        F.sum("days").alias("sum_days"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_product.groupBy("family").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("first_days").cast("double").alias("mean_days_to_first"),
        (F.sum("sum_days") / F.sum("n")).cast("double").alias("mean_days_to_sale"),
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency (baskets) and monetary value of every buying customer."""
    latest = sales.select(F.max("sold_on")).scalar()
    per_day = sales.groupBy("customer_id", "sold_on").agg(F.sum("revenue").alias("rev"))
    per_customer = per_day.groupBy("customer_id").agg(
        F.max("sold_on").alias("last_sale_on"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("rev").cast("decimal(38,2)").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        "last_sale_on",
        F.datediff(latest, F.col("last_sale_on")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def cart_abandonment_by_product(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines, removed lines and the removal rate."""
    lines = cart_lines(carts).join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("delete_at").alias("removed"),
    )
    return agg.withColumn("removal_rate", (F.col("removed") / F.col("lines")).cast("double"))


def signup_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each monthly sign-up cohort buying in each later month."""
    cohort = customers.select(
        F.col("id").alias("customer_id"),
        F.trunc(F.to_date(C.parse_time("created_at")), "month").alias("cohort_month"),
    ).filter(F.col("cohort_month").isNotNull())
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    sale_month = F.trunc("sold_on", "month")
    months_since = (F.year(sale_month) - F.year("cohort_month")) * 12 + (
        F.month(sale_month) - F.month("cohort_month")
    )
    active = (
        sales.select("customer_id", "sold_on")
        .join(cohort, "customer_id")
        .withColumn("months_since", months_since.cast("int"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since", "customer_id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Units, revenue and sale counts for every subset of family, year and segment.

    Sales are summed per full combination first, so the cube copies only those few rows.
    """
    s = (
        sales.filter(F.col("family").isNotNull())
        .groupBy("family", F.year("sold_on").alias("year"), "segment")
        .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    )
    cube = s.cube("family", "year", "segment").agg(
        F.grouping("family").alias("g_family"),
        F.grouping("year").alias("g_year"),
        F.grouping("segment").alias("g_segment"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("sales").alias("sales"),
    )
    return cube.select(
        "family",
        F.col("year").cast("int"),
        F.col("segment").cast("int"),
        (F.col("g_family") == 1).alias("family_all"),
        (F.col("g_year") == 1).alias("year_all"),
        (F.col("g_segment") == 1).alias("segment_all"),
        "units",
        "revenue",
        "sales",
    )


def sku_family_catalogue(products: DataFrame) -> DataFrame:
    """One row per SKU family: products, variations, price range, first catalogue date."""
    p = products.select(
        C.normal_family("sku").alias("family"),
        C.normal_variation("sku").alias("variation"),
        C.parse_price("price").alias("price"),
        C.parse_date("created_at").alias("created"),
    ).filter(F.col("family").isNotNull())
    good = F.when(F.col("price") > 0, F.col("price"))
    return p.groupBy("family").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("variation").alias("variations"),
        F.min(good).cast("decimal(12,2)").alias("min_price"),
        F.max(good).cast("decimal(12,2)").alias("max_price"),
        F.min("created").alias("first_created"),
    )


def product_engagement_extremes(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most and with fewest buyers, then units."""
    per_buyer = sales.groupBy("product_id", "customer_id").agg(F.sum("quantity").alias("u"))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("u").alias("units")
    )
    all_products = products.select(F.col("id").alias("product_id")).join(
        per_product, "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    high = _ranked_top(
        all_products,
        [F.col("buyers").desc(), F.col("units").desc(), F.col("product_id").asc()],
        n,
    ).withColumn("list", F.lit("highest"))
    low = _ranked_top(
        all_products,
        [F.col("buyers").asc(), F.col("units").asc(), F.col("product_id").asc()],
        n,
    ).withColumn("list", F.lit("lowest"))
    cols = ["list", F.col("rank").cast("int").alias("rank"), "product_id", "buyers", "units"]
    return high.select(cols).unionByName(low.select(cols))


def approx_distinct_buyers_per_product(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per product from a DataSketches HLL sketch.

    The sketch is exact while a product has few buyers and has a relative
    standard error of about 0.8% at ``lg_k`` = 14 beyond that; sketches are
    mergeable, so daily sketches can be kept and combined over any period.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return sales.groupBy("product_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("buyers_estimate")
    )


def approx_monthly_active_customers(sales: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct buyers per month (HLL sketch), with the exact sale count."""
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return sales.groupBy(F.trunc("sold_on", "month").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("active_estimate"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_basket_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value per segment."""
    b = baskets(sales)
    q = F.percentile_approx(
        F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    agg = b.groupBy("segment").agg(F.count(F.lit(1)).alias("baskets"), q.alias("q"))
    return agg.select(
        F.col("segment").cast("int"),
        "baskets",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# Equivalent statements in DuckDB SQL over the tables, for the queries above.

TOP_PRODUCTS_BY_REVENUE_SQL = with_sales("""
, per_product AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
                         CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       pp.product_id, p.name AS product_name, revenue, units
FROM per_product pp JOIN products p ON p.id = pp.product_id
ORDER BY revenue DESC, pp.product_id LIMIT 10
""")

TOP_PRODUCTS_BY_UNITS_SQL = with_sales("""
, per_product AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
                         CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank,
       pp.product_id, p.name AS product_name, units, revenue
FROM per_product pp JOIN products p ON p.id = pp.product_id
ORDER BY units DESC, pp.product_id LIMIT 10
""")

MONTHLY_FAMILY_SALES_SQL = with_sales("""
, m AS (SELECT family, CAST(date_trunc('month', sold_on) AS DATE) AS month,
               CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
        FROM sales WHERE family IS NOT NULL GROUP BY 1, 2)
SELECT a.family, a.month, a.units, a.revenue,
       CAST(a.units - coalesce(b.units, 0) AS BIGINT) AS units_change,
       CAST(a.revenue - coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS revenue_change
FROM m a LEFT JOIN m b ON b.family = a.family AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")

CUSTOMER_PURCHASE_QUANTITY_SQL = with_sales("""
SELECT customer_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity) AS DOUBLE) / count(*) AS mean_units
FROM sales GROUP BY customer_id
""")

SEASONAL_FAMILY_SALES_SQL = with_sales("""
, fam AS (SELECT * FROM sales WHERE family IS NOT NULL),
span AS (SELECT date_trunc('month', min(sold_on)) AS f, date_trunc('month', max(sold_on)) AS l FROM fam),
months AS (SELECT unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS m FROM span),
covered AS (SELECT month(m) AS moy, count(*) AS covered FROM months GROUP BY 1),
total_months AS (SELECT count(*) AS n FROM months),
per_moy AS (SELECT family, month(sold_on) AS moy, sum(quantity) AS units FROM fam GROUP BY 1, 2),
totals AS (SELECT family, sum(quantity) AS total FROM fam GROUP BY 1)
SELECT t.family, CAST(c.moy AS INTEGER) AS month_of_year,
       CAST(coalesce(pm.units, 0) AS DOUBLE) / c.covered AS mean_units,
       (CAST(coalesce(pm.units, 0) AS DOUBLE) / c.covered) / (CAST(t.total AS DOUBLE) / tm.n) AS seasonal_index
FROM totals t CROSS JOIN covered c CROSS JOIN total_months tm
LEFT JOIN per_moy pm ON pm.family = t.family AND pm.moy = c.moy
""")

MOST_ACTIVE_CUSTOMERS_SQL = with_sales("""
, per AS (SELECT customer_id, count(DISTINCT sold_on) AS baskets,
                 CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY baskets DESC, revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, baskets, revenue
FROM per ORDER BY baskets DESC, revenue DESC, customer_id LIMIT 10
""")

PURCHASE_FREQUENCY_BY_SEGMENT_SQL = with_sales("""
, b AS (SELECT DISTINCT customer_id, segment, sold_on FROM sales),
g AS (SELECT segment, customer_id,
             sold_on - lag(sold_on) OVER (PARTITION BY customer_id ORDER BY sold_on) AS gap FROM b)
SELECT segment, count(DISTINCT customer_id) AS buyers, count(*) AS baskets,
       CAST(count(*) AS DOUBLE) / count(DISTINCT customer_id) AS baskets_per_buyer,
       avg(gap) AS mean_days_between
FROM g GROUP BY segment
""")

VARIATION_PREFERENCE_BY_SEGMENT_SQL = with_sales("""
, s AS (SELECT * FROM sales WHERE family IS NOT NULL AND variation IS NOT NULL),
cell AS (SELECT segment, family, variation, count(DISTINCT customer_id) AS buyers,
                CAST(sum(quantity) AS BIGINT) AS units FROM s GROUP BY ALL),
seg_fam AS (SELECT segment, family, sum(quantity) AS u FROM s GROUP BY ALL),
var_all AS (SELECT family, variation, sum(quantity) AS u FROM s GROUP BY ALL),
fam_all AS (SELECT family, sum(quantity) AS u FROM s GROUP BY ALL)
SELECT c.segment, c.family, c.variation, c.buyers, c.units,
       CAST(c.units AS DOUBLE) / sf.u AS share,
       CAST(va.u AS DOUBLE) / fa.u AS overall_share,
       (CAST(c.units AS DOUBLE) / sf.u) / (CAST(va.u AS DOUBLE) / fa.u) AS lift
FROM cell c
JOIN seg_fam sf ON sf.family = c.family AND sf.segment IS NOT DISTINCT FROM c.segment
JOIN var_all va ON va.family = c.family AND va.variation = c.variation
JOIN fam_all fa ON fa.family = c.family
""")

BASKET_SIZE_BY_SEGMENT_SQL = with_sales("""
, b AS (SELECT customer_id, sold_on, any_value(segment) AS segment, count(*) AS lines,
               sum(quantity) AS units, sum(revenue) AS value FROM sales GROUP BY 1, 2)
SELECT segment, count(*) AS baskets, CAST(sum(lines) AS DOUBLE) / count(*) AS mean_lines,
       CAST(sum(units) AS DOUBLE) / count(*) AS mean_units,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM b GROUP BY segment
""")

TOP_VARIATIONS_PER_FAMILY_SQL = with_sales("""
, v AS (SELECT family, variation, CAST(sum(quantity) AS BIGINT) AS units FROM sales
        WHERE family IS NOT NULL AND variation IS NOT NULL GROUP BY 1, 2)
SELECT family, CAST(rank AS INTEGER) AS rank, variation, units FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY units DESC, variation) AS rank FROM v)
WHERE rank <= 3
""")

TIME_TO_FIRST_PURCHASE_SQL = with_sales(f"""
, d AS (SELECT s.family, s.product_id, s.sold_on - {Q.day('p.created_at')} AS days
        FROM sales s JOIN products p ON p.id = s.product_id
        WHERE s.family IS NOT NULL AND {Q.day('p.created_at')} IS NOT NULL),
c AS (SELECT * FROM d WHERE days >= 0),
pp AS (SELECT family, product_id, min(days) AS first_days FROM c GROUP BY 1, 2)
SELECT pp.family, count(*) AS products, avg(first_days) AS mean_days_to_first,
       (SELECT avg(days) FROM c WHERE c.family = pp.family) AS mean_days_to_sale
FROM pp GROUP BY pp.family
""")

CUSTOMER_RFM_SQL = with_sales("""
SELECT customer_id, max(sold_on) AS last_sale_on,
       CAST((SELECT max(sold_on) FROM sales) - max(sold_on) AS INTEGER) AS recency_days,
       count(DISTINCT sold_on) AS frequency, CAST(sum(revenue) AS DECIMAL(38,2)) AS monetary
FROM sales GROUP BY customer_id
""")

CART_ABANDONMENT_BY_PRODUCT_SQL = f"""
WITH {Q.LINES_CTE}
SELECT product_id, count(*) AS lines, count(delete_at) AS removed,
       CAST(count(delete_at) AS DOUBLE) / count(*) AS removal_rate
FROM lines WHERE product_id IN (SELECT id FROM products) GROUP BY product_id
"""

SIGNUP_COHORT_RETENTION_SQL = with_sales(f"""
, cohort AS (SELECT id AS customer_id, CAST(date_trunc('month', {Q.ts('created_at')}) AS DATE) AS cohort_month
             FROM customers WHERE {Q.ts('created_at')} IS NOT NULL),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
act AS (SELECT c.cohort_month,
               CAST((year(s.sold_on) - year(c.cohort_month)) * 12 + month(s.sold_on) - month(c.cohort_month) AS INTEGER)
                 AS months_since, s.customer_id
        FROM sales s JOIN cohort c USING (customer_id))
SELECT a.cohort_month, a.months_since, z.cohort_size, count(DISTINCT a.customer_id) AS active,
       CAST(count(DISTINCT a.customer_id) AS DOUBLE) / z.cohort_size AS retention
FROM act a JOIN size z USING (cohort_month) WHERE a.months_since >= 0
GROUP BY a.cohort_month, a.months_since, z.cohort_size
""")

SALES_CUBE_FAMILY_YEAR_SEGMENT_SQL = with_sales("""
, s AS (SELECT *, CAST(year(sold_on) AS INTEGER) AS year FROM sales WHERE family IS NOT NULL)
SELECT family, year, segment,
       grouping(family) = 1 AS family_all, grouping(year) = 1 AS year_all, grouping(segment) = 1 AS segment_all,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
FROM s GROUP BY CUBE (family, year, segment)
""")

SKU_FAMILY_CATALOGUE_SQL = f"""
WITH p AS (SELECT {Q.family('sku')} AS family, {Q.variation('sku')} AS variation,
                  {Q.price('price')} AS price, {Q.day('created_at')} AS created FROM products)
SELECT family, count(*) AS products, count(DISTINCT variation) AS variations,
       min(CASE WHEN price > 0 THEN price END) AS min_price,
       max(CASE WHEN price > 0 THEN price END) AS max_price, min(created) AS first_created
FROM p WHERE family IS NOT NULL GROUP BY family
"""


def hot_keys(carts: DataFrame, n: int = 10) -> DataFrame:
    """The products and customers holding the largest shares of cart lines.

    Sizes the skew that joins and aggregations by these keys must absorb:
    per key, its lines and their share of all lines (NULL keys included).
    """
    total = carts.select(F.count(F.lit(1))).scalar()
    parts = []
    for kind, col in (("product", "product_id"), ("customer", "customer_id")):
        counts = carts.groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("lines"))
        top = _ranked_top(counts, [F.col("lines").desc(), F.col("key").asc_nulls_first()], n)
        parts.append(top.withColumn("key_type", F.lit(kind)))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "key_type",
        F.col("rank").cast("int"),
        "key",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def daily_buyer_sketches(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of buyers per product and day, for storing."""
    return sales.groupBy("product_id", "sold_on").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch")
    )


def buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct buyers per product over all stored days, by merging daily sketches."""
    return sketches.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch", True)).cast("double").alias("buyers_estimate")
    )

HOT_KEY_REPORT_SQL = """
WITH p AS (SELECT 'product' AS key_type, product_id AS key, count(*) AS lines FROM carts GROUP BY 2),
c AS (SELECT 'customer' AS key_type, customer_id AS key, count(*) AS lines FROM carts GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY key_type ORDER BY lines DESC, key NULLS FIRST) AS rank
      FROM (SELECT * FROM p UNION ALL SELECT * FROM c))
SELECT key_type, CAST(rank AS INTEGER) AS rank, key, lines, CAST(lines AS DOUBLE) / (SELECT count(*) FROM carts) AS share
FROM r WHERE rank <= 10
"""
