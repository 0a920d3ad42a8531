"""Co-purchase graph: product pairs, connected components and PageRank.

Vertices are products with at least one sale; an undirected edge joins two
products that share a basket (one customer's sales on one day).

* Pairs come from a self-join of basket contents on the basket key. Basket
  contents are first reduced to distinct (basket, product) rows and pair counts
  are combined map-side before the shuffle. A basket with k products yields
  k(k-1)/2 pairs, which is the size of the answer itself; a large basket is
  dealt to blocks, so that its pairs are made by several tasks. Where only pairs
  of several baskets are wanted, a large basket is first freed of products that
  no other large one holds.
* Components use the alternating large-star / small-star rounds of Kiveris et
  al. (2014), which converge in O(log^2 n) rounds on any graph, instead of
  label propagation, whose round count grows with the graph's diameter. They
  start from one star per basket rather than all of its pairs.
* PageRank is the power iteration on DataFrames, sped up by Chebyshev weights.
  Vertices without edges all hold the same rank, so their total mass has a closed
  form and only vertices with edges take part in the iteration. A large basket
  takes part as a hub that sums up its products' ranks instead of by its pairs.

Each round of an iterative plan is cut from its lineage with a reliable
checkpoint, so plans stay small and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.plans.sales import with_sales
from cartlens.session import checkpoint_dir, stored

BASKET = ["customer_id", "sold_on"]
# Products of one basket that meet the whole basket in one task.
BLOCK_SIZE = 1000
# Baskets with more products than this are large.
LARGE_BASKET = 50


def basket_products(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, sold_on, product_id): the products of each basket."""
    return sales.select("customer_id", "sold_on", "product_id").distinct()


def basket_pairs(basket_items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every pair ``src < dst`` of products in each basket, from :func:`basket_products`.

    A basket of k products has ceil(k / ``block_size``) blocks: its products are
    dealt to them by hash on one side of the join and repeated in each on the
    other side. Every pair thus appears once, and no task has more than about
    ``block_size`` * k pairs of one basket to make.
    """
    large = (
        basket_items.groupBy(*BASKET).agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks")).filter("blocks > 1")
    )
    sized = basket_items.join(large, BASKET, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = F.pmod(F.xxhash64("product_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    a = sized.select(*BASKET, dealt.alias("block"), F.col("product_id").alias("src"))
    b = sized.select(*BASKET, every.alias("block"), F.col("product_id").alias("dst"))
    return a.join(b, [*BASKET, "block"]).filter(F.col("src") < F.col("dst")).select(*BASKET, "src", "dst")


def large_baskets(basket_items: DataFrame, large: int = LARGE_BASKET) -> DataFrame:
    """The items of all baskets with more than ``large`` products."""
    sizes = basket_items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("n"))
    return basket_items.join(sizes.filter(F.col("n") > large), BASKET, "left_semi")


def repeated_pairs(basket_items: DataFrame, large_items: DataFrame) -> DataFrame:
    """``src, dst, baskets, large``: pairs in a small basket or in several large ones, with the number of all and of large baskets.

    A pair that only one large basket holds is left out, and never made if one
    of its products is in no other large basket.
    """
    small = basket_pairs(basket_items.join(large_items.select(*BASKET).distinct(), BASKET, "left_anti"))
    small = small.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("small")).checkpoint()
    again = large_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    both = basket_pairs(large_items.join(again, "product_id", "left_semi"))
    both = both.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("large")).filter("large > 1")
    # Small baskets' pairs look up the large baskets that hold both products.
    holding = small.join(large_items.withColumnRenamed("product_id", "src"), "src").join(
        large_items.withColumnRenamed("product_id", "dst"), [*BASKET, "dst"]
    ).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("large"))
    found = small.join(holding, ["src", "dst"], "left").select("src", "dst", "small", F.coalesce("large", F.lit(0)).alias("large"))
    rest = both.join(small, ["src", "dst"], "left_anti").select("src", "dst", F.lit(0).alias("small"), "large")
    return found.unionByName(rest).select("src", "dst", (F.col("small") + F.col("large")).alias("baskets"), "large")


def product_pairs(basket_items: DataFrame, min_baskets: int = 1, large: int = LARGE_BASKET) -> DataFrame:
    """Pairs ``product_a < product_b`` with the number of baskets holding both."""
    if min_baskets > 1:
        checkpoint_dir(basket_items.sparkSession)
        counted = repeated_pairs(basket_items, large_baskets(basket_items, large).checkpoint())
    else:
        counted = basket_pairs(basket_items).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.filter(F.col("baskets") >= min_baskets).select(F.col("src").alias("product_a"), F.col("dst").alias("product_b"), "baskets")


def vertices(basket_items: DataFrame) -> DataFrame:
    """Products with at least one sale, from :func:`basket_products`."""
    return basket_items.select(F.col("product_id").alias("v")).distinct()


def star_edges(basket_items: DataFrame) -> DataFrame:
    """Edges joining each basket's products to the basket's smallest product.

    A basket connects all its products, and a star connects them just as well
    as every pair does, with one edge per product instead of k(k-1)/2. This
    keeps the component search linear in the basket contents, even for a
    basket holding a large share of all lines.
    """
    hub = basket_items.groupBy("customer_id", "sold_on").agg(F.min("product_id").alias("dst"))
    return (
        basket_items.join(hub, ["customer_id", "sold_on"])
        .filter(F.col("product_id") != F.col("dst"))
        .select(F.col("dst").alias("src"), F.col("product_id").alias("dst"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = both.join(m, "src").filter(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).filter(
        F.col("src") != F.col("dst")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    m = down.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    linked = down.join(m, "src")
    to_min = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_to_min).filter(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices_df: DataFrame, edges_df: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(v, component_id)``: the smallest vertex id reachable from each vertex."""
    spark = edges_df.sparkSession
    checkpoint_dir(spark)
    e = edges_df.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = e.groupBy("src").agg(F.min("dst").alias("root"))
    return vertices_df.join(parent, vertices_df["v"] == parent["src"], "left").select(
        F.col("v"), F.coalesce("root", "v").alias("component_id")
    )


def basket_rank(basket_items: DataFrame, large: int = LARGE_BASKET) -> DataFrame:
    """``(v, rank)``: :func:`pagerank` of the products, with an edge between any two that share a basket."""
    checkpoint_dir(basket_items.sparkSession)
    large_items = large_baskets(basket_items, large).checkpoint()
    # A hub links a pair once for each large basket that holds it; the weight makes that one edge.
    corrected = repeated_pairs(basket_items, large_items).select("src", "dst", (1 - F.col("large")).alias("w")).filter("w != 0")
    hubs = large_items.select(F.struct(*BASKET).alias("hub"), F.col("product_id").alias("v"))
    return pagerank(vertices(basket_items), corrected, hubs)


def pagerank(
    vertices_df: DataFrame,
    edges_df: DataFrame,
    hubs: DataFrame | None = None,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    max_iter: int = 1000,
) -> DataFrame:
    """``(v, rank)``: PageRank of an undirected graph.

    rank(v) = (1 - d)/N + d * (sum over neighbours u of rank(u)/deg(u)
    + mass of vertices without edges / N). Ranks sum to 1. ``edges_df`` holds each
    edge once or in both directions; with a column ``w``, it holds each once with
    its weight. ``hubs`` (hub, v) adds 1 to the weight between any two vertices of a hub.

    The links of a graph without directions have real eigenvalues of at most d,
    so Chebyshev weights on the last two steps reach the solution in about a third of
    the steps. Each step is checkpointed; the loop stops when one moves no rank by
    more than ``rel_tol`` of itself. The error left is then a small multiple of ``rel_tol``.
    """
    spark = vertices_df.sparkSession
    checkpoint_dir(spark)
    d = damping
    n = vertices_df.count()
    if n == 0:
        return vertices_df.select("v", F.lit(None).cast("double").alias("rank"))
    if "w" not in edges_df.columns:
        edges_df = edges_df.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().withColumn("w", F.lit(1))
    edges_df = edges_df.select("src", "dst", F.col("w").cast("double").alias("w"))
    both = edges_df.unionByName(edges_df.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    degrees = both.select(F.col("src").alias("v"), "w", F.lit(0).alias("hubs"))
    if hubs is not None:
        sizes = hubs.groupBy("hub").agg((F.count(F.lit(1)) - 1).cast("double").alias("w"))
        degrees = degrees.unionByName(hubs.join(sizes, "hub").select("v", "w", F.lit(1).alias("hubs")))
    deg = degrees.groupBy("v").agg(F.sum("w").alias("deg"), F.sum("hubs").alias("hubs")).filter("deg > 0").checkpoint()
    linked = deg.count()
    isolated = n - linked
    # Every vertex without edges has rank (1-d)/N + d*D/N, and D is their total.
    dangling_total = isolated * (1 - d) / n / (1 - d * isolated / n)
    base = (1 - d) / n + d * dangling_total / n
    if linked == 0:
        return vertices_df.select("v", F.lit(base).alias("rank"))
    both = both.repartition("src").checkpoint()
    # Start near the answer: on an undirected graph PageRank mixes the uniform
    # vector with one proportional to degree.
    total_deg = deg.agg(F.sum("deg")).first()[0]
    start = F.lit(1.0 - dangling_total) * (
        F.lit((1 - d) / linked) + F.lit(d) * F.col("deg") / F.lit(float(total_deg))
    )
    ranks = deg.select("v", "deg", "hubs", start.alias("rank"), start.alias("before")).checkpoint()
    weight = 1.0
    for step in range(max_iter):
        share = ranks.select("v", (F.col("rank") / F.col("deg")).alias("x"))
        come = both.join(share.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v"), (F.col("x") * F.col("w")).alias("x"))
        if hubs is not None:
            summed = hubs.join(share, "v").groupBy("hub").agg(F.sum("x").alias("x"))
            come = come.unionByName(hubs.join(summed, "hub").select("v", "x"))
        # A vertex gets its own share back from each of its hubs.
        others = F.coalesce("x", F.lit(0.0)) - F.col("hubs") * F.col("rank") / F.col("deg")
        following = F.lit(weight) * (F.lit(base) + F.lit(d) * others - F.col("before")) + F.col("before")
        ranks = ranks.join(come.groupBy("v").agg(F.sum("x").alias("x")), "v", "left").select("v", "deg", "hubs", following.alias("rank"), F.col("rank").alias("before")).checkpoint()
        weight = 1 / (1 - d * d * weight / (4 if step else 2))
        if ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] < rel_tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iter} steps")
    return vertices_df.join(ranks, "v", "left").select(
        "v", F.coalesce("rank", F.lit(base)).alias("rank")
    )


def family_itemsets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Sets of families sharing baskets at least ``min_support`` of the time (FP-growth).

    Every subset of a frequent set is frequent too, and FP-growth returns them all.
    """
    from pyspark.ml.fpm import FPGrowth

    # Counted, then read several times while the sets grow.
    baskets = stored(
        sales.filter(F.col("family").isNotNull())
        .groupBy("customer_id", "sold_on")
        .agg(F.collect_set("family").alias("items"))
        .select("items"),
        "baskets",
    )
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items ARRAY<STRING>, baskets BIGINT, support DOUBLE")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(total)).cast("double").alias("support"),
    )


# Equivalent statement in DuckDB SQL over the tables, for the pair counts above.

CO_PURCHASED_PRODUCT_PAIRS_SQL = with_sales("""
, bp AS (SELECT DISTINCT customer_id, sold_on, product_id FROM sales)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM bp a JOIN bp b ON a.customer_id = b.customer_id AND a.sold_on = b.sold_on AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
""")

