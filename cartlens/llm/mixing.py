"""Mixing the sources of a corpus to target weights.

The corpus is a tree of domains, languages and sources. A token budget flows
down the tree by the weights of the nodes. A node can take at most its tokens
times the allowed epochs; what it cannot take goes to its siblings first, and
only when a whole branch is full does the rest move to the branches beside it.
Each leaf then reads its documents in seeded random order, epoch after epoch,
until its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

Weights = dict[str, dict[str, float]]

PREFIX_BITS = 12


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: Weights, total: float | None = None, max_epochs: int = 4
) -> DataFrame:
    """``leaf, tokens, budget`` from ``leaves (leaf, tokens)``, where ``leaf`` is a struct of ``levels``.

    ``weights`` gives weights by level and value; values not listed weigh 1.
    ``total`` is the budget in tokens, all available tokens by default. At every
    node the budget is shared like water filling basins: there is one level, in
    tokens per weight, at which the children without shortage settle, and full
    children hold their capacity. Windows run over the children of a node, which
    are names of domains, languages or sources, never documents.
    """
    capacity = F.sum("tokens") * F.lit(float(max_epochs))
    everything = leaves.agg(F.sum("tokens").cast("double").alias("all"))
    wanted = F.col("all") if total is None else F.lit(float(total))
    above = everything.select(F.lit(0).alias("up"), F.coalesce(wanted, F.lit(0.0)).alias("given"))
    for depth, level in enumerate(levels):
        node = F.struct(*[F.col(f"leaf.{x}").alias(x) for x in levels[: depth + 1]])
        parent = F.struct(*[F.col(f"node.{x}").alias(x) for x in levels[:depth]]) if depth else F.lit(0)
        listed = weights.get(level) or {}
        value = F.col(f"node.{level}").cast("string")
        weight = F.lit(1.0)
        for name, w in listed.items():
            weight = F.when(value == F.lit(name), F.lit(float(w))).otherwise(weight)
        children = (
            leaves.groupBy(node.alias("node"))
            .agg(capacity.alias("most"))
            .select("node", "most", parent.alias("up"), weight.alias("weight"))
            .join(above, "up")
        )
        siblings = Window.partitionBy("up")
        by_fullness = siblings.orderBy(F.col("most") / F.col("weight"), "node")
        before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
        rest = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        water = (F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        above = (
            children.filter("weight > 0")
            .withColumn("water", water)
            .withColumn("water", F.max("water").over(siblings))
            .select(F.col("node").alias("up"), F.least("most", F.col("water") * F.col("weight")).alias("given"))
        )
    return leaves.join(above, leaves["leaf"] == above["up"], "left").select(
        "leaf", "tokens", F.coalesce("given", F.lit(0.0)).alias("budget")
    )


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    weights: Weights,
    total: float | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents of the mixture, each once, with ``epochs``, the number of times it is read.

    ``levels`` names the levels of the tree from the top down and ``tokens``
    counts a document's tokens. A leaf with ``n`` tokens and a budget of ``b``
    reads all its documents ``floor(b / n)`` times and, in one more epoch, those
    that begin within the rest of its budget in that epoch's seeded order. The
    order depends on seed, epoch, id and text alone, so a rerun gives the same
    mixture, and equal rows are read equally often. Null levels are branches of
    their own; documents without tokens are read as often as the leaf's order
    says; a leaf with weight 0 or no budget gives nothing. A column of ``docs``
    named ``epochs`` is replaced.

    The cut in a leaf is found in two steps, first among ranges of the order and
    then within the one range it falls in, so no task orders a whole leaf.
    """
    checkpoint_dir(docs.sparkSession)
    leaf = F.struct(*[c.alias(name) for name, c in levels.items()])
    mark = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    stats = docs.select(
        leaf.alias("leaf"), mark.alias("mark"), F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")
    ).checkpoint()
    leaves = stats.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    budgets = (
        leaf_budgets(leaves, list(levels), weights, total, max_epochs)
        .withColumn("full", F.coalesce(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
        .select("leaf", "full", "rest")
        .checkpoint()
    )
    turn = F.xxhash64("full", "mark")
    span = F.shiftright("turn", 64 - PREFIX_BITS)
    ordered = stats.join(budgets.filter("rest >= 1"), "leaf").select("leaf", "rest", "tokens", turn.alias("turn"))
    ranges = ordered.groupBy("leaf", "rest", span.alias("span")).agg(F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy("leaf").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranges.withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select("leaf", "span", "before")
    )
    in_cut = ordered.withColumn("span", span).join(cut, ["leaf", "span"])
    in_turn = Window.partitionBy("leaf").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        in_cut.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(in_turn), F.lit(0)))
        .filter(F.col("before") < F.col("rest"))
        .groupBy("leaf")
        .agg(F.max("turn").alias("last"))
    )
    plan = budgets.join(last, "leaf", "left").checkpoint()  # so that the join below can split a large leaf
    others = [c for c in docs.columns if c.lower() != "epochs"]
    once_more = F.coalesce(F.xxhash64("full", "mark") <= F.col("last"), F.lit(False)).cast("int")
    return (
        docs.select(F.struct(*others).alias("row"), leaf.alias("leaf"), mark.alias("mark"))
        .join(plan, "leaf")
        .withColumn("epochs", F.col("full") + once_more)
        .filter("epochs > 0")
        .select("row.*", "epochs")
    )
