"""Approximate nearest neighbours by inner product, with random-projection trees.

Every tree halves the vectors again and again by hyperplanes between random
points. A query walks all trees through one shared priority queue, always on to
the branch closest to it in any tree, until it has visited enough leaves and
these hold a full answer; the vectors in those leaves are then ranked by their
exact inner product. Trees are fitted on a bounded sample, but every vector is
filed in every tree. Few vectors are not split at all but searched whole.

Equal vectors are folded into one entry first. An entry keeps as many of its
smallest ids as an answer can hold, which loses no answer, so a vector repeated
any number of times neither fills a leaf nor a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

SAMPLE_VECTORS = 20_000
BLOCK = 4096
LEAF_ANSWERS = 4  # a leaf holds at least so many answers' worth of the sample


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(np.float64)


class Forest:
    """Projection trees of equal depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    Vectors get one more component that makes their lengths equal to the longest
    one's. The largest inner product is then the smallest angle, which is what
    hyperplanes through the data separate.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int):
        self.longest, self.depth = longest, depth
        rng = np.random.default_rng(seed)
        points = self._lifted(sample)
        self.trees = [self._grow(points, rng) for _ in range(trees)]
        self.held = np.bincount(self.leaves(sample).ravel(), minlength=trees * 2**depth)

    def _lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0.0))
        return np.column_stack([x, rest]) / self.longest

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        inner = 2**self.depth - 1
        normals, cuts = np.zeros((inner, points.shape[1])), np.zeros(inner)
        node = np.zeros(len(points), np.int64)
        for i in range(inner):
            mine = np.flatnonzero(node == i)
            some = points[mine]
            if len(some) > 1:
                a, b = some[rng.choice(len(some), 2, replace=False)]
                for _ in range(5):  # move the two points towards the middles of their sides
                    side = some @ (a - b) > (a @ a - b @ b) / 2
                    if side.all() or not side.any():
                        break
                    a, b = some[side].mean(axis=0), some[~side].mean(axis=0)
                normals[i] = (a - b) / (np.linalg.norm(a - b) or 1.0)
            reach = some @ normals[i]
            cuts[i] = np.median(reach) if len(some) else 0.0
            node[mine] = 2 * i + 1 + (reach > cuts[i])
        return normals, cuts

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered across trees."""
        x, inner, found = self._lifted(x), 2**self.depth - 1, []
        for t, (normals, cuts) in enumerate(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", x, normals[node]) > cuts[node])
            found.append(node - inner + t * (inner + 1))
        return np.stack(found, axis=1)

    def search(self, x: np.ndarray, visits: int, least: int) -> list[list[int]]:
        """The leaves each query visits, nearest first over all trees.

        It visits ``visits`` leaves, and more until those of one tree hold ``least`` vectors of the sample.
        """
        x = np.column_stack([x, np.zeros(len(x))]) / np.linalg.norm(x, axis=1, keepdims=True)
        margins = [x @ normals.T - cuts for normals, cuts in self.trees]
        inner, out = 2**self.depth - 1, []
        for q in range(len(x)):
            queue = [(0.0, t, 0) for t in range(len(self.trees))]
            seen, held = [], [0] * len(self.trees)
            while queue and (len(seen) < visits or max(held) < least):
                far, t, i = heapq.heappop(queue)
                if i >= inner:
                    seen.append(i - inner + t * (inner + 1))
                    held[t] += int(self.held[seen[-1]])
                    continue
                m = margins[t][q, i]
                heapq.heappush(queue, (max(far, m), t, 2 * i + 1))
                heapq.heappush(queue, (max(far, -m), t, 2 * i + 2))
            out.append(seen)
        return out


def _filed(forest: Forest, visits: int = 0, least: int = 0):
    """Task function: (entry, vector) to one row per leaf that holds the vector or that the query visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                x = _matrix(part.column(1))
                leaves = forest.search(x, visits, least) if visits else forest.leaves(x)
                rows = pa.array(np.repeat(np.arange(len(x)), [len(own) for own in leaves]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(np.concatenate(leaves))],
                    ["entry", "vector", "leaf"],
                )

    return run


def _ranked(k: int):
    """Group function: the ``k`` best points of a leaf block for each query that visits it."""

    def best(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(points):
            points = points.sort_values("entry")
            p, ids = np.stack(points["vector"].to_numpy()), points["entry"].to_numpy()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                q = np.stack(part["vector"].to_numpy())
                order = np.argsort(-np.round(q @ p.T, 12), axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(q)), order.shape[1])
                score = np.einsum("ij,ij->i", q[rows], p[order.ravel()])
                out.append(pd.DataFrame({"query": part["entry"].to_numpy()[rows], "entry": ids[order.ravel()], "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "entry": [], "score": []})

    return best


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    rows = rows.withColumn("vector", F.transform(v, lambda x: x + F.lit(0.0)))
    return rows.withColumn("same", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))


def nearest_neighbours(
    vectors: DataFrame,
    query_every: int = 20,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 4,
    depth: int = 7,
    visited_share: float = 0.28,
    sample_vectors: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of every row whose id divides by ``query_every``.

    Nearness is the largest inner product in double precision; ties go to the
    smaller id, and a query is never its own answer. Queries visit
    ``visited_share`` of all leaves, and more where those hold fewer than ``k``
    others. Rows with a null id, or whose vector is null,
    empty, zero, has null or non-finite components or another length than most,
    take no part. Repeated vectors under other ids are ordinary answers; with
    fewer than ``k`` other rows all of them are returned.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (sizes.n if sizes else 0))
    entries = rows.groupBy("same").agg(F.min("id").alias("entry"), F.first("vector").alias("vector")).checkpoint()
    by_id = Window.partitionBy("same").orderBy("id")
    members = (
        rows.select("same", "id").withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
        .join(entries.select("same", "entry"), "same").select("entry", "id")
    )
    asked = (
        rows.filter(F.col("id") % query_every == 0).select("same", F.col("id").alias("query_id"))
        .join(entries.select("same", "entry"), "same").select(F.col("entry").alias("query"), "query_id").checkpoint()
    )
    about = entries.agg(
        F.count("entry").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    ).first()
    sample = entries.orderBy(F.xxhash64("entry")).limit(sample_vectors).select("vector").toArrow()["vector"]
    depth = max(0, min(depth, (min(about.n, sample_vectors) // (LEAF_ANSWERS * (k + 1))).bit_length() - 1))
    forest = Forest(_matrix(sample) if about.n else np.zeros((0, 1)), (about.square or 1.0) ** 0.5, trees, depth, seed)
    visits = max(trees, round(visited_share * trees * 2**depth))

    shape = "entry BIGINT, vector ARRAY<DOUBLE>, leaf BIGINT"
    points = entries.select("entry", "vector").mapInArrow(_filed(forest), shape)
    queries = (
        entries.join(asked.select(F.col("query").alias("entry")).distinct(), "entry").select("entry", "vector")
        .mapInArrow(_filed(forest, visits, k + 1), shape)
    )
    # A leaf is cut into blocks of bounded size on both sides, and every pair of blocks is one group.
    leaf_sizes = points.groupBy("leaf").agg(F.ceil(F.count("entry") / BLOCK).alias("point_blocks"))
    asked_sizes = queries.groupBy("leaf").agg(F.ceil(F.count("entry") / BLOCK).alias("query_blocks"))
    blocks = leaf_sizes.join(asked_sizes, "leaf").checkpoint()

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("entry"), F.col(own)).alias(own)
        each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
        return side.join(blocks, "leaf").select("leaf", "entry", "vector", mine, each).groupBy("leaf", "point_blocks", "query_blocks")

    found = (
        dealt(queries, "query_blocks", "point_blocks")
        .cogroup(dealt(points, "point_blocks", "query_blocks"))
        .applyInPandas(_ranked(k + 1), "query BIGINT, entry BIGINT, score DOUBLE")
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    kept = found.withColumn("n", F.dense_rank().over(nearest)).filter(F.col("n") <= k + 1).drop("n").distinct()
    by_row = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = kept.join(members, "entry").withColumn("n", F.row_number().over(by_row)).filter(F.col("n") <= k + 1)
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        answers.join(asked, "query").filter(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    )
