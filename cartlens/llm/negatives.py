"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Anchors are scored against all rows in blocks. A block gives on only what can
still count: its best rows of the anchor's label, and, once the positives are
known, its best rows of other labels under each of them. Every pair that is left
becomes one packed key of anchor, descending score and id. A shuffle sorts these
keys within partitions, so an anchor's pairs pass by in order of score: each
positive opens a window, and each negative goes to the windows it lies in. An
anchor is never gathered.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

ANCHOR_BLOCK, ROW_BLOCK, SLICE = 2048, 8192, 128
_LONG = 1 << 63
_KEY = ">QQBQ"
PAIRS = "anchor BIGINT, score BIGINT, other BIGINT, negative BOOLEAN"


def _products(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; missing components count as 0."""
    width = max(map(len, a + b))
    x, y = (np.array([np.pad(v, (0, width - len(v))) for v in side]).reshape(len(side), width) for side in (a, b))
    # Below this bound doubles hold all sums exactly, and scores leave room for a place in the block.
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * width < 1 << 48:
        return (x @ y.T).astype(np.int64)
    as_int = np.frompyfunc(int, 1, 1)
    return as_int(x) @ as_int(y).T


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest allowed scores of each row; of equal ones, those further left."""
    n = scores.shape[1]
    ranked = scores * n + np.arange(n - 1, -1, -1)
    ranked = np.where(allowed, ranked, ranked.min() - 1)
    k = min(k, n)
    chosen = np.argpartition(ranked, n - k, axis=1)[:, n - k :]
    out = np.zeros(scores.shape, bool)
    np.put_along_axis(out, chosen, True, axis=1)
    return out & allowed


def _scored(pick: Callable[[np.ndarray, pa.Table, pa.Table], np.ndarray], negative: bool):
    """Group function over a block of anchors and one of rows: the pairs that ``pick`` marks."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vectors, ids = [np.array(v) for v in rows["vector"].to_pylist()], rows["id"].to_numpy()
        found = []
        for start in range(0, anchors.num_rows if rows.num_rows else 0, SLICE):
            part = anchors.slice(start, SLICE)
            scores = _products([np.array(v) for v in part["vector"].to_pylist()], vectors)
            a, r = np.nonzero(pick(scores, part, rows))
            kept = np.array([max(-_LONG, min(_LONG - 1, int(s))) for s in scores[a, r]], np.int64)
            found.append((part["id"].to_numpy()[a], kept, ids[r]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([*columns, np.full(len(columns[0]), negative)], names=["anchor", "score", "other", "negative"])

    return run


def _positives(k: int):
    def pick(scores: np.ndarray, anchors: pa.Table, rows: pa.Table) -> np.ndarray:
        same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        return _best(scores, same & (anchors["id"].to_numpy()[:, None] != rows["id"].to_numpy()), k)

    return pick


def _negatives(k: int, least: int, most: int):
    def pick(scores: np.ndarray, anchors: pa.Table, rows: pa.Table) -> np.ndarray:
        other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        positives, out = anchors["positives"].to_pylist(), np.zeros(scores.shape, bool)
        for n in range(max(map(len, positives))):
            # Bounds as whole numbers: 100 * score lies between these shares of the positive's.
            score = [p[n] if n < len(p) else None for p in positives]
            low = np.array([1 if s is None else -(-least * s // 100) for s in score], scores.dtype)[:, None]
            high = np.array([0 if s is None else most * s // 100 for s in score], scores.dtype)[:, None]
            out |= _best(scores, other & (scores >= low) & (scores <= high), k)
        return out

    return pick


def _packed(pair) -> tuple[bytes, None]:
    """A key whose byte order is: anchor, score from the highest down, positives first, id."""
    return struct.pack(_KEY, pair.anchor + _LONG, _LONG - 1 - pair.score, pair.negative, pair.other + _LONG), None


def _mined(keys: Iterator[tuple[bytes, None]], positives: int, negatives: int, least: int, most: int) -> Iterator[tuple]:
    """Rows of the result from sorted keys, holding the open windows of one anchor."""
    anchor, opened, windows = None, 0, []
    for key, _ in keys:
        a, s, negative, other = struct.unpack(_KEY, key)
        score, other = _LONG - 1 - s, other - _LONG
        if a != anchor:
            anchor, opened, windows = a, 0, []
        if not negative:
            opened += 1
            if opened <= positives:
                windows.append([other, score, 0])
            continue
        for window in windows:
            if least * window[1] <= 100 * score <= most * window[1]:
                window[2] += 1
                yield a - _LONG, window[0], window[2], other, window[1], score
        windows = [w for w in windows if w[2] < negatives and least * w[1] <= 100 * score]


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id divides by ``anchor_every``. An anchor's
    positives are the ``positives`` best other rows of its label, and for each of
    them come the ``negatives`` best rows of other labels that score between
    ``least`` and ``most`` percent of it. A score is the inner product of the
    components times ``scale``, rounded down, so it is exact on any machine; equal
    ones rank by id. Scores beyond a long are held at its ends.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Of several rows with one id the one with the least label and
    vector counts. Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    rows = rows.dropna().filter(finite).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.rint(x * scale) - (F.rint(x * scale) > x * scale).cast("double"))
    rows = rows.select("id", "row.label", whole.alias("vector")).checkpoint()
    anchors = rows.filter(F.col("id") % anchor_every == 0)
    row_blocks, anchor_blocks = rows.count() // ROW_BLOCK + 1, anchors.count() // ANCHOR_BLOCK + 1

    def dealt(side: DataFrame, own: str, mine: int, other: str, theirs: int) -> DataFrame:
        # Blocks meet only if both sides number them in the same type, as that decides where a number is dealt.
        block = F.pmod(F.xxhash64("id"), F.lit(mine)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(theirs - 1))).alias(other)
        # toDF gives the columns identities of their own, as both sides come from the same rows.
        return side.toDF(*side.columns).select("*", block, every).groupBy("a", "r")

    points = dealt(rows, "r", row_blocks, "a", anchor_blocks)

    def pairs(asked: DataFrame, pick, negative: bool) -> DataFrame:
        return dealt(asked, "a", anchor_blocks, "r", row_blocks).cogroup(points).applyInArrow(_scored(pick, negative), PAIRS)

    nearest = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    chosen = (
        pairs(anchors, _positives(positives), False)
        .withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= positives).drop("n").checkpoint()
    )
    known = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    keys = chosen.unionByName(pairs(anchors.join(known, "id"), _negatives(negatives, least, most), True)).rdd.map(_packed)
    in_order = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: crc32(key[:8])
    )
    mined = in_order.mapPartitions(lambda part: _mined(part, positives, negatives, least, most))
    return spark.createDataFrame(
        mined,
        "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT",
        verifySchema=False,
    )
