"""Toxicity scores by a classifier chain.

Categories are predicted one after another. Each has a linear model over the
subwords of a text and over the probabilities of the categories before it, so
later models can use how earlier ones judged. While training, those
probabilities come from models that have not seen the text (out-of-fold
predictions); otherwise later models would trust the earlier ones too much.

Texts are judged passage by passage, and the worst passage counts. So one insult
weighs as much in a book as in a comment, and a long text is not taken for a
rude one because it holds many different words. Within a passage a subword is
present or absent. For each category the subwords that depend on it most are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import gram_ids, map_texts

BUCKETS = 1 << 22
GRAM_BYTES = 5
STEP = 4096  # a passage is two steps long and starts one step after the last one
SAMPLE_TEXTS = 9_000
SUBWORDS = 1000
LEAST_CHI = 10.0
FOLDS = 3

# A-Z lower-cased and all white space made spaces.
_PLAIN = bytes(b | 0x20 if 0x41 <= b <= 0x5A else 0x20 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))


def _plain(text: bytes) -> bytes:
    return b" " + text.translate(_PLAIN) + b" "


def _passages(raw: bytes) -> int:
    return max(-(-len(raw) // STEP) - 1, 1)


def taught(text: bytes, clean: bool) -> np.ndarray | None:
    """Buckets of the subwords of the passage that a labelled text teaches with, each once.

    It is any one passage of a clean text. Where in a longer text of some
    category the reason lies is unknown, so such a text teaches nothing.
    """
    raw = _plain(text)
    n = _passages(raw)
    if n > 1 and not clean:
        return None
    start = crc32(text) % n * STEP
    return np.unique(np.concatenate([np.zeros(0, np.uint32), *gram_ids(raw[start : start + 2 * STEP], GRAM_BYTES, BUCKETS)]))


class Link(NamedTuple):
    """One model of the chain: subword buckets in order and their weights, weights of earlier categories, a bias."""

    subwords: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, held: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Of passages, from the summed weights of their subwords and their earlier probabilities."""
        return 1 / (1 + np.exp(-np.clip(held + before @ self.earlier + self.bias, -50, 50)))

    def weigh(self, texts: list[np.ndarray]) -> np.ndarray:
        """Summed weights of texts given by their subwords."""
        weights = np.zeros(BUCKETS)
        weights[self.subwords] = self.weights
        return np.array([weights[ids].sum() for ids in texts])


def _select(texts: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The buckets whose presence depends most on the category, by the chi-square statistic."""
    n, positive = len(texts), float(wanted.sum())
    with_it, seen = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    for ids, y in zip(texts, wanted):
        seen[ids] += 1
        with_it[ids] += y
    often = np.flatnonzero(seen >= 5)
    seen, with_it = seen[often].astype(float), with_it[often]
    expected = seen * positive / n
    chi = (with_it - expected) ** 2 / np.maximum(expected * (1 - positive / n) * (1 - seen / n), 1e-9)
    best = np.argsort(-chi, kind="stable")[:SUBWORDS]
    return np.sort(often[best[chi[best] > LEAST_CHI]])


def _fit(texts: list[np.ndarray], before: np.ndarray, wanted: np.ndarray, steps: int = 150, ridge: float = 1e-5) -> Link:
    """Logistic regression by gradient descent, with steps scaled to each weight's recent slopes (Adam)."""
    rate = float(wanted.mean()) if len(wanted) else 0.0
    if not 0 < rate < 1:
        return Link(np.zeros(0, np.int64), np.zeros(0), np.zeros(before.shape[1]), 50.0 if rate else -50.0)
    chosen = _select(texts, wanted)
    x = np.zeros((len(texts), len(chosen) + before.shape[1] + 1), np.float32)
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    for row, ids in enumerate(texts):
        at = place[ids]
        x[row, at[at >= 0]] = 1
    x[:, len(chosen) : -1], x[:, -1] = before, 1
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(rate / (1 - rate))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - wanted).astype(np.float32) / len(texts) + ridge * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= 0.05 * mean / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    w = w.astype(np.float64)
    return Link(chosen, w[: len(chosen)], w[len(chosen) : -1], float(w[-1]))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> list[Link]:
    """One model per column of ``labels`` (0 or 1), each fed with the earlier columns' out-of-fold probabilities."""
    chain: list[Link] = []
    before = np.zeros((len(texts), 0))
    fold = np.random.default_rng(seed).permutation(len(texts)) % FOLDS
    for k in range(labels.shape[1]):
        wanted = labels[:, k]
        chain.append(_fit(texts, before, wanted))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(texts))
            for f in range(FOLDS):
                rest, mine = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                link = _fit([texts[i] for i in rest], before[rest], wanted[rest])
                unseen[mine] = link.probability(link.weigh([texts[i] for i in mine]), before[mine])
            before = np.column_stack([before, unseen])
    return chain


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_texts: int = SAMPLE_TEXTS,
    seed: int = 0,
) -> list[Link]:
    """Train on at most ``sample_texts`` labelled documents, picked by a hash of their id.

    ``labels`` holds 0 or 1 for each of ``categories``, in the order of the
    chain. Rows with a null label, id or text are left out. Without labelled
    documents every probability is near 0. Texts become subwords on the executors.
    """
    wanted = F.array(*[F.col(c).cast("int") for c in categories])
    sample = (
        labels.dropna(subset=[id_col, *categories]).select(F.col(id_col).alias("id"), wanted.alias("wanted"))
        .dropDuplicates(["id"]).orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(sample_texts)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(sample, "id")
    clean = ~F.exists("wanted", lambda x: x > 0)
    marked = texts.select("wanted", F.concat(F.when(clean, b"1").otherwise(b"0"), F.col("text").cast("binary")).alias("text"))

    def subwords(text: bytes) -> tuple[list[int] | None]:
        ids = taught(text[1:], text[:1] == b"1")
        return (None if ids is None else ids.tolist(),)

    table = map_texts(marked, "wanted", "text", "ids ARRAY<INT>", lambda: subwords).filter("ids IS NOT NULL").toArrow()
    marks = np.array(table["id"].to_pylist(), np.int64).reshape(-1, len(categories))
    return fit_chain([x.values.to_numpy() for x in table["ids"]], (marks > 0).astype(np.int64), seed)


def _scorer(chain: list[Link]) -> Callable[[bytes], tuple[list[float]]]:
    """Function from a text to the highest probability of each category over its passages."""
    known = np.unique(np.concatenate([link.subwords for link in chain]))
    weights = np.zeros((len(chain), len(known)))
    for k, link in enumerate(chain):
        weights[k, np.searchsorted(known, link.subwords)] = link.weights
    place = np.full(BUCKETS, -1, np.int16)
    place[known] = np.arange(len(known))

    def score(text: bytes) -> tuple[list[float]]:
        raw, found, start = _plain(text), [], 0
        n = _passages(raw)
        for ids in gram_ids(raw, GRAM_BYTES, BUCKETS):
            which = place[ids]
            at = np.flatnonzero(which >= 0)
            step = (at + start) // STEP
            # Every step but the first and the last belongs to two passages.
            found += [(p * len(known) + which[at])[(p >= 0) & (p < n)] for p in (step, step - 1)]
            start += len(ids)
        passage, subword = np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64), max(len(known), 1))
        out = np.zeros((n, 0))
        for link, own in zip(chain, weights):
            out = np.column_stack([out, link.probability(np.bincount(passage, own[subword], minlength=n), out)])
        return (out.max(axis=0).tolist(),)

    return score


def score_toxicity(
    docs: DataFrame, chain: list[Link], categories: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and a probability named after each category: one row per row of ``docs``.

    Null and empty texts are scored as texts without subwords. The chain has a
    fixed size per category and goes to every task.
    """
    scored = map_texts(docs, id_col, text_col, "p ARRAY<DOUBLE>", lambda: _scorer(chain))
    return scored.select("id", *[F.get("p", F.lit(k)).alias(c) for k, c in enumerate(categories)])


def drop_toxic(
    docs: DataFrame,
    chain: list[Link],
    categories: list[str],
    rejected: str = "toxic",
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose probability of ``rejected`` is under ``threshold``, with all their columns."""
    from pyspark.sql.functions import pandas_udf

    place = categories.index(rejected)

    @pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = _scorer(chain)
        for texts in batches:
            yield texts.map(lambda t: score(t or b"")[0][place])

    return docs.filter(probability(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))) < threshold)
