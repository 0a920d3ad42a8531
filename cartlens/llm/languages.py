"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its character runs, hashed into a
fixed number of buckets, and a linear softmax over the average gives the
languages' probabilities. Embeddings and softmax are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts. A
part of the sample is held back to calibrate the probabilities and to find the
score below which a prediction is better rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import LETTERS_ONLY, gram_ids, map_texts

BUCKETS = 1 << 14
GRAM_BYTES = (2, 3, 4)
SAMPLE_TEXTS = 4000
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """Share of each bucket among the character runs of a text."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" "
    counts = np.zeros(BUCKETS, np.float32)
    for size in GRAM_BYTES:
        for ids in gram_ids(raw, size, BUCKETS):
            counts += np.bincount(ids, minlength=BUCKETS)
    return counts / max(counts.sum(), 1.0)


class LanguageModel:
    """``labels``, a projection of buckets to logits, a bias, a temperature and the least score to accept."""

    def __init__(self, labels: list[str], width: int, seed: int):
        rng = np.random.default_rng(seed)
        self.labels, self.temperature, self.least = labels, 1.0, 0.0
        self.embeddings = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
        self.softmax = rng.normal(0, 0.1, (width, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def fit(self, texts: list, wanted: np.ndarray, epochs: int, rate: float, batch: int, seed: int) -> None:
        """``texts`` are sparse shares, as pairs of buckets and values."""
        rng = np.random.default_rng(seed)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                x = dense([texts[i] for i in rows])
                hidden = x @ self.embeddings
                error = self.probabilities(hidden @ self.softmax + self.bias)
                error[np.arange(len(rows)), wanted[rows]] -= 1
                error /= len(rows)
                back = error @ self.softmax.T
                self.softmax -= step * hidden.T @ error
                self.bias -= step * error.sum(axis=0)
                self.embeddings -= step * BUCKETS**0.5 * (x.T @ back)

    def calibrate(self, texts: list, wanted: np.ndarray, precision: float) -> None:
        """Temperature of least log loss, then the least score that keeps ``precision`` on the held-back texts."""
        if not texts:
            return
        logits = np.concatenate([dense([t]) @ self.embeddings @ self.softmax + self.bias for t in texts])
        losses = {}
        for self.temperature in np.geomspace(0.05, 5, 41):
            right = self.probabilities(logits)[np.arange(len(wanted)), wanted]
            losses[self.temperature] = -np.log(np.maximum(right, 1e-12)).mean()
        self.temperature = float(min(losses, key=losses.get))
        p = self.probabilities(logits)
        order = np.argsort(-p.max(axis=1))
        right = (p.argmax(axis=1) == wanted)[order]
        good = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
        self.least = float(p.max(axis=1)[order][good[-1]]) if len(good) and good[-1] < len(right) - 1 else 0.0

    def predictor(self) -> Callable[[bytes], tuple[str, float, bool]]:
        """Function from a text to its most likely language, the probability and whether to accept it."""
        logits_of = self.embeddings @ self.softmax

        def predict(raw: bytes) -> tuple[str, float, bool]:
            text = raw.decode("utf-8", "replace")
            if not self.labels or not has_letter(text):
                return UNKNOWN, 0.0, False
            p = self.probabilities(subwords(text) @ logits_of + self.bias)
            best = int(p.argmax())
            return self.labels[best], float(p[best]), bool(p[best] >= self.least)

        return predict


def dense(texts: list) -> np.ndarray:
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (ids, shares) in enumerate(texts):
        x[row, ids] = shares
    return x


def _sparse(raw: bytes) -> tuple[list[int] | None, list[float] | None]:
    text = raw.decode("utf-8", "replace")
    if not has_letter(text):
        return None, None
    shares = subwords(text)
    ids = np.flatnonzero(shares)
    return ids.tolist(), shares[ids].tolist()


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    width: int = 16,
    epochs: int = 12,
    rate: float = 2.0,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train on about ``sample_texts`` labelled texts, as many of each language as there are, up to equal shares.

    Texts are sampled by a hash of their content and turned into sparse bucket
    shares on the executors, from their whole length; only those reach the
    driver. Null texts, null languages and texts without letters are left out.
    Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    model = LanguageModel(sorted(counts), width, seed)
    if not counts:
        return model
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_texts / len(counts) / n)).otherwise(share)
    chosen = rows.filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < share * (1 << 20))
    found = map_texts(chosen, "lang", "text", "ids ARRAY<INT>, shares ARRAY<FLOAT>", lambda: _sparse)
    table = found.filter("ids IS NOT NULL").toArrow()
    texts = [
        (i.values.to_numpy(), s.values.to_numpy()) for i, s in zip(table["ids"], table["shares"])
    ]
    wanted = np.array([model.labels.index(x) for x in table["id"].to_pylist()], np.int64)
    order = np.random.default_rng(seed).permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    if len(used):
        model.fit([texts[i] for i in used], wanted[used], epochs, rate, 64, seed)
        model.calibrate([texts[i] for i in held], wanted[held], precision)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, lang_pred, score, accepted``: one row per row of ``docs``.

    ``score`` is the calibrated probability of ``lang_pred``; ``accepted`` is
    false where it is too low to be trusted. A null text, or one without any
    letter, is ``und`` with score 0. Only the text is used. The model has a fixed
    size and goes to every task.
    """
    predict = model.predictor()
    return map_texts(docs, id_col, text_col, "lang_pred STRING, score DOUBLE, accepted BOOLEAN", lambda: predict)
