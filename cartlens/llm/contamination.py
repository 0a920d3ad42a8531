"""Benchmark decontamination with a stored positional inverted index.

The documents are laid end to end in blocks of bounded size, and the index stores
for every word and block the places where the word stands. A benchmark phrase
starts from its rarest word over all documents and is only looked for in blocks
that hold this word. There the word's list of places, shifted back by its offset
in the phrase, is intersected with the lists of the other words. The same
intersection with some slack in the offsets finds the phrase with small changes
between its words. Frequent words have many short lists in as many blocks, so no
task holds all places of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import map_texts
from cartlens.session import checkpoint_dir, new_run_folder

WINDOW_WORDS = 13
SLACK = 2
BLOCK_CHARS = 16 << 20
# A vocabulary of up to this size is sent to every task; a larger one is joined by a shuffle.
VOCABULARY_BYTES = 32 << 20

# Words are runs of a-z, 0-9 and everything outside ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

# The empty word's row of a block lists its documents instead of places.
DOCUMENTS = b""
_DOCUMENT = pa.struct([("begin", pa.int32()), ("n_words", pa.int32()), ("id", pa.int64())])
INDEX_SCHEMA = (
    "block BIGINT, word BINARY, n BIGINT, places ARRAY<INT>, docs ARRAY<STRUCT<begin: INT, n_words: INT, id: BIGINT>>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOUND_SCHEMA = (
    "id BIGINT, n_words BIGINT, hits ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, items ARRAY<BIGINT>, near_items ARRAY<BIGINT>"
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _cut(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of neighbouring texts that start within the same ``limit`` bytes."""
    part = (np.cumsum(sizes) - sizes) // limit
    edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    yield from (slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if b > a)


def _postings(block: int, ids: list, texts: list[bytes | None], gap: int) -> pa.RecordBatch:
    """The index rows of one block; ``gap`` free places part its documents."""
    number: dict[bytes, int] = {}
    line, lengths = [], []
    for text in texts:
        found = words(text or b"")
        line.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.int32, len(found)))
        lengths.append(len(found))
    size = np.array(lengths, np.int64)
    begins = np.cumsum(size + gap) - size - gap
    terms = np.concatenate(line)
    order = np.argsort(terms, kind="stable")
    places = (order + np.repeat(np.arange(len(size)) * gap, size)[order]).astype(np.int32)
    n = np.bincount(terms, minlength=len(number))
    docs = [{"begin": b, "n_words": w, "id": i} for b, w, i in zip(begins.tolist(), lengths, ids)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(n) + 1, block)),
            pa.array([*number, DOCUMENTS], pa.binary()),
            pa.array(np.r_[n, len(docs)]),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n), len(places)].astype(np.int32)), pa.array(places)),
            pa.array([None] * len(n) + [docs], pa.list_(_DOCUMENT)),
        ],
        ["block", "word", "n", "places", "docs"],
    )


def index_words(docs: DataFrame, id_col: str, text_col: str, gap: int, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``block, word, n, places, docs``: the positional index of all texts.

    One row per word and block, with the ``n`` places of the word in the block, and
    one row per block with the empty word and the block's ``docs``. A block ends
    with the document that passes ``block_chars`` bytes. Block numbers hold only
    for one computation, so store the index before using it twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in _cut(sizes, block_chars):
                rows = batch.slice(part.start, part.stop - part.start)
                yield _postings(block, rows.column(0).to_pylist(), rows.column(1).to_pylist(), gap)
                block += 1

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).mapInArrow(run, INDEX_SCHEMA)


def _phrases(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """``terms, items``: every run of ``size`` words of an item, or a shorter item whole, with its items."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text")).dropna()
    terms = map_texts(items, "item", "text", "terms ARRAY<BINARY>", lambda: lambda text: (words(text),))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - size, F.lit(0)) + 1)
    runs = terms.filter(F.size("terms") > 0).select("id", "terms", F.explode(starts).alias("start"))
    return runs.groupBy(F.slice("terms", F.col("start"), size).alias("terms")).agg(F.collect_set("id").alias("items"))


def _from_rarest(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``within, anchor, terms, items``: each phrase for every block that holds its rarest word, at offset ``anchor``.

    Phrases with a word that no document has are left out.
    """
    counts = index.groupBy("word").agg(F.sum("n").alias("n"))
    rated = (
        phrases.select("*", F.posexplode("terms").alias("at", "word")).join(counts, "word").groupBy("terms")
        .agg(F.any_value("items").alias("items"), F.min(F.struct("n", "at", "word")).alias("rarest"), F.count("*").alias("known"))
        .filter(F.col("known") == F.size("terms"))
    )
    return rated.select("terms", "items", F.col("rarest.at").alias("anchor"), F.col("rarest.word").alias("word")).join(
        index.select("block", "word"), "word"
    ).select(F.col("block").alias("within"), "anchor", "terms", "items")


def _occurrences(lists: list[np.ndarray], anchor: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact and near starts of a phrase, given the places of each of its words.

    A near start has each word within ``slack`` places of where it would stand in
    an exact occurrence that has the word at ``anchor`` in the same place.
    """
    start = lists[anchor] - anchor
    exact = np.ones(len(start), bool)
    for offset in sorted(range(len(lists)), key=lambda i: len(lists[i])):
        places, want = lists[offset], start + offset
        at = np.searchsorted(places, want)
        gap = np.minimum(np.abs(places[np.minimum(at, len(places) - 1)] - want), np.abs(places[np.maximum(at - 1, 0)] - want))
        near = gap <= slack
        start, exact = start[near], (exact & (gap == 0))[near]
        if not len(start):
            break
    return start[exact], start[~exact]


def _search(slack: int):
    """Function over one block's index rows and phrases: the findings of each of its documents."""

    def run(index: pa.Table, wanted: pa.Table) -> pa.Table:
        index, wanted = index.combine_chunks(), wanted.combine_chunks()
        row = {word: i for i, word in enumerate(index["word"].to_pylist())}
        docs = index["docs"][row[DOCUMENTS]].as_py()
        begins = np.array([d["begin"] for d in docs])
        lengths = np.array([d["n_words"] for d in docs])
        steps = np.zeros(begins[-1] + lengths[-1] + 1, np.int32)
        exact: list[set] = [set() for _ in docs]
        near: list[set] = [set() for _ in docs]
        places: dict[bytes, np.ndarray] = {}
        for part in wanted.to_batches(max_chunksize=10_000):
            for anchor, terms, items in zip(*(part[c].to_pylist() for c in ("anchor", "terms", "items"))):
                if not all(t in row for t in terms):
                    continue
                for t in terms:
                    if t not in places:
                        places[t] = index["places"][row[t]].values.to_numpy()
                starts, close = _occurrences([places[t] for t in terms], anchor, slack)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + len(terms), -1)
                for into, where in ((exact, starts), (near, close + anchor)):
                    for doc in np.unique(np.searchsorted(begins, where, side="right") - 1).tolist():
                        into[doc].update(items)
        covered = np.diff(np.r_[0, np.cumsum(steps) > 0, 0].astype(np.int8))
        opens, closes = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
        first, last = np.searchsorted(opens, begins), np.searchsorted(opens, begins + lengths)
        hits = [
            [{"start": int(a - begin), "end": int(b - begin)} for a, b in zip(opens[i:j], closes[i:j])]
            for begin, i, j in zip(begins, first, last)
        ]
        lists = [pa.array([sorted(x) for x in found], pa.list_(pa.int64())) for found in (exact, (n - e for n, e in zip(near, exact)))]
        return pa.Table.from_arrays(
            [pa.array([d["id"] for d in docs], pa.int64()), pa.array(lengths, pa.int64()), pa.array(hits, _SPANS), *lists],
            ["id", "n_words", "hits", "items", "near_items"],
        )

    return run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    slack: int = SLACK,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``id, n_words, hits, items, near_items``: one row per row of ``docs``.

    ``hits`` are the merged word intervals (end exclusive) covered by phrases of
    ``window`` consecutive benchmark words (an item with fewer words is one
    phrase), ``items`` the items they come from and ``near_items`` the items with
    a phrase found only with its words moved by up to ``slack`` places. Null and
    blank texts have no words and no hits; items without an id or words match
    nothing; repeated items count once. The index of the benchmark's words in the
    documents, in blocks of about ``block_chars`` bytes, is stored as a table in
    the shared checkpoint folder.
    """
    spark = docs.sparkSession
    root = new_run_folder(checkpoint_dir(spark), "positions")
    _phrases(benchmark, item_col, item_text_col, window).write.parquet(f"{root}/phrases")
    phrases = spark.read.parquet(f"{root}/phrases")
    phrases.select(F.explode("terms").alias("word")).distinct().write.parquet(f"{root}/words")
    asked = spark.read.parquet(f"{root}/words")
    size = asked.agg(F.sum(F.octet_length("word") + 64)).first()[0] or 0
    asked = asked.unionByName(spark.createDataFrame([(bytearray(DOCUMENTS),)], "word BINARY"))
    postings = index_words(docs, id_col, text_col, window + slack, block_chars)
    postings.join(F.broadcast(asked) if size <= VOCABULARY_BYTES else asked, "word", "left_semi").write.parquet(f"{root}/index")
    index = spark.read.parquet(f"{root}/index")
    wanted = _from_rarest(phrases, index)
    return index.groupBy("block").cogroup(wanted.groupBy("within")).applyInArrow(_search(slack), FOUND_SCHEMA)


def covered_words(hits: Column) -> Column:
    """Number of words in a sorted array of intervals, overlaps counted once."""
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reach"))
    return F.aggregate(
        hits,
        start,
        lambda s, h: F.struct(
            (s.words + F.greatest(F.lit(0).cast("bigint"), h.end - F.greatest(h.start, s.reach))).alias("words"),
            F.greatest(s.reach, h.end).alias("reach"),
        ),
        lambda s: s.words,
    )
