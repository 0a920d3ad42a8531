"""SimHash near-duplicates, joined through a Gray-order hierarchical index.

Texts become 64-bit fingerprints; two texts are near-duplicates if their
fingerprints differ in few bits. Equal fingerprints are folded first, so copies
cost nothing in the join. Fingerprints within ``max_bits`` bits agree on some
choice of whole bit blocks, which deals the join out over many small buckets.
In a bucket the fingerprints are sorted by Gray rank, which brings similar ones
together, and runs of neighbours form the nodes of a tree. A node keeps the bits
that all its members share; two nodes whose shared bits already differ too
often are dropped with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm.texts import map_texts
from cartlens.plans.graph import connected_components

HASH_SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(ones: np.ndarray, bucket: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The tree over sorted fingerprints, leaves first.

    A level holds, for each node, the bits set in all members, the bits set in
    any member, its bucket and the index of its first child. Nodes never span
    buckets, and on the last level each bucket has one node.
    """
    level = (ones, ones, bucket, np.arange(len(ones)))
    levels = [level]
    while len(level[0]) and np.any(level[2][1:] == level[2][:-1]):
        every, some, of = level[:3]
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
        starts = np.flatnonzero(place % FANOUT == 0)
        level = (np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), of[starts], starts)
        levels.append(level)
    return levels


def _hook(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each linked pair; a label is the smallest member's index."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while np.any((up := label[label]) != label):
            label[:] = up


def linked_groups(codes: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of its group's first member, linking pairs within a bucket.

    Rows must be sorted by bucket and then Gray rank. Node pairs are visited from
    the roots down, a bounded number at a time. The differences between the bits
    two nodes share bound the distance of all their members from below (the pair
    is dropped beyond ``max_bits``), and the bits in which any members differ
    bound it from above (within ``max_bits`` all members link at once).
    """
    levels = _levels(codes, bucket)
    label = np.arange(len(codes))
    last = [np.r_[x[3][1:], len(levels[k - 1][0]) if k else len(codes)] for k, x in enumerate(levels)]
    span = [(np.arange(len(codes)), np.arange(1, len(codes) + 1))]
    for k in range(1, len(levels)):
        below = span[-1]
        span.append((below[0][levels[k][3]], below[1][last[k] - 1]))
    roots = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(depth, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        every, some = levels[depth][:2]
        near = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a])) <= max_bits
        a, b = a[near], b[near]
        if depth == 0:
            _hook(label, a, b)
            continue
        whole = np.bitwise_count((some[a] & ~every[b]) | (some[b] & ~every[a])) <= max_bits
        begin, end = span[depth]
        for x, y in ((a, b), (b, a)):
            n = end[y[whole]] - begin[y[whole]]
            hub = np.repeat(begin[x[whole]], n)
            member = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[y[whole]], n)
            _hook(label, hub, member)
        a, b = a[~whole], b[~whole]
        first, end = levels[depth][3], last[depth]
        na, nb = end[a] - first[a], end[b] - first[b]
        n = na * nb
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        ca = np.repeat(first[a], n) + at // np.repeat(nb, n)
        cb = np.repeat(first[b], n) + at % np.repeat(nb, n)
        keep = ca <= cb if depth > 1 else ca < cb
        todo.append((depth - 1, ca[keep], cb[keep]))
    return label


def _bucket_links(max_bits: int):
    """Task function: links of each bucket, one per fingerprint beyond the first of its group."""

    def links(node: np.ndarray, code: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(code), key))
        node, code, key = node[order], code[order], key[order]
        first = linked_groups(code, key, max_bits)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(node[first[moved]]), pa.array(node[moved])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            key = batch.column(2).to_numpy()
            cols = (batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), key)
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1]))
            if held and (cut or held[-1][2][-1] != key[0]):
                parts = [*held, tuple(c[:cut] for c in cols)]
                yield links(*(np.concatenate(c) for c in zip(*parts)))
                held = []
            elif cut:
                yield links(*(c[:cut] for c in cols))
            held.append(tuple(c[cut:] for c in cols))
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held)))

    return run


def near_links(codes: DataFrame, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """``src, dst``: links that connect all of ``codes (node, code)`` within ``max_bits`` bits.

    The 64 bits are cut into ``blocks`` blocks. Codes within ``max_bits`` bits
    agree on at least ``blocks - max_bits`` of them, so each code goes into one
    bucket for every such choice of blocks and meets all its near codes. Groups
    are linked as chains to their first member, never as all pairs.
    """
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(signed))))
    return (
        codes.select("node", "code", F.explode(F.array(*keys)).alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_bucket_links(max_bits), "src BIGINT, dst BIGINT")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id, fingerprint, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have the fingerprint
    0 and link like any other. Repeated rows share a component; a row with a null
    id is never anyone's representative and has its group's component, or null if
    no row of the group has an id. Ids are whole numbers.
    """
    prints = map_texts(
        docs, id_col, text_col, "code BIGINT", lambda: lambda t: (fingerprint(t, shingle_words),)
    ).checkpoint()
    codes = prints.filter("id IS NOT NULL").groupBy("code").agg(F.min("id").alias("node")).checkpoint()
    groups = connected_components(codes.select(F.col("node").alias("v")), near_links(codes, max_bits))
    of_code = codes.join(groups, codes["node"] == groups["v"]).select("code", "component_id")
    return prints.join(of_code, "code", "left").select(
        "id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )
