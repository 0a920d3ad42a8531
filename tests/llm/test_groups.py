"""Operators that compare rows with each other, against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from frames import assert_same, data_dir, duck
from pyspark.sql import functions as F

from cartlens.llm import linededup, mixing, simhash, vectors


def plain_lines(docs):
    keys, out = {}, {}

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    for i, t in docs:
        for line in (t or "").split("\n"):
            keys.setdefault(key(line), set()).add(i)
    for i, t in docs:
        lines = (t or "").split("\n")
        gone = [len(key(x)) >= 40 and len(keys[key(x)]) >= 5 and i != max(keys[key(x)]) for x in lines]
        out[i] = (len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g))
    return out


def test_line_dedup_matches_the_plain_version(spark):
    shared = "Alle Rechte vorbehalten, ÄÖÜ ist nicht äöü, Seite"
    short = "s" * 39
    rng = random.Random(2)
    docs = []
    for i in range(40):
        lines = [f"own line {i}", "", shared if i % 3 else f" \t{shared.replace('A', 'a')}\r", short, "x" * 40 if i < 4 else "y" * 40]
        lines += [" " + "z" * 40, shared.replace("ÄÖÜ", "äöü") if i < 3 else "end"]
        rng.shuffle(lines)
        docs.append((i, "\n".join(lines + lines[:2])))
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(["y" * 40] * 5000)), (104, shared)]
    df = spark.createDataFrame([(i, t, "x", 7, 1) for i, t in docs], "doc_id BIGINT, text STRING, lines STRING, n_lines INT, pos INT")
    cleaned = linededup.drop_repeated_lines(df)
    assert cleaned.columns == ["doc_id", "text", "lines", "pos", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in cleaned.collect()}
    want = plain_lines(docs)
    assert got.pop(100) == (1, 0, None) and want.pop(100) == (1, 0, "")
    assert got == want
    again = linededup.drop_repeated_lines(df.unionByName(df)).collect()
    assert sorted((r.doc_id, r.text or "") for r in again) == sorted([(i, x[2]) for i, x in want.items()] * 2 + [(100, "")] * 2)
    assert linededup.drop_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_line_dedup_matches_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT DISTINCT * FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')")
    cleaned = linededup.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").distinct())
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    assert_same(cleaned.select("doc_id", "n_lines", "n_dropped", digest), con, linededup.REPEATED_LINES_SQL)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, codes, bits):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, x in zip(ids, codes):
        for b, y in zip(ids, codes):
            if a < b and (x ^ y).bit_count() <= bits:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in ids}


def test_near_duplicates_match_the_plain_version(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "ÉTÉ", "été", "gamma", "delta x", "tau"]
    long = [rng.choice(words) + str(rng.randint(0, 99)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "One  two\nthree"]
    for _ in range(60):
        copy = list(long)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=30)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, 0, "k") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, id INT, code STRING")
    rows = {r.id: r for r in simhash.near_duplicates(df).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert {i: r.component_id for i, r in rows.items()} == plain_components(range(len(texts)), codes, 3)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_the_gray_tree_finds_every_link():
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    codes = np.concatenate([c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (60, 3), dtype=np.uint64), axis=1) for c in centres])
    codes = np.unique(np.concatenate([codes, rng.integers(0, 2**63, 500, dtype=np.uint64)]))
    bucket = (codes % np.uint64(3)).astype(np.int64)
    order = np.lexsort((simhash.gray_rank(codes), bucket))
    codes, bucket = codes[order], bucket[order]
    got = simhash.linked_groups(codes, bucket, 3)
    for b in range(3):
        mine = np.flatnonzero(bucket == b)
        want = plain_components(mine.tolist(), [int(c) for c in codes[mine]], 3)
        assert {i: int(got[i]) for i in mine.tolist()} == want


def test_nearest_neighbours_reach_the_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    x[500:900] = x[500]  # one vector under many ids
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(4000, None, 1), (4020, [0.0] * 24, 1), (4040, [float("nan")] * 24, 1), (4060, [1.0], 1), (4080, [None] * 24, 1), (4100, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>, entry INT")
    got = {}
    for r in vectors.nearest_neighbours(df).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 20))
    found = 0
    for q, answer in got.items():
        assert sorted(answer) == list(range(1, 21)) and q not in {i for i, _ in answer.values()}
        score = np.einsum("ij,j->i", x, x[q])
        assert all(abs(score[i] - s) < 1e-9 for i, s in answer.values())
        assert [s for _, s in sorted(answer.items())] == sorted(answer.values(), key=lambda a: (-a[1], a[0]))
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:20]
        found += len(set(best) & {i for i, _ in answer.values()})
    assert found / (20 * len(got)) >= 0.9
    few = vectors.nearest_neighbours(df.filter("vec_id < 3 or vec_id >= 4000")).collect()
    assert [(r.query_id, r["rank"]) for r in few] == [(0, 1), (0, 2)]
    assert vectors.nearest_neighbours(df.limit(0)).count() == 0


@pytest.mark.parametrize("distinct", [16, 20, 40, 100])
def test_few_distinct_vectors_are_searched_whole(spark, distinct):
    x = np.random.default_rng(distinct).normal(size=(distinct, 8))[np.arange(200) % distinct]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    for rows in (distinct, 200):  # each vector once, and under several ids
        got = {}
        for r in vectors.nearest_neighbours(df.filter(F.col("vec_id") < rows)).collect():
            got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        assert set(got) == set(range(0, rows, 20))
        for q, answer in got.items():
            score = np.round(np.einsum("ij,j->i", x[:rows], x[q]), 9)
            best = [i for i in np.lexsort((np.arange(rows), -score)).tolist() if i != q][:20]
            assert [answer[n] for n in sorted(answer)] == best


def test_queries_visit_leaves_until_they_hold_an_answer():
    # One vector lies apart, so that some leaves hold little more than it.
    x = np.r_[np.ones((300, 4)), [[-9.0, 1.0, 0.0, 0.0]]] * np.r_[np.linspace(1, 2, 300), 1][:, None]
    forest = vectors.Forest(x, float(np.linalg.norm(x, axis=1).max()), trees=4, depth=5, seed=0)
    filed = forest.leaves(x)
    for seen in forest.search(x, visits=4, least=21):
        assert len(seen) == len(set(seen)) and np.isin(filed, seen).any(axis=1).sum() >= 21


def test_budgets_fill_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 100), ("web", "de", 1000), ("books", "en", 1000), ("books", None, 1000)], "domain STRING, lang STRING, tokens BIGINT"
    ).select(F.struct("domain", "lang").alias("leaf"), "tokens")

    def budgets(total, epochs=1):
        rows = mixing.leaf_budgets(leaves, ["domain", "lang"], {"domain": {"web": 3.0}}, total, epochs).collect()
        return {tuple(r.leaf): round(r.budget, 6) for r in rows}

    # The English web pages are short of their 300 tokens; the German ones make up for it.
    assert budgets(800) == {("web", "en"): 100, ("web", "de"): 500, ("books", "en"): 100, ("books", None): 100}
    # The whole web is short; only then do the books get more than their weight.
    assert budgets(2000) == {("web", "en"): 100, ("web", "de"): 1000, ("books", "en"): 450, ("books", None): 450}
    assert sum(budgets(99999).values()) == 3100
    assert budgets(800, 3) == {("web", "en"): 300, ("web", "de"): 300, ("books", "en"): 100, ("books", None): 100}


def test_a_mixture_takes_a_prefix_of_seeded_epochs(spark):
    rng = random.Random(9)
    rows = [(i, f"t{i}", rng.choice(["a", "b", None]), rng.randint(0, 30), 5) for i in range(2000)]
    rows += [(5000, None, None, None, 1), (5001, "big", "a", 400, 1)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, n INT, epochs INT")
    weights = {"source": {"a": 5.0}}

    def mixed(seed):
        return mixing.mix_sources(df, {"source": F.col("source")}, F.col("n"), weights, seed=seed)

    tokens = {s: sum(r[3] or 0 for r in rows if r[2] == s) for s in ("a", "b", None)}
    total = sum(tokens.values())
    want = {"a": total * 5 / 7, "b": total / 7, None: total / 7}
    got = {}
    for r in mixed(1).collect():
        got[r.source] = got.get(r.source, 0) + r.epochs * (r.n or 0)
    assert all(0 <= got[s] - want[s] <= 400 for s in want)
    epochs = {r.epochs for r in mixed(1).filter("source = 'a'").collect()}
    assert epochs == {int(want["a"] // tokens["a"]), int(want["a"] // tokens["a"]) + 1}
    assert sorted(mixed(1).collect(), key=str) == sorted(mixed(1).collect(), key=str)
    assert sorted(mixed(1).collect(), key=str) != sorted(mixed(2).collect(), key=str)
    assert mixing.mix_sources(df.limit(0), {"source": F.col("source")}, F.col("n"), weights).count() == 0
