"""The stages of the corpus pipeline on documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, id INT, component_id STRING, n_lines STRING"
STAGES = dict(corpus_pipeline.STAGES)
rng = random.Random(4)
WORDS = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns named like some that the operators add."""
    full = [(i, t, "en", "web", None if t is None else len(t), 7, "x", "y") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def found(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


ODD = [(900, None), (901, ""), (None, "no id " + prose(40)), (902, prose(60_000))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents in which a made-up insult marks the toxic ones, and one benchmark item."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(30) + (" you zorgling blatherskite " if i % 2 else " ") + prose(30)) for i in range(200)]
    table(spark, rows + ODD).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(200)] + [(None, 1, 0), (900, None, 1), (901, 1, None)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{root}/labels.parquet")
    item = " ".join(WORDS[:30])
    spark.createDataFrame([(1, item), (2, None)], "item_id BIGINT, text STRING").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = table(spark, [(1, prose(50)), (2, prose(20) + " you zorgling blatherskite " + prose(20)), *ODD])
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert found(kept) == [1, 900, 901, 902, None]


def test_shared_lines_stay_in_one_document(spark, folder):
    line = "This made-up notice stands in many documents of the site."
    docs = table(spark, [(i, f"{prose(9)}\n{line}") for i in range(6)] + ODD)
    kept = STAGES["line_dedup"](spark, docs, folder)
    assert kept.columns == docs.columns and found(kept) == found(docs)
    texts = {r.doc_id: r for r in kept.collect()}
    assert [i for i in range(6) if line in texts[i].text] == [5]
    assert texts[0].n_chars == len(texts[0].text) and texts[900].text is None


def test_one_document_of_each_group_stays(spark, folder):
    text, other = prose(400), prose(400)
    rows = [(5, text), (3, text), (8, text + " end"), (4, other), (4, other), (None, other), (None, other), *ODD]
    rows += [(9, text), (9, prose(400))]  # two texts under one id, one of them found nowhere else
    kept = STAGES["simhash_dedup"](spark, table(spark, rows), folder)
    # 900 and 901 have no words and form a group.
    assert found(kept) == [3, 4, 9, 9, 900, 902, None, None]


def test_documents_quoting_the_benchmark_go(spark, folder):
    quoted = prose(50) + " " + " ".join(WORDS[:30]) + " " + prose(50)
    kept = STAGES["decontamination"](spark, table(spark, [(1, prose(50)), (2, quoted), *ODD]), folder)
    assert found(kept) == [1, 900, 901, 902, None]


def test_contamination_is_judged_row_by_row(spark, folder):
    quoted, clean = prose(50) + " " + " ".join(WORDS[:30]), prose(50)
    docs = table(spark, [(None, quoted), (None, clean), (3, quoted), (3, clean), (4, quoted)])
    kept = STAGES["decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, clean), (3, clean)]


def test_whole_run_and_a_run_over_empty_tables(spark, folder, tmp_path):
    kept = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert ids and all(i is None or i >= 900 or i % 2 == 0 for i in ids)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
