"""Prepares the documents of a folder for training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes each stage's result as a Parquet table in shared storage and hands
it on to the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import linededup, queries, simhash, toxicity
from cartlens.session import checkpoint_dir, new_run_folder


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_chain(spark, folder), queries.CATEGORIES)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    cleaned = linededup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A row delivered more than once stays once. Different texts under one id go
    only if all of them belong to groups with a smaller id, and rows without an
    id only if they repeat another one in full.
    """
    per_id = simhash.near_duplicates(docs).groupBy(F.col("id").alias("__id")).agg(
        F.bool_and(F.col("id") != F.col("component_id")).alias("__copy"), (F.count("*") > 1).alias("__repeated")
    )
    marked = docs.join(per_id.filter("__copy OR __repeated"), F.col("doc_id") == F.col("__id"), "left")
    kept = marked.filter("__copy IS NULL OR NOT __copy")
    # Few rows can repeat another one; the rest need no comparison.
    single = F.col("doc_id").isNotNull() & ~F.coalesce("__repeated", F.lit(False))
    return kept.filter(single).select(docs.columns).unionByName(kept.filter(~single).select(docs.columns).dropDuplicates())


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in phrases of the folder's benchmark.

    Every row is judged by its own text, also without an id or with one that other texts share.
    """
    row = F.xxhash64("doc_id", "text")
    found = queries.contaminated_documents(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.filter("contaminated").select(F.col("id").alias("__row")), row == F.col("__row"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mixture, with the number of epochs to read each."""
    return queries.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last stage's table."""
    root = new_run_folder(checkpoint_dir(spark), "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
