"""Runnable jobs over the corpus tables: each takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import contamination, languages, licenses, linededup, mixing, secrets, simhash, toxicity, urlrules, vectors
from cartlens.session import checkpoint_dir

# Site rules for crawled pages, by host and beginning of the path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Labelled categories in the order of the toxicity chain.
CATEGORIES = ["low_quality", "toxic"]
# Target weights of the training mixture by level; values not listed weigh 1.
MIXTURE: mixing.Weights = {
    "domain": {"prose": 9.0, "listing": 1.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
MIXTURE_EPOCHS = 2


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{base}/{table}.parquet")


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, as counts per kind and spans."""
    return secrets.scan_secrets(_read(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.train_language_model(docs.filter(~held_out))
    found = languages.identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    rules = [urlrules.site_rule(name, verdict) for name, verdict in SITE_RULES.items()]
    rules += [urlrules.host_word_rule(word) for word in urlrules.BLOCKED_HOST_WORDS]
    return urlrules.filter_urls(_read(spark, base, "pages"), rules).withColumnRenamed("id", "page_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents to read for the target weights, with their epochs; pages of table cells are a domain of their own."""
    levels = {
        "domain": F.when(F.col("text").contains(" | "), "listing").otherwise("prose"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    return mixing.mix_sources(docs, levels, F.regexp_count("text", F.lit(r"\S+")), MIXTURE, max_epochs=MIXTURE_EPOCHS)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The training mixture: which documents to read how often for the target weights."""
    return mixed_documents(_read(spark, base, "documents")).select("doc_id", "lang", "source", "n_chars", "epochs")


def toxicity_chain(spark: SparkSession, base: str) -> list[toxicity.Link]:
    """The classifier chain, trained on the folder's labelled documents."""
    labels = _read(spark, base, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train_chain(_read(spark, base, "documents"), labels, CATEGORIES)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability of each toxicity category for every document."""
    scored = toxicity.score_toxicity(_read(spark, base, "documents"), toxicity_chain(spark, base), CATEGORIES)
    return scored.select(
        F.col("id").alias("doc_id"), *[F.col(c).alias(f"p_{c}") for c in CATEGORIES], (F.col("toxic") >= 0.5).alias("toxic")
    )


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines shared by many documents taken out; what is left of each document as a digest."""
    cleaned = linededup.drop_repeated_lines(_read(spark, base, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vectors.nearest_neighbours(_read(spark, base, "embeddings"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Findings with ``n_hit`` and ``contaminated``: at least a twentieth of the words lie in benchmark phrases."""
    found = contamination.find_contamination(docs, benchmark)
    return found.withColumn("n_hit", contamination.covered_words(F.col("hits"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark phrases in every document."""
    found = contaminated_documents(_read(spark, base, "documents"), _read(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License texts and notices in every document."""
    return licenses.scan_licenses(_read(spark, base, "documents")).withColumnRenamed("id", "doc_id")
