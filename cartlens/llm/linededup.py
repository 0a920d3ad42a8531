"""Removal of lines that many documents share.

Lines are exploded with their position, normalised and hashed; documents are
counted per hash; lines of hashes found in too many documents are dropped and
the others are put back together by position. Only hashes and positions are
shuffled for the count, and each text moves once, to meet its dropped positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\x0b\x0c\r"
ADDED = ("n_lines", "n_dropped")

_ID, _HASH = "__row_id", "__row_hash"


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_positions(
    docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Positions of the lines to drop, as one array for each row that has any.

    A key is a line without blanks at its ends and with A-Z lower-cased. Keys of
    at least ``min_chars`` characters found in at least ``min_docs`` documents
    lose their lines everywhere but in the document with the largest id. Keys are
    compared by two independent 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    lower = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    key = F.btrim("line", F.lit(BLANKS))
    lines = (
        docs.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias(_ID), F.xxhash64(text_col).alias(_HASH), F.posexplode(_split(lower)).alias("pos", "line"))
        .select(_ID, _HASH, "pos", key.alias("key"))
        .filter(F.length("key") >= min_chars)
        .select(_ID, _HASH, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .checkpoint()
    )
    common = (
        lines.groupBy("h1", "h2")
        .agg(F.countDistinct(_ID).alias("docs"), F.max(_ID).alias("keeper"))
        .filter(F.col("docs") >= min_docs)
        .checkpoint()  # so that the join below can split a line found in many documents over several tasks
    )
    return (
        lines.join(common, ["h1", "h2"])
        .filter(F.col(_ID) != F.col("keeper"))
        .groupBy(_ID, _HASH)
        .agg(F.collect_set("pos").alias("__dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, plus ``n_lines`` and ``n_dropped``.

    Every row stays, with its other columns. ``n_lines`` counts the lines before
    dropping; a null or empty text is one empty line, and a null text stays null.
    Rows without an id keep all their lines and do not count as documents;
    repeated rows of one id count as one document. Columns of ``docs`` named like
    an added one are replaced.
    """
    dropped = repeated_line_positions(docs, id_col, text_col, min_chars, min_docs)
    others = [c for c in docs.columns if c.lower() not in (*ADDED, text_col.lower())]
    split = docs.select(
        F.struct(*others).alias("row"),
        F.col(id_col).alias(_ID),
        F.xxhash64(text_col).alias(_HASH),
        F.col(text_col).isNull().alias("was_null"),
        _split(F.col(text_col)).alias("lines"),
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "__dropped")
    kept = F.when(F.col("__dropped").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda i: F.get("lines", i))
    )
    text = F.when(~F.col("was_null"), F.array_join(kept, "\n"))
    return split.join(dropped, [_ID, _HASH], "left").select(
        *[text.alias(c) if c.lower() == text_col.lower() else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ADDED],
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


# Equivalent statement in DuckDB SQL over the documents table.

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.doc_id, k.pos, k.line, coalesce(k.doc_id <> c.keeper, false) AS gone
  FROM keyed k LEFT JOIN common c ON k.key = c.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
