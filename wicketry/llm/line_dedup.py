"""Removes lines that many documents share, such as menus and licence notices.

Lines are exploded, normalised (white space stripped at both ends, A-Z
lower-cased) and hashed; distinct documents are counted per hash; a key held
by enough documents keeps its lines only in the largest ``doc_id`` that has
it.  The remaining lines are put together again by position.  Everything is
built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.tables import read_table
from wicketry.session import cut_lineage

_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    lowered = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(lowered, F.lit(_SPACE))


def repeated_line_positions(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The line positions (from 0) to drop: ``doc_id`` and a sorted array ``positions``.

    Documents without such lines have no row.  A key is compared by 128 bits of
    hash.  Hot keys are safe: the count combines before the shuffle, and the
    join back has one row per key on its other side, so skewed keys can split.
    """
    lines = (docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "position", _key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("doc_id", "position", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    lines = cut_lineage(lines)
    shared = (lines.groupBy("h1", "h2")
              .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).select("h1", "h2", "keeper"))
    return (lines.join(shared, ["h1", "h2"]).where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("position")).alias("positions")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        stats: str = "line_stats") -> DataFrame:
    """``docs`` with shared lines removed from ``text``.

    All columns stay; ``stats`` is added (or replaced) with ``n_lines`` before
    and ``n_dropped``.  A null or empty text is one empty line and comes back
    as an empty text.  Rows with a null ``doc_id`` pass unchanged and are not
    counted.  Rows that repeat a ``doc_id`` are one document: they count once
    and lose the same positions, so they must hold the same text.
    """
    found = repeated_line_positions(docs.where(F.col("doc_id").isNotNull()), min_chars, min_docs)
    found = found.select(F.col("doc_id").alias("_line_doc"), F.col("positions").alias("_line_cuts"))
    # Hashing the small side spares a sort of all texts.
    joined = docs.join(found.hint("shuffle_hash"), docs["doc_id"] == F.col("_line_doc"), "left")
    joined = joined.withColumn("_lines", _lines(F.col("text")))
    n_lines = F.size("_lines")
    # The kept lines are the runs between two dropped positions, so the work is
    # linear in the lines however many are dropped.
    cuts = F.concat(F.array(F.lit(-1)), F.col("_line_cuts"), F.array(n_lines))
    runs = F.transform(F.sequence(F.lit(1), F.size("_line_cuts") + 1), lambda i: F.slice(
        F.col("_lines"), F.get("_cuts", i - 1) + 2, F.get("_cuts", i) - F.get("_cuts", i - 1) - 1))
    text = F.when(F.col("_line_cuts").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.flatten(runs), "\n"))
    n_dropped = F.coalesce(F.size("_line_cuts"), F.lit(0))
    return (joined.withColumn("_cuts", cuts)
            .withColumns({"text": text, stats: F.struct(n_lines.cast("bigint").alias("n_lines"),
                                                        n_dropped.cast("bigint").alias("n_dropped"))})
            .drop("_line_doc", "_line_cuts", "_lines", "_cuts"))


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and a digest of the text that is left."""
    cleaned = drop_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "line_stats.n_lines", "line_stats.n_dropped",
                          F.sha2("text", 256).alias("kept_sha256"))
