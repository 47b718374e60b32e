"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is
written before the next stage reads it.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.decontamination import drop_leaking_documents
from wicketry.llm.line_dedup import drop_repeated_lines
from wicketry.llm.packing import pack_documents
from wicketry.llm.quality_rules import keep_good_documents
from wicketry.llm.shared_windows import staged
from wicketry.llm.simhash_dedup import keep_first_of_each_group
from wicketry.llm.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    cleaned = drop_repeated_lines(docs, stats="_line_stats").drop("_line_stats")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, source_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token pieces, ids included, with their places in packed sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("simhash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
