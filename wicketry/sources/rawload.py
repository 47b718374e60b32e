"""Parsing landed records into match documents (the raw zone).

Two landing layouts are read, each with an explicit layout:

* whole-file (``match_files``): a file holds one JSON document, or a top-level
  array of documents (one record per element, positions 1, 2, ...);
* JSON Lines (``match_lines``): each non-blank line is one record at its line
  number; a leading byte-order mark is ignored and arrays are not stripped.

A record is accepted when it is exactly one valid JSON value, repeats no key
in any object, and has object ``meta``, object ``info`` and array ``innings``.
Everything else is a reject with reason ``invalid_json`` or ``missing_root``.
Parsing uses Spark's VARIANT type, so the document stays binary-encoded and
later path lookups do not re-parse text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import (as_array, is_blank, is_object, strict_document,
                                     strip_bom, vget, wrap_for_parse)
from wicketry.sources.landing import current_files, line_file_stats

def parse_once(df: DataFrame, text, keep: list) -> DataFrame:
    """``keep`` columns plus ``doc``, the strictly parsed document of ``text``.

    The parse runs inside a one-element generator, so the optimizer cannot
    copy it into filters pushed below (which would parse each text again);
    every text is parsed exactly once.  Taking the document out of the parsed
    text encodes it anew, so that has a generator of its own.
    """
    staged = df.select(*keep, F.explode(F.array(wrap_for_parse(text))).alias("_wrapped"))
    return staged.select(*keep, F.explode(F.array(strict_document(F.col("_wrapped")))).alias("doc"))


LINEAGE = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"]
RAW_COLUMNS = ["meta", "info", "innings", *LINEAGE]

INVALID_JSON = "invalid_json"
MISSING_ROOT = "missing_root"


def file_records(files: DataFrame, current_only: bool | None = True) -> DataFrame:
    """Records of whole-file versions: lineage, ``parsed`` flag and ``doc``.

    By default only the current version of each path is read; with
    ``current_only=False`` every distinct version is (for incremental loads),
    and with ``None`` every row as given (for streams, where copies are harmless).
    """
    if current_only is None:
        cur = files
    else:
        cur = current_files(files) if current_only else files.dropDuplicates(["file_path", "last_modified"])
    named = cur.select(
        F.col("file_path").alias("stg_file_name"),
        F.md5(F.col("content")).alias("stg_file_hashkey"),
        F.col("last_modified").alias("stg_modified_ts"),
        is_blank(F.col("content")).alias("_blank"),
        "content",
    )
    staged = parse_once(named, F.col("content"),
                        ["stg_file_name", "stg_file_hashkey", "stg_modified_ts", "_blank"])
    staged = staged.withColumnRenamed("doc", "_doc").withColumn("_elements", as_array(F.col("_doc")))
    entries = (
        F.when(F.col("_blank"), F.array().cast("array<struct<parsed:boolean,doc:variant>>"))
        .when(F.col("_doc").isNull(),
              F.array(F.struct(F.lit(False).alias("parsed"), F.lit(None).cast("variant").alias("doc"))))
        .when(F.col("_elements").isNotNull(),
              F.transform("_elements", lambda e: F.struct(F.lit(True).alias("parsed"), e.alias("doc"))))
        .otherwise(F.array(F.struct(F.lit(True).alias("parsed"), F.col("_doc").alias("doc"))))
    )
    return staged.select(
        "stg_file_name", "stg_file_hashkey", "stg_modified_ts",
        F.posexplode(entries).alias("_pos", "_entry"),
    ).select(
        "stg_file_name",
        (F.col("_pos") + 1).cast("bigint").alias("stg_file_row_number"),
        "stg_file_hashkey",
        "stg_modified_ts",
        F.col("_entry.parsed").alias("parsed"),
        F.col("_entry.doc").alias("doc"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines parsed as documents (no file key yet)."""
    text = strip_bom(F.col("line"))
    named = lines.where(~is_blank(text)).select(
        F.col("file_path").alias("stg_file_name"),
        F.col("line_number").cast("bigint").alias("stg_file_row_number"),
        F.col("last_modified").alias("stg_modified_ts"),
        text.alias("_text"),
    )
    return parse_once(named, F.col("_text"), ["stg_file_name", "stg_file_row_number", "stg_modified_ts"])


def file_records_all_versions(files: DataFrame) -> DataFrame:
    """Records of every row of a stream of file versions (no dedup, for streams)."""
    return file_records(files, current_only=None)


def line_records(lines: DataFrame) -> DataFrame:
    """Records of JSON Lines files: one per non-blank line, at its line number.

    Lines are dealt out one by one before they are parsed: the text is small when
    compressed, and neither a large row group nor a long file ends up in one task.
    """
    keys = line_file_stats(lines).select(
        F.col("file_path").alias("_kp"), F.col("file_hashkey").alias("stg_file_hashkey"))
    parsed = parse_lines(lines.repartition("file_path", "line_number"))
    # Every file has a key; as a left join, Spark leaves it out where nobody reads the key.
    # One short row per export file is broadcast, so that no parsed document is shuffled.
    return parsed.join(F.broadcast(keys), parsed.stg_file_name == keys._kp, "left").select(
        "stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts",
        F.col("doc").isNotNull().alias("parsed"), "doc",
    )


def classify(records: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for an accepted document, else why it is rejected."""
    # Any array casts to one of booleans (its other elements become NULL), without copying the innings.
    has_roots = (
        is_object("doc", "$.meta") & is_object("doc", "$.info")
        & vget("doc", "$.innings", "array<boolean>").isNotNull()
    )
    reason = F.when(~F.col("parsed"), F.lit(INVALID_JSON)).when(~has_roots, F.lit(MISSING_ROOT))
    return records.withColumn("reason", reason)


def landed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """All records of both layouts, classified."""
    return classify(file_records(files).unionByName(line_records(lines)))


def accepted_documents(records: DataFrame) -> DataFrame:
    """The raw table: the three roots as VARIANT plus the file lineage."""
    return records.where(F.col("reason").isNull()).select(
        vget("doc", "$.meta").alias("meta"),
        vget("doc", "$.info").alias("info"),
        vget("doc", "$.innings").alias("innings"),
        *LINEAGE,
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select(
        "stg_file_name", "stg_file_row_number", "reason", "stg_modified_ts")


def raw_as_json(raw: DataFrame) -> DataFrame:
    """The raw table with its roots rendered as JSON text."""
    return raw.select(
        F.to_json("meta").alias("meta"), F.to_json("info").alias("info"),
        F.to_json("innings").alias("innings"), *LINEAGE)
