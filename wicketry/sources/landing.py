"""The landing area: landed match files, JSON Lines exports and the venue feed.

The landing area is given as a folder holding these Parquet tables:

* ``match_files``   -- one row per landed file version (path, size, time, text);
* ``match_lines``   -- one row per line of a JSON Lines export file;
* ``venue_registry`` -- venue reference records;
* ``team_sheets``   -- one row per player entry on a club's team sheet.

A path may be landed several times; the current version of a path is its row
with the latest ``last_modified``, and rows repeating a version count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_FILES = "match_files"
MATCH_LINES = "match_lines"
VENUE_REGISTRY = "venue_registry"
TEAM_SHEETS = "team_sheets"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def current_files(files: DataFrame) -> DataFrame:
    """Current version of every landed path, each version once.

    Copies of one version collapse in a partial (map-side) aggregate before
    any shuffle, and the latest time per path is a one-row-per-path aggregate;
    the semi-join on (path, time) spreads even a path landed very many times
    over many tasks, because each version hashes on its own.
    """
    latest = files.groupBy("file_path").agg(F.max("last_modified").alias("last_modified"))
    versions = files.dropDuplicates(["file_path", "last_modified"])
    return versions.join(latest, ["file_path", "last_modified"], "left_semi")


def line_file_stats(lines: DataFrame) -> DataFrame:
    """Per JSON Lines file: byte size, landing time and a content key.

    The size counts each line's UTF-8 bytes plus its line break.  The content
    key is an order-aware hash of the whole file built from per-line hashes of
    (position, text), summed exactly as decimals, so it needs no ordered
    gather of the file: equal files always get equal keys.
    """
    line_hash_a = F.xxhash64("line_number", "line").cast("decimal(20,0)")
    line_hash_b = F.hash("line", "line_number").cast("decimal(20,0)")
    stats = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
        F.max("last_modified").alias("last_modified"),
        F.sum(line_hash_a).alias("_ha"),
        F.sum(line_hash_b).alias("_hb"),
        F.count(F.lit(1)).alias("_n"),
    )
    key = F.sha2(F.concat_ws(":", F.col("_ha").cast("string"), F.col("_hb").cast("string"),
                             F.col("_n").cast("string")), 256)
    return stats.select("file_path", "size_bytes", "last_modified", key.alias("file_hashkey"))


def file_listing(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct landed path with its current size and landing time."""
    whole = current_files(files).select("file_path", "size_bytes", "last_modified")
    exported = line_file_stats(lines).select("file_path", "size_bytes", "last_modified")
    return whole.unionByName(exported)
