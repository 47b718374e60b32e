"""Surrogate keys: dense numbering in key order without a one-partition window.

``row_number() OVER (ORDER BY k)`` moves every row into a single task.  Here
the rows are range-partitioned on the order keys into a fixed number of
partitions, numbered by position inside each partition, and shifted by the
row counts of the partitions before it (one small row per partition, joined
by broadcast).  The result is 1..n (or ``start``..) in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketry.session import cut_lineage


def _partitions_for(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: list[str | Column], id_col: str,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start``, ``start + 1``, ... in ``order``.

    Rows that tie on ``order`` get consecutive numbers in an unspecified order.
    The positions are stored before they are counted: range partitioning
    samples its input, and a second evaluation could cut the rows elsewhere.
    """
    n = partitions or _partitions_for(df)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("_nr_pid", F.spark_partition_id()).withColumn(
        "_nr_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_nr_pid").agg(F.count(F.lit(1)).alias("_nr_n"))
    before = Window.orderBy("_nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_nr_pid", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_off"))
    first = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_nr_mid") - F.shiftleft(F.col("_nr_pid").cast("bigint"), 33)
    # One row per partition: a bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_nr_pid")
    return numbered.withColumn(
        id_col, (F.col("_nr_off") + local + first).cast("bigint")
    ).drop("_nr_pid", "_nr_mid", "_nr_off")


def append_members(existing: DataFrame, candidates: DataFrame, natural_key: list[str],
                   id_col: str) -> DataFrame:
    """New members of a dimension, numbered after the current largest id.

    ``existing`` holds the stored dimension (with ``id_col``); ``candidates``
    the natural keys seen in a new batch.  Keys already stored are skipped, so
    applying the same batch twice adds nothing, and stored ids never change.
    """
    fresh = candidates.select(*natural_key).distinct().join(
        existing.select(*natural_key), natural_key, "left_anti")
    # The current largest id is one number, read once.
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return number_rows(fresh, natural_key, id_col, start=top + 1).select(id_col, *natural_key)
