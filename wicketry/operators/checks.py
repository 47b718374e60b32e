"""Declared constraints, checked by Spark jobs.

Parquet tables store whatever they are given, so NOT NULL, primary keys,
foreign keys and declared sizes are checked here.  Each check is one
aggregate (or one anti-join) over the table and returns its violations as a
small DataFrame; callers decide whether a violation blocks a write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: ``null_count`` and ``blocks`` (any NULL), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
        for c in cols])).alias("_r"))
    return stacked.select(
        F.lit(table).alias("table_name"), "_r.column_name", "_r.null_count",
        (F.col("_r.null_count") > 0).alias("blocks"))


def any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def split_not_null(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every column present, quarantined rows with some NULL)."""
    bad = any_null(cols)
    return df.where(~bad), df.where(bad)


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row (partial counts first)."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("_k").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), F.col("_k").cast("string").alias("key_value"),
        F.col("row_count").cast("bigint"))


def foreign_key_violations(child: DataFrame, child_col: str, parent: DataFrame,
                           parent_col: str, name: str) -> DataFrame:
    """Non-NULL child values without a parent row, with the rows holding them.

    Child values are counted before the anti-join, so the join sees one row
    per distinct value rather than every child row.
    """
    values = child.where(F.col(child_col).isNotNull()).groupBy(
        F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    return orphans.select(F.lit(name).alias("constraint_name"),
                          F.col("_v").cast("bigint").alias("child_value"),
                          F.col("orphan_rows").cast("bigint"))


def digit_bound_violations(df: DataFrame, table: str, bounds: dict[str, int]) -> DataFrame:
    """Columns holding values of more than the declared digits (|v| >= 10^p)."""
    return _bound_rows(df, table, {c: (F.abs(F.col(c)), 10 ** p) for c, p in bounds.items()},
                       lambda c: F.abs(F.col(c)))


def length_bound_violations(df: DataFrame, table: str, bounds: dict[str, int]) -> DataFrame:
    """Columns holding strings longer than the declared characters."""
    return _bound_rows(df, table, {c: (F.char_length(F.col(c)), n + 1) for c, n in bounds.items()},
                       lambda c: F.char_length(F.col(c)))


def _bound_rows(df, table, measures, value_of):
    aggs = []
    for c, (measure, limit) in measures.items():
        over = measure >= F.lit(limit)
        aggs.append(F.count_if(over).alias(f"{c}__n"))
        aggs.append(F.max(F.when(over, value_of(c))).alias(f"{c}__m"))
    agg = df.agg(*aggs)
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("violating_rows"),
                 F.col(f"{c}__m").cast("bigint").alias("max_seen"))
        for c in measures])).alias("_r"))
    return stacked.where(F.col("_r.violating_rows") > 0).select(
        F.lit(table).alias("table_name"), "_r.column_name", "_r.violating_rows", "_r.max_seen")
