"""Lateral flattening of semi-structured arrays and objects.

Each flatten is a ``Generate`` node in the plan: it runs inside the scan's
stage, with no shuffle, and keeps the parent's columns alongside each child.
Positions are kept (1-based) so identical children stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, as_object


def flatten_array(df: DataFrame, col: str | Column, path: str, pos: str, elem: str,
                  keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per element of the array at ``path``, with its 1-based position.

    With ``outer`` a missing, non-array or empty value keeps one row of NULLs.
    """
    c = F.col(col) if isinstance(col, str) else col
    return explode_positions(df, as_array(c, path), pos, elem, keep if keep is not None else df.columns, outer)


def explode_positions(df: DataFrame, array: Column, pos: str, elem: str, keep: list[str],
                      outer: bool = False) -> DataFrame:
    """One row per element of ``array``, with its 1-based position."""
    gen = F.posexplode_outer if outer else F.posexplode
    return df.select(*keep, gen(array).alias("_p", elem)).select(
        *keep, (F.col("_p") + 1).cast("bigint").alias(pos), elem)


def flatten_object(df: DataFrame, col: str | Column, path: str, key: str, value: str,
                   keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per member of the object at ``path`` (key text, VARIANT value).

    With ``outer`` a missing, non-object or empty object keeps one NULL row.
    """
    keep_cols = keep if keep is not None else [c for c in df.columns]
    gen = F.explode_outer if outer else F.explode
    c = F.col(col) if isinstance(col, str) else col
    return df.select(*keep_cols, gen(as_object(c, path)).alias(key, value))
