"""Choosing one row per key by an ordering (latest revision and the like)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Implemented as ``max_by(struct(payload...), struct(order...))`` grouped by
    the keys, which Spark aggregates partially on the map side, so a key
    holding a large share of all rows is reduced before the shuffle instead
    of landing in one task.  The payload may hold unorderable values such as
    VARIANT documents, so the winning document travels with its key in the
    same shuffle.  NULL order values sort lowest.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    row = F.struct(*[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_best"))
    return best.select(*keys, *[F.col("_best")[p].alias(p) for p in payload])


def nulls_lowest(c: Column) -> list[Column]:
    """Order columns that rank NULL below every value."""
    return [c.isNotNull(), F.coalesce(c, F.lit(0))]
