"""What ruled at each moment: the best of all rows whose period covers it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _covering_blocks(low: Column, high: Column, levels: int) -> Column:
    """The fewest aligned blocks ``(level, block)`` of 2**level positions that make up ``low`` to ``high``."""
    def of_size(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        first, end = F.floor((low + size - 1) / size), F.floor(high / size)
        left, right = (first % 2 == 1) & (first < end), (end % 2 == 1) & (first + first % 2 < end)
        return F.array(F.when(left, F.struct(level.alias("level"), first.alias("block"))),
                       F.when(right, F.struct(level.alias("level"), (end - 1).alias("block"))))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), of_size)), lambda b: b.isNotNull())


def best_over_time(periods: DataFrame, keys: list[str], start: str, end: str, rank: str, value: str) -> DataFrame:
    """``keys, at, value`` at every time ``at`` when a period of the key starts or ends.

    ``value`` is that of the greatest ``rank`` among the key's periods with
    ``start <= at < end``; NULL where none is open.  A NULL ``end`` stays open.

    A key's times are numbered, and each period is cut into blocks of 1, 2, 4, ...
    times.  A time then meets all periods that cover it in as many equi-joined
    blocks as its number has bits, so a key with very many periods never joins
    them with each other.  The numbering sorts one small row per time.
    """
    times = periods.select(*keys, F.explode(F.array(start, end)).alias("at")).where("at is not null").distinct()
    order = Window.partitionBy(*keys).orderBy("at")
    placed = times.withColumn("_place", (F.row_number().over(order) - 1).cast("bigint")).withColumn(
        "_times", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    # The busiest key decides how many block sizes there are: one number.
    levels = max(1, (placed.agg(F.max("_times")).first()[0] or 1).bit_length())
    opened = periods.join(placed.select(*keys, F.col("at").alias(start), F.col("_place").alias("_low"), "_times"), [*keys, start])
    closed = opened.join(placed.select(*keys, F.col("at").alias(end), F.col("_place").alias("_high")), [*keys, end], "left")
    high = F.coalesce("_high", "_times")
    blocks = closed.select(*keys, rank, value, F.explode(_covering_blocks(F.col("_low"), high, levels)).alias("_b"))
    best = blocks.groupBy(*keys, "_b.level", "_b.block").agg(
        F.max_by(F.struct(F.col(rank).alias("rank"), F.col(value).alias("value")), rank).alias("_best"))
    asked = placed.select(*keys, "at", "_place", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).withColumn(
        "block", F.expr("shiftright(_place, level)"))
    met = asked.join(best, [*keys, "level", "block"], "left")
    return met.groupBy(*keys, "at").agg(F.max_by("_best", "_best.rank")["value"].alias(value))
