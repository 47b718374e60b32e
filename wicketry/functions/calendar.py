"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 ... Sunday 7 (``dayofweek`` would give Sunday 1)."""
    return (F.weekday(d) + 1).cast("bigint")


def day_name(d: Column) -> Column:
    """English three-letter day name: Mon ... Sun."""
    return F.date_format(d, "EEE")


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def calendar_columns(d: Column) -> list[Column]:
    """The calendar columns of the date dimension, in stored order."""
    return [
        d.alias("full_dt"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        iso_day_of_week(d).alias("dayofweek"),
        F.dayofmonth(d).cast("bigint").alias("dayofmonth"),
        F.dayofyear(d).cast("bigint").alias("dayofyear"),
        day_name(d).alias("dayofweekname"),
        is_weekend(d).alias("isweekend"),
    ]
