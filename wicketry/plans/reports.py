"""Spot checks and scorecard checks over the clean and corrected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_LOOKUP_COLUMNS = ["match_type_number", "match_type", "event_date", "first_team", "second_team",
                        "match_result", "winner", "stg_file_name", "stg_file_row_number"]


def match_lookup(clean: DataFrame, number: int) -> DataFrame:
    """Every clean header row of one match number (any type or revision)."""
    return clean.where(F.col("match_type_number") == number).select(*MATCH_LOOKUP_COLUMNS)


def _int(c: str):
    return F.expr(f"try_cast({c} as bigint)")


def batter_runs(deliveries: DataFrame, number: int) -> DataFrame:
    """Runs by team and batter over the clean rows of one match number."""
    return (deliveries.where(F.col("match_type_number") == number)
            .groupBy("team_name", "batter").agg(F.sum(_int("runs")).alias("runs"))
            .orderBy("team_name", "batter"))


def team_totals(deliveries: DataFrame, number: int) -> DataFrame:
    """sum(runs) + sum(extras) by team over the clean rows of one match number."""
    return (deliveries.where(F.col("match_type_number") == number)
            .groupBy("team_name").agg((F.sum(_int("runs")) + F.sum(_int("extras"))).alias("total"))
            .orderBy("team_name"))


def faces_ball():
    """A delivery counts as faced unless it is a wide."""
    return ~F.coalesce(F.array_contains(F.split("extras_types", ","), "wides"), F.lit(False))


def _one_match(balls: DataFrame, match_type: str, number: int) -> DataFrame:
    return balls.where((F.col("match_type") == match_type) & (F.col("match_type_number") == number))


def batter_runs_corrected(balls: DataFrame, match_type: str, number: int) -> DataFrame:
    return (_one_match(balls, match_type, number).groupBy("team_name", "batter")
            .agg(F.coalesce(F.sum("batter_runs"), F.lit(0)).alias("runs"),
                 F.count_if(faces_ball()).alias("balls"))
            .orderBy("team_name", "batter"))


def team_totals_corrected(balls: DataFrame, match_type: str, number: int) -> DataFrame:
    return (_one_match(balls, match_type, number).groupBy("team_name")
            .agg(F.coalesce(F.sum("total_runs"), F.lit(0)).alias("total"),
                 F.coalesce(F.sum("counted_wickets"), F.lit(0)).alias("wickets"))
            .orderBy("team_name"))


def distinct_matches(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("match_type_number").distinct()


def venues_in_city(venues: DataFrame, city: str) -> DataFrame:
    return venues.where(F.col("city") == city).select("venue_id", "venue_name", "city")


def multi_venue_cities(venues: DataFrame) -> DataFrame:
    return (venues.groupBy("city").agg(F.count(F.lit(1)).alias("venue_count"))
            .where(F.col("venue_count") > 1))


def of_match(table: DataFrame, column: str, number: int | None) -> DataFrame:
    """All rows of one match number, unchanged; without a number, of the smallest one there is."""
    if number is None:
        number = table.agg(F.min(column)).first()[0]
    return table.where(F.col(column) == F.lit(number).cast("bigint"))


def match_trace(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per match number in each table, given as count column -> (table, number column).

    Each table is counted on its own first, so only small rows are combined.
    """
    parts = [t.groupBy(F.col(number).alias("match_type_number")).agg(F.count(F.lit(1)).alias("n")).select(
        "match_type_number", *[(F.col("n") if name == c else F.lit(0).cast("bigint")).alias(c) for c in tables])
        for name, (t, number) in tables.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    counts = stacked.groupBy("match_type_number").agg(*[F.sum(c).alias(c) for c in tables])
    return counts.withColumn("lost", (F.col("header_rows") > 0) & (F.col("match_fact_rows") == 0))
