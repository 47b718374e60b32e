"""Dimensions of the consumption zone, with surrogate keys.

Every dimension is a distinct projection of a clean table, numbered with
``number_rows`` (range partitioned, so no single task sees all members).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketry.functions.calendar import calendar_columns
from wicketry.operators.keys import number_rows
from wicketry.plans.clean import officials_long

VENUE_DIM_COLUMNS = [
    ("venue_id", "bigint"), ("venue_name", "string"), ("city", "string"), ("state", "string"),
    ("country", "string"), ("capacity", "bigint"), ("pitch", "string"), ("flood_light", "boolean"),
    ("established_dt", "date"), ("playing_are", "string"), ("other_sports", "string"),
    ("curator", "string"), ("lattitude", "decimal(10,6)"), ("longitude", "decimal(10,6)"),
]
DATE_DIM_COLUMNS = ["date_id", "full_dt", "day", "month", "year", "quarter", "dayofweek",
                    "dayofmonth", "dayofyear", "dayofweekname", "isweekend"]


def team_names(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL names from both team columns, in one scan."""
    both = clean.select(F.explode(F.array("first_team", "second_team")).alias("team_name"))
    return both.where(F.col("team_name").isNotNull()).distinct()


def team_dim(clean: DataFrame) -> DataFrame:
    """Teams numbered 1, 2, ... in byte order of their names."""
    return number_rows(team_names(clean), ["team_name"], "team_id").select("team_id", "team_name")


def player_dim(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct (team id, player name) for roster keys that name a known team."""
    linked = players.select("country", "player_name").distinct().join(
        teams.select(F.col("team_name").alias("country"), "team_id"), "country")
    pairs = linked.select("team_id", "player_name").distinct()
    return number_rows(pairs, ["team_id", "player_name"], "player_id").select(
        "player_id", "team_id", "player_name")


def venue_dim(clean: DataFrame) -> DataFrame:
    """Distinct (venue, city) with a missing city stored as 'NA'; other columns empty."""
    pairs = clean.where(F.col("venue").isNotNull()).select(
        F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city")).distinct()
    numbered = number_rows(pairs, ["venue_name", "city"], "venue_id")
    return numbered.select(*[
        F.col(name) if name in ("venue_id", "venue_name", "city") else F.lit(None).cast(t).alias(name)
        for name, t in VENUE_DIM_COLUMNS])


def match_type_dim(clean: DataFrame) -> DataFrame:
    types = clean.where(F.col("match_type").isNotNull()).select("match_type").distinct()
    return number_rows(types, ["match_type"], "match_type_id").select("match_type_id", "match_type")


# Calendar rows that one row expands to.
IDS_A_BLOCK = 100_000


def _calendar(dates: DataFrame) -> DataFrame:
    numbered = number_rows(dates, ["full_dt"], "date_id")
    return numbered.select("date_id", *calendar_columns(F.col("full_dt")))


def date_dim(clean: DataFrame) -> DataFrame:
    """One calendar row per clean match row (dates are not deduplicated).

    Rows are counted per date first (a map-side combine, so a date shared by
    a large share of matches is reduced before the shuffle).  The distinct
    dates are bounded by the days the data spans, so their running totals
    come from one small ordered window.  Each date's consecutive ids are dealt
    out in blocks, so even a date that most matches share expands in many tasks.
    """
    per_day = clean.where(F.col("event_date").isNotNull()).groupBy(
        F.col("event_date").alias("full_dt")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("full_dt").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_day.withColumn("_first", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("bigint"))
    last = F.col("_first") + F.col("_n").cast("bigint") - 1
    dealt = blocks.select("full_dt", last.alias("_last"), F.explode(F.sequence(
        F.col("_first"), last, F.lit(IDS_A_BLOCK))).alias("_start")).repartition("_start")
    rows = dealt.select("full_dt", F.explode(F.sequence(
        F.col("_start"), F.least(F.col("_start") + IDS_A_BLOCK - 1, F.col("_last")))).alias("date_id"))
    return rows.select("date_id", *calendar_columns(F.col("full_dt")))


def date_dim_corrected(latest: DataFrame) -> DataFrame:
    """One calendar row per distinct match date."""
    dates = latest.where(F.col("event_date").isNotNull()).select(
        F.col("event_date").alias("full_dt")).distinct()
    return _calendar(dates)


def referee_dim(officials: DataFrame) -> DataFrame:
    """Distinct (official name, role) of documents with a match number."""
    people = officials_long(officials.where(F.col("match_type_number").isNotNull()), keep=[])
    pairs = people.select(F.col("official_name").alias("referee_name"),
                          F.col("role").alias("referee_type")).distinct()
    return number_rows(pairs, ["referee_name", "referee_type"], "referee_id").select(
        "referee_id", "referee_name", "referee_type")
