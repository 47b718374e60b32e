"""League tables after every match day, and players' records before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketry.functions.json import text_leaf
from wicketry.plans.quality import last_match_date
from wicketry.plans.stats import MATCH, RUN_RATE_SUMS, limited_overs_sides, rosters, with_run_rates

COMPETITION = ["event_name", "season", "match_type"]
# Net run rates closer than this are equal.
_SAME_RATE = "1e-9D"
_RESULTS = ["played", "won", "lost", "points"]


def match_days(latest_info: DataFrame) -> DataFrame:
    """Each match's last day and its number within the event, where it has one."""
    return latest_info.select(*MATCH, last_match_date().alias("last_match_date"),
                              text_leaf("info", "$.event.match_number").alias("event_match_number"))


def competition_standings(latest: DataFrame, days: DataFrame, innings: DataFrame) -> DataFrame:
    """The league table of each competition after each of its match days.

    League matches have a number within their event; knock-out matches have
    none.  Two points for a win, one where neither side won.  Teams level on
    points are ranked by net run rate over the matches up to that day, a team
    without a rate last.  Each team's matches are summed per day first, so a
    running total spans at most the days of one season.
    """
    league = latest.join(days.where("last_match_date is not null and event_match_number is not null"), MATCH).where(
        "event_name is not null and season is not null and first_team <> second_team").withColumnRenamed(
        "last_match_date", "table_date")
    sides = league.select(*COMPETITION, "table_date", "winner", F.explode(F.array(
        F.struct(F.col("first_team").alias("own"), F.col("second_team").alias("other")),
        F.struct(F.col("second_team").alias("own"), F.col("first_team").alias("other")))).alias("_s"))
    won = F.coalesce(F.col("winner") == F.col("_s.own"), F.lit(False)).cast("bigint")
    lost = F.coalesce(F.col("winner") == F.col("_s.other"), F.lit(False)).cast("bigint")
    none = F.lit(None).cast("bigint")
    results = sides.select(
        *COMPETITION, "table_date", F.col("_s.own").alias("team_name"), F.lit(1).cast("bigint").alias("played"),
        won.alias("won"), lost.alias("lost"), (1 + won - lost).alias("points"), *[none.alias(c) for c in RUN_RATE_SUMS])
    rates = limited_overs_sides(league, innings).join(league.select(*MATCH, "table_date"), MATCH).select(
        *COMPETITION, "table_date", "team_name", *[F.lit(0).cast("bigint").alias(c) for c in _RESULTS], *RUN_RATE_SUMS)
    values = [*_RESULTS, *RUN_RATE_SUMS]
    team = [*COMPETITION, "team_name"]
    daily = results.unionByName(rates).groupBy(*team, "table_date").agg(*[F.sum(c).alias(c) for c in values])

    # Every team meets every match day of its own competition: the table's own size.
    grid = results.select(*team).distinct().join(results.select(*COMPETITION, "table_date").distinct(), COMPETITION)
    upto = Window.partitionBy(*team).orderBy("table_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = with_run_rates(grid.join(daily, [*team, "table_date"], "left").select(
        *team, "table_date", *[F.sum(c).over(upto).alias(c) for c in values])).where("played > 0")

    day = ", ".join([*COMPETITION, "table_date"])
    level = f"{day}, points, net_run_rate IS NULL"
    ranked = table.select(
        "*", F.expr(f"rank() OVER (PARTITION BY {day} ORDER BY points DESC)").alias("_by_points"),
        F.expr(f"count(net_run_rate) OVER (PARTITION BY {day}, points)").alias("_rated"),
        F.expr(f"count(net_run_rate) OVER (PARTITION BY {level} ORDER BY net_run_rate DESC "
               f"RANGE BETWEEN UNBOUNDED PRECEDING AND {_SAME_RATE} PRECEDING)").alias("_higher"))
    rank = F.col("_by_points") + F.when(F.col("net_run_rate").isNull(), F.col("_rated")).otherwise(F.col("_higher"))
    return ranked.select(*COMPETITION, "table_date", "team_name", *_RESULTS, "net_run_rate",
                         rank.cast("bigint").alias("rank"))


def player_form_before_match(latest_info: DataFrame, people: DataFrame, batting: DataFrame, bowling: DataFrame,
                             recent_days: int = 365) -> DataFrame:
    """What was known of each listed player when a match began.

    Sums the person's scorecards in matches of the same type that ended before
    the match's first day, so no value depends on the match itself or on one
    still being played.  ``recent_`` columns look back ``recent_days`` days.

    Performances and the days asked for are first reduced to one row per
    person, match type and day; one window then answers all days at once.
    """
    person = ["match_type", "person_id"]
    listed = rosters(latest_info.where("event_date is not null"), [*MATCH, "event_date"]).withColumnRenamed(
        "player_name", "name").join(people, [*MATCH, "name"]).select(*MATCH, "person_id", "event_date").distinct()
    ended = latest_info.select(*MATCH, F.datediff(last_match_date(), F.lit("1970-01-01")).alias("_day")).where(
        "_day is not null")
    known = people.join(ended, MATCH)
    out = F.col("dismissal_kind").isNotNull() & (F.col("dismissal_kind") != "retired hurt")
    columns = {
        "innings": (F.lit(1), F.lit(0)), "runs": (F.col("runs"), F.lit(0)), "outs": (out.cast("int"), F.lit(0)),
        "legal_balls": (F.lit(0), F.col("legal_balls")), "runs_conceded": (F.lit(0), F.col("runs_conceded")),
        "wickets": (F.lit(0), F.col("wickets")),
    }

    def scored(cards: DataFrame, name: str, side: int) -> DataFrame:
        return cards.withColumnRenamed(name, "name").join(known, [*MATCH, "name"]).select(
            *person, "_day", *[pair[side].cast("bigint").alias(c) for c, pair in columns.items()])

    asked = listed.select(*person, F.datediff("event_date", F.lit("1970-01-01")).alias("_day"),
                          *[F.lit(0).cast("bigint").alias(c) for c in columns])
    daily = scored(batting, "batter", 0).unionByName(scored(bowling, "bowler", 1)).unionByName(asked).groupBy(
        *person, "_day").agg(*[F.sum(c).alias(c) for c in columns])
    by_day = Window.partitionBy(*person).orderBy("_day")
    before, recent = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-recent_days, -1)
    form = daily.select(
        *person, F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("event_date"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in columns],
        *[F.coalesce(F.sum(c).over(recent), F.lit(0)).alias(f"recent_{c}") for c in ("runs", "wickets")])
    return listed.join(form, [*person, "event_date"]).select(
        *MATCH, "person_id", "event_date", "innings", "runs", "outs",
        F.when(F.col("outs") != 0, F.col("runs") / F.col("outs")).cast("double").alias("batting_average"),
        "legal_balls", "runs_conceded", "wickets", "recent_runs", "recent_wickets")
