"""Innings scorecards from one row per ball of the latest documents.

Groups here are single innings (a few hundred balls at most), so the
running totals and rankings use windows partitioned by innings; each
window partition is bounded by the length of one innings, however large
the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketry.plans.reports import faces_ball

INNINGS = ["match_type", "match_type_number", "innings_number"]


def overs_text(legal: Column) -> Column:
    """Completed overs and balls as text: 57 legal balls give '9.3'."""
    return F.concat(F.floor(legal / 6).cast("bigint").cast("string"), F.lit("."),
                    (legal % 6).cast("string"))


def _has_kind(kind: str) -> Column:
    return F.coalesce(F.array_contains(F.split("extras_types", ","), kind), F.lit(False))


def batting_scorecard(balls: DataFrame, wickets: DataFrame) -> DataFrame:
    """One row per innings and batter (or non-striker who never faced)."""
    # Both batters of a ball in one pass; what the ball counts goes to the one on strike (r = 0).
    seen = balls.select(*INNINGS, "batter_runs", faces_ball().alias("_faced"), "is_four", "is_six", F.explode(F.array(
        F.struct(F.col("batter").alias("name"), F.struct("over_number", "ball_number", F.lit(0).alias("r")).alias("at")),
        F.struct(F.col("non_striker").alias("name"), F.struct("over_number", "ball_number", F.lit(1).alias("r")).alias("at")),
    )).alias("_a")).withColumn("batter", F.col("_a.name")).where(F.col("batter").isNotNull())
    on_strike = F.col("_a.at.r") == 0
    batting = seen.groupBy(*INNINGS, "batter").agg(
        F.min("_a.at").alias("first_seen"),
        F.sum(F.when(on_strike, F.col("batter_runs"))).alias("runs"),
        F.count_if(on_strike & F.col("_faced")).alias("balls_faced"),
        F.count_if(on_strike & F.col("is_four")).alias("fours"),
        F.count_if(on_strike & F.col("is_six")).alias("sixes"),
    )
    out = wickets.where(F.col("player_out").isNotNull()).groupBy(
        *INNINGS, F.col("player_out").alias("batter")).agg(
        F.min(F.struct("over_number", "ball_number", "wicket_number", "kind")).alias("_w"))
    order = Window.partitionBy(*INNINGS).orderBy("first_seen")
    j = batting.join(out, [*INNINGS, "batter"], "left")
    return j.select(
        *INNINGS, "batter", F.row_number().over(order).cast("bigint").alias("batting_position"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["runs", "balls_faced", "fours", "sixes"]],
        F.col("_w.kind").alias("dismissal_kind"),
    )


def bowling_scorecard(balls: DataFrame) -> DataFrame:
    """One row per innings and bowler: balls, overs, runs conceded, wickets, dots."""
    agg = balls.groupBy(*INNINGS, "bowler").agg(
        F.count_if("is_legal").alias("legal_balls"),
        (F.coalesce(F.sum("batter_runs"), F.lit(0)) + F.sum("bowler_extras")).alias("runs_conceded"),
        F.sum("bowler_wickets").alias("wickets"),
        F.count_if(F.col("is_legal") & (F.col("total_runs") == 0)).alias("dots"),
        F.count_if(_has_kind("wides")).alias("wides"),
        F.count_if(_has_kind("noballs")).alias("noballs"),
    )
    return agg.select(*INNINGS, "bowler", F.col("legal_balls").cast("bigint"),
                      overs_text(F.col("legal_balls")).alias("overs"),
                      *[F.col(c).cast("bigint") for c in ["runs_conceded", "wickets", "dots", "wides", "noballs"]])


def innings_totals(balls: DataFrame) -> DataFrame:
    """One row per innings with deliveries: runs, wickets, legal balls, overs, extras."""
    agg = balls.groupBy(*INNINGS).agg(
        F.max("team_name").alias("team_name"),
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("runs"),
        F.sum("counted_wickets").alias("wickets"),
        F.count_if("is_legal").alias("legal_balls"),
        F.coalesce(F.sum("extras_runs"), F.lit(0)).alias("extras"),
    )
    return agg.select(*INNINGS, "team_name", F.col("runs").cast("bigint"), F.col("wickets").cast("bigint"),
                      F.col("legal_balls").cast("bigint"), overs_text(F.col("legal_balls")).alias("overs"),
                      F.col("extras").cast("bigint"))


def _running(balls: DataFrame) -> DataFrame:
    upto = Window.partitionBy(*INNINGS).orderBy("over_number", "ball_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return balls.select(
        *INNINGS, "over_number", "ball_number", "counted_wickets",
        F.coalesce(F.sum(F.coalesce("total_runs", F.lit(0))).over(upto), F.lit(0)).alias("team_score"),
        F.sum(F.col("is_legal").cast("int")).over(upto).alias("legal_balls"),
    )


def fall_of_wickets(balls: DataFrame, wickets: DataFrame) -> DataFrame:
    """The score and legal balls when each counting wicket fell."""
    key = [*INNINGS, "over_number", "ball_number"]
    falls = wickets.where("counts_as_wicket").join(_running(balls).drop("counted_wickets"), key)
    order = Window.partitionBy(*INNINGS).orderBy("over_number", "ball_number", "wicket_number")
    return falls.select(
        *INNINGS, F.row_number().over(order).cast("bigint").alias("wicket_index"), "player_out",
        F.col("team_score").cast("bigint"), F.col("legal_balls").cast("bigint"), "over_number", "ball_number")


def _partnership_number() -> Column:
    """One more than the counting wickets on earlier balls of the innings."""
    before = Window.partitionBy(*INNINGS).orderBy("over_number", "ball_number").rowsBetween(
        Window.unboundedPreceding, -1)
    return (F.coalesce(F.sum("counted_wickets").over(before), F.lit(0)) + 1).cast("bigint")


def partnerships(balls: DataFrame) -> DataFrame:
    """Runs and legal balls of each partnership, split at counting wickets.

    A ball's partnership is one more than the counting wickets on earlier
    balls.  A ball with k > 1 counting wickets also closes k - 1 empty
    partnerships after its own.
    """
    numbered = balls.select(*INNINGS, "total_runs", "is_legal", "counted_wickets",
                            _partnership_number().alias("partnership_number"))
    # Only a partnership's last ball has counting wickets, so the most on one ball are those that ended it.
    played = numbered.groupBy(*INNINGS, "partnership_number").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("_runs"),
        F.count_if("is_legal").alias("_legal_balls"),
        F.max("counted_wickets").alias("_wickets"))
    closed = played.select("*", F.posexplode(F.sequence(F.lit(1).cast("bigint"), F.greatest(F.lit(1), "_wickets"))).alias("_after", "_nth"))
    own = F.col("_after") == 0
    return closed.select(
        *INNINGS, (F.col("partnership_number") + F.col("_after")).cast("bigint").alias("partnership_number"),
        F.when(own, F.col("_runs")).otherwise(0).cast("bigint").alias("runs"),
        F.when(own, F.col("_legal_balls")).otherwise(0).cast("bigint").alias("legal_balls"),
        (F.col("_wickets") > 0).alias("ended_by_wicket"))


def batting_partnership_pairs(balls: DataFrame) -> DataFrame:
    """Each partnership's two batters and what either contributed.

    A batter replaced without a counting wicket (retired hurt) gives the
    partnership a further row.  Balls that do not name two different batters
    are left out.
    """
    at_crease = balls.select(
        *INNINGS, _partnership_number().alias("partnership_number"), "batter",
        F.least("batter", "non_striker").alias("batter_1"), F.greatest("batter", "non_striker").alias("batter_2"),
        "total_runs", "extras_runs", "batter_runs", faces_ball().alias("_faced"),
        (F.col("batter") != F.col("non_striker")).alias("_pair")).where("_pair")

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    own = [out for i in (1, 2) for out in (
        total(F.when(F.col("batter") == F.col(f"batter_{i}"), F.col("batter_runs"))).alias(f"batter_{i}_runs"),
        F.count_if((F.col("batter") == F.col(f"batter_{i}")) & F.col("_faced")).alias(f"batter_{i}_balls"))]
    return at_crease.groupBy(*INNINGS, "partnership_number", "batter_1", "batter_2").agg(
        total("total_runs").alias("runs"), total("extras_runs").alias("extras"), *own)


def bowler_spells(balls: DataFrame) -> DataFrame:
    """Each bowler's spells: runs of overs from one end, without a missed turn.

    Overs alternate between the ends, so a spell goes on while the bowler's next
    over is at most two later.
    """
    overs = balls.where(F.col("bowler").isNotNull()).groupBy(*INNINGS, "bowler", "over_number").agg(
        F.count_if("is_legal").alias("legal_balls"),
        (F.coalesce(F.sum("batter_runs"), F.lit(0)) + F.sum("bowler_extras")).alias("runs_conceded"),
        F.sum("bowler_wickets").alias("wickets"))
    order = Window.partitionBy(*INNINGS, "bowler").orderBy("over_number")
    starts = F.coalesce(F.col("over_number") - F.lag("over_number").over(order) > 2, F.lit(True))
    spells = overs.withColumn("_starts", starts.cast("bigint")).withColumn(
        "spell_number", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spells.groupBy(*INNINGS, "bowler", "spell_number").agg(
        F.min("over_number").alias("first_over"), F.max("over_number").alias("last_over"),
        F.count(F.lit(1)).alias("overs_bowled"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["legal_balls", "runs_conceded", "wickets"]])


def over_progression(balls: DataFrame) -> DataFrame:
    """Runs and wickets per over with running totals through the innings."""
    per_over = balls.groupBy(*INNINGS, "over_number").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("over_runs"),
        F.sum("counted_wickets").alias("over_wickets"))
    upto = Window.partitionBy(*INNINGS).orderBy("over_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_over.select(
        *INNINGS, "over_number", F.col("over_runs").cast("bigint"), F.col("over_wickets").cast("bigint"),
        F.sum("over_runs").over(upto).cast("bigint").alias("cumulative_runs"),
        F.sum("over_wickets").over(upto).cast("bigint").alias("cumulative_wickets"))
