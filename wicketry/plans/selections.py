"""Selections of balls and innings: a balanced sample, and the innings that no other beats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketry.plans.corrected import BALL_KEY
from wicketry.session import staged_table


def balanced_delivery_sample(balls: DataFrame, per_group: int = 500, seed: int = 1) -> DataFrame:
    """``per_group`` balls of every match type and outcome, with the balls that each stands for.

    A ball's place in the draw is a hash of its key and the seed, so a rerun draws
    the same balls whatever the order of the rows.  Every task keeps only its own
    first ``per_group`` balls of a group, so a common outcome moves few rows.
    """
    outcome = F.when(F.col("counted_wickets") > 0, "wicket").otherwise(F.coalesce(F.col("total_runs"), F.lit(0)).cast("string"))
    group = ["match_type", "outcome"]
    listed = staged_table(balls.select(*BALL_KEY, outcome.alias("outcome")), "ball-outcomes")
    place = Window.partitionBy(*group).orderBy("_draw", *BALL_KEY)
    drawn = listed.withColumn("_draw", F.xxhash64(F.lit(seed), *BALL_KEY)).withColumn("_place", F.row_number().over(place)).where(
        F.col("_place") <= per_group)
    sizes = listed.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"))
    return drawn.join(sizes, group).select(
        *BALL_KEY, "outcome", "group_size",
        (F.col("group_size") / F.least(F.col("group_size"), F.lit(per_group))).alias("weight"))


def _unbeaten(points: pd.DataFrame) -> pd.DataFrame:
    """Points with distinct runs and boundaries that no other reaches on these and strike rate."""
    points = points.sort_values(["runs", "boundaries"], ascending=False)
    # Best strike rate so far among innings with at least so many boundaries.
    best = np.full(int(points["boundaries"].max()) + 1, -np.inf)
    kept = []
    for boundaries, rate in zip(points["boundaries"], points["strike_rate"]):
        kept.append(rate > best[boundaries])
        if kept[-1]:
            best[:boundaries + 1] = np.maximum(best[:boundaries + 1], rate)
    return points[kept]


def best_innings_skyline(batting: DataFrame) -> DataFrame:
    """Per match type, the innings that no other beats on runs, strike rate and boundaries together.

    Of the innings with equal runs and boundaries only the fastest can stay.  These
    are picked before the shuffle, so the comparison sees at most one point for
    each runs and boundaries, however many innings there are.  Equal innings all stay.
    """
    innings = staged_table(batting.where("balls_faced > 0").select(
        "match_type", "match_type_number", "innings_number", "batter", "runs",
        (100 * F.col("runs") / F.col("balls_faced")).alias("strike_rate"), (F.col("fours") + F.col("sixes")).alias("boundaries")),
        "innings-rates")
    fastest = innings.groupBy("match_type", "runs", "boundaries").agg(F.max("strike_rate").alias("strike_rate"))
    best = fastest.groupBy("match_type").applyInPandas(_unbeaten, fastest.schema)
    return innings.join(best, ["match_type", "runs", "boundaries", "strike_rate"], "left_semi").select(innings.columns)
