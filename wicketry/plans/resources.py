"""Expected further runs of a limited-overs innings by overs and wickets left."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_TYPES = ["T20", "ODI", "ODM"]
RESULTS = ["Result Declared", "Tie"]


def falling_table(mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest table to ``mean`` that never rises from left to right or from bottom to top.

    Closest by weighted squares; cells of weight 0 only take part in the order.  The
    cells above any level form a staircase, so the table is found by cutting: of all
    staircases, take the one that lies most above the mean of its part, cut there, and go
    on with both pieces until no staircase stands out.  Each cut is a short dynamic
    programme, and the result is exact.
    """
    out = np.zeros(mean.shape)
    parts = [np.ones(mean.shape, bool)]
    while parts:
        part = parts.pop()
        own = np.where(part, weight, 0)
        if not own.any():
            continue
        level = (own * mean).sum() / own.sum()
        # Gain of a staircase that takes the first 0, 1, ... cells of a row.
        gain = np.concatenate([np.zeros((len(mean), 1)), np.cumsum(own * (mean - level), axis=1)], axis=1)
        best, came = gain[0], []
        for row in gain[1:]:
            # The row below may take as many cells or fewer.
            reach = np.maximum.accumulate(best[::-1])[::-1]
            at = np.arange(len(best))
            first = np.where(best == reach, at, len(best))
            came.append(np.minimum.accumulate(first[::-1])[::-1])
            best = reach + row
        taken = [int(best.argmax())]
        if best[taken[0]] <= 1e-9 * max(1.0, float((own * np.abs(mean)).sum())):
            out[part] = level
            continue
        for step in reversed(came):
            taken.append(int(step[taken[-1]]))
        above = np.arange(mean.shape[1])[None, :] < np.array(taken[::-1])[:, None]
        parts += [part & above, part & ~above]
    return out


def observations(latest: DataFrame, progress: DataFrame) -> DataFrame:
    """``match_type, overs_left, wickets_lost, further_runs`` at the start and after each over of first innings."""
    overs = F.col("overs").try_cast("bigint")
    matches = latest.where(F.col("match_type").isin(MATCH_TYPES) & F.col("match_result").isin(RESULTS) & overs.isNotNull()
                           & (F.col("overs").cast("string") == overs.cast("string"))).select(
        "match_type", "match_type_number", overs.alias("overs"))
    first = progress.where("innings_number = 1").groupBy("match_type", "match_type_number").agg(
        F.max_by("cumulative_runs", "over_number").alias("total"),
        F.collect_list(F.struct("over_number", "cumulative_runs", "cumulative_wickets")).alias("seen"))
    start = F.array(F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("over_number", "cumulative_runs", "cumulative_wickets")]))
    seen = matches.join(first, ["match_type", "match_type_number"]).select(
        "match_type", "overs", "total", F.explode(F.concat(start, "seen")).alias("s"))
    return seen.select("match_type", (F.col("overs") - F.col("s.over_number")).alias("overs_left"),
                       F.col("s.cumulative_wickets").alias("wickets_lost"),
                       (F.col("total") - F.col("s.cumulative_runs")).alias("further_runs")).where(
        "overs_left >= 1 and wickets_lost <= 9")


def innings_resource_table(latest: DataFrame, progress: DataFrame) -> DataFrame:
    """Per match type, overs left and wickets lost: the mean further runs, and those to expect.

    What to expect never rises when overs pass or wickets fall; of all tables with that
    property it is the closest to what was observed.  Observations are summed up
    first, so the fit sees one small table per match type, however many matches there are.
    """
    seen = observations(latest, progress).groupBy("match_type", "overs_left", "wickets_lost").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("further_runs").alias("mean_further_runs"))

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        # Most overs left first, fewest wickets lost first.
        row, overs = pd.factorize(-table["overs_left"], sort=True)
        column, wickets = pd.factorize(table["wickets_lost"], sort=True)
        mean, weight = np.zeros((2, len(overs), len(wickets)))
        mean[row, column], weight[row, column] = table["mean_further_runs"], table["observations"]
        return table.assign(expected_further_runs=falling_table(mean, weight)[row, column])

    return seen.groupBy("match_type").applyInPandas(
        fit, "match_type string, overs_left bigint, wickets_lost bigint, observations bigint, mean_further_runs double, "
             "expected_further_runs double")
