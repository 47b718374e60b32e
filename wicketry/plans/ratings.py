"""Batters and bowlers rated against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.plans.reports import faces_ball
from wicketry.session import staged_table

# Balls' worth of average results that every player starts with.
PRIOR_BALLS = 50
MAX_STEPS = 200
PLAYER = ["match_type", "role", "person_id"]


def player_strength(balls: DataFrame, prior: float = PRIOR_BALLS, tolerance: float = 1e-8) -> DataFrame:
    """Runs per 100 balls of each batter and bowler, allowing for the opponents they faced.

    A ball is explained by its match type's mean, its batter and its bowler; the
    numbers of both are those that leave the least squares, with ``prior`` times
    their own squares added.  That is one linear equation per player, linked by who
    faced whom.  The equations are solved by conjugate gradients: every step is one
    join of players with their pairings and one aggregate, and the steps end when the
    largest part of the right side is met to ``tolerance``.  ``balls`` carries ``people``,
    its document's map from name to person id; balls without both ids are left out.
    """
    faced = balls.where(faces_ball()).select(
        "match_type", F.col("people")[F.col("batter")].alias("batter"), F.col("people")[F.col("bowler")].alias("bowler"),
        F.coalesce("batter_runs", F.lit(0)).alias("runs")).where(F.col("batter").isNotNull() & F.col("bowler").isNotNull())
    pairs = staged_table(faced.groupBy("match_type", "batter", "bowler").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs").alias("runs")), "pairings")
    side = lambda role, person, other: F.struct(
        F.lit(role).alias("role"), F.col(person).alias("person_id"),
        F.lit("bowler" if role == "batter" else "batter").alias("other_role"), F.col(other).alias("other_id"))
    links = staged_table(pairs.select("match_type", "balls", "runs", F.explode(F.array(
        side("batter", "batter", "bowler"), side("bowler", "bowler", "batter"))).alias("s")).select("match_type", "s.*", "balls", "runs"),
        "pairing-links")
    means = pairs.groupBy("match_type").agg((F.sum("runs") / F.sum("balls")).alias("mean"))
    players = links.groupBy(*PLAYER).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).join(means, "match_type")
    # x is the solution so far, r what is still missing, p the direction of the next step.
    missing = F.col("runs") - F.col("mean") * F.col("balls")
    # Each later state is only worked out from the stored rows of the step before, so it isn't stored itself.
    state = staged_table(players.select(*PLAYER, "balls", "runs", "mean", F.lit(0.0).alias("x"), missing.alias("r"),
                                        (missing / (F.col("balls") + prior)).alias("p")), "strength-start")
    own = F.col("balls") + prior
    target = None
    for _ in range(MAX_STEPS):
        onward = state.select("match_type", F.col("role").alias("other_role"), F.col("person_id").alias("other_id"), F.col("p").alias("other_p"))
        met = links.select("match_type", "role", "person_id", "other_role", "other_id", F.col("balls").alias("together")).join(
            onward, ["match_type", "other_role", "other_id"]).groupBy(*PLAYER).agg(F.sum(F.col("together") * F.col("other_p")).alias("met"))
        moved = staged_table(state.join(met, PLAYER).withColumn("q", own * F.col("p") + F.col("met")).drop("met"), "strength-move")
        s = moved.agg(F.sum(F.col("p") * F.col("q")).alias("pq"), F.sum(F.col("r") ** 2 / own).alias("rr"),
                      F.sum(F.col("r") * F.col("q") / own).alias("rq"), F.sum(F.col("q") ** 2 / own).alias("qq"),
                      F.max(F.abs("r")).alias("worst")).first()
        target = tolerance * max(1.0, s["worst"] or 0.0) if target is None else target
        state = moved
        if not s["pq"] or s["worst"] <= target:
            break
        step = s["rr"] / s["pq"]
        turn = max(0.0, 1 - 2 * step * s["rq"] / s["rr"] + step ** 2 * s["qq"] / s["rr"])
        left = F.col("r") - step * F.col("q")
        state = moved.select(*PLAYER, "balls", "runs", "mean", (F.col("x") + step * F.col("p")).alias("x"), left.alias("r"),
                             (left / own + turn * F.col("p")).alias("p"))
    return state.select("match_type", "role", "person_id", "balls", (100 * F.col("runs") / F.col("balls")).alias("raw_rate"),
                        (100 * (F.col("mean") + F.col("x"))).alias("strength"))
