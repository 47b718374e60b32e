"""Facts of the consumption zone: the match scorecard and the delivery fact.

Two forms are built.  The classic form reproduces the classic warehouse
load exactly, including its row multiplication and NULL handling; the
corrected form gives one row per match and one per ball.

Both aggregate deliveries per (match, team) before joining them to match
headers, so the large delivery table is reduced map-side and never joined
row by row to the header; dimension lookups are equi-joins that adaptive
execution broadcasts when the dimension is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.session import cut_lineage

MATCH_FACT_MEASURES = ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored",
                       "fours", "sixes", "total_score", "wicket_lost"]


def _side_columns(side: str) -> list[str]:
    names = []
    for m in MATCH_FACT_MEASURES:
        names.append(f"{m}_by_team_{side}")
    return names


MATCH_FACT_COLUMNS = [
    "match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "match_type_id", "venue_id",
    "total_overs", "balls_per_over", *_side_columns("a"), *_side_columns("b"),
    "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
]

DELIVERY_FACT_COLUMNS = ["match_id", "team_id", "bowler_id", "batter_id", "non_striker_id", "over",
                         "runs", "extra_runs", "extra_type", "player_out", "player_out_kind"]


def _team(teams: DataFrame, name_col: str, id_col: str) -> DataFrame:
    return teams.select(F.col("team_name").alias(name_col), F.col("team_id").alias(id_col))


def _dates(dates: DataFrame) -> DataFrame:
    return dates.select(F.col("full_dt").alias("event_date"), "date_id")


def match_keys(clean: DataFrame, dates: DataFrame, teams: DataFrame, types: DataFrame,
               venues: DataFrame) -> DataFrame:
    """Each clean match with its date, team, type and venue ids; venue by name only.

    A calendar that repeats dates multiplies the matches, so it is joined last.
    """
    m = clean.select("match_type_number", "event_date", "first_team", "second_team", "match_type", "venue")
    return (
        m.join(_team(teams, "first_team", "team_a_id"), "first_team")
        .join(_team(teams, "second_team", "team_b_id"), "second_team")
        .join(types.select("match_type", "match_type_id"), "match_type")
        .join(venues.select(F.col("venue_name").alias("venue"), "venue_id"), "venue")
        .join(_dates(dates), "event_date")
        .select("match_type_number", "date_id", "team_a_id", "team_b_id", "match_type_id", "venue_id")
    )


def _num(c: str):
    return F.expr(f"try_cast({c} as bigint)")


def match_fact(clean: DataFrame, deliveries: DataFrame, dates: DataFrame, teams: DataFrame,
               types: DataFrame, venues: DataFrame) -> DataFrame:
    """The classic scorecard fact.

    Every clean header row is joined to its dimensions (inner) and to every
    clean delivery row sharing its match number, then grouped by the ids,
    decision and result.  Per side: max over, row count, sum of ball extras,
    sum of extra runs, runs plus extra runs (NULL if either sum is), rows
    with a dismissed player; the other side's rows count 0.

    The deliveries are first reduced to one row per (match number, team)
    with sums, non-NULL counts and maxima; the per-header values below are
    exactly what the row-by-row join would sum, including its NULL cases.
    """
    per_team = deliveries.groupBy("match_type_number", "team_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_num("runs")).alias("runs_s"), F.count(_num("runs")).alias("runs_c"),
        F.sum(_num("extras")).alias("extras_s"), F.count(_num("extras")).alias("extras_c"),
        F.sum("extra_runs").alias("xr_s"), F.count("extra_runs").alias("xr_c"),
        F.max("over").alias("over_m"),
        F.count_if(F.col("player_out").isNotNull()).alias("wk"),
    )
    # Read three times below (both sides and the match total): settle it once.
    per_team = cut_lineage(per_team)
    per_match = per_team.groupBy("match_type_number").agg(F.sum("n").alias("all_n"))

    m = (
        clean.select("match_type_number", "event_date", "first_team", "second_team", "match_type",
                     "venue", "city", "toss_winner", "winner", "toss_decision", "match_result")
        .join(_team(teams, "first_team", "team_a_id"), "first_team")
        .join(_team(teams, "second_team", "team_b_id"), "second_team")
        .join(types.select("match_type", "match_type_id"), "match_type")
        .join(venues.select(F.col("venue_name").alias("venue"), "city", "venue_id"), ["venue", "city"])
        .join(_team(teams, "toss_winner", "toss_winner_team_id"), "toss_winner")
        .join(_team(teams, "winner", "winner_team_id"), "winner")
        .join(per_match, "match_type_number")
    )
    for side, team_col in (("a", "first_team"), ("b", "second_team")):
        s = per_team.select(
            F.col("match_type_number"), F.col("team_name").alias(team_col),
            *[F.col(c).alias(f"{c}_{side}") for c in
              ["n", "runs_s", "runs_c", "extras_s", "extras_c", "xr_s", "xr_c", "over_m", "wk"]])
        m = m.join(s, ["match_type_number", team_col], "left")

    def side_values(x: str):
        n = F.coalesce(F.col(f"n_{x}"), F.lit(0))
        others = F.col("all_n") > n

        def summed(c: str):
            # NULL only when every paired value is NULL: no other-side rows
            # and no non-NULL value on this side.
            return F.when(others | (F.coalesce(F.col(f"{c}_c_{x}"), F.lit(0)) > 0),
                          F.coalesce(F.col(f"{c}_s_{x}"), F.lit(0)))

        return [
            F.when(others, F.greatest(F.lit(0), F.col(f"over_m_{x}")))
            .otherwise(F.col(f"over_m_{x}")).alias(f"p_overs_{x}"),
            n.alias(f"p_bowls_{x}"),
            summed("extras").alias(f"p_extras_{x}"),
            summed("xr").alias(f"p_xr_{x}"),
            summed("runs").alias(f"p_runs_{x}"),
            F.coalesce(F.col(f"wk_{x}"), F.lit(0)).alias(f"p_wk_{x}"),
        ]

    keys = ["match_type_number", "event_date", "team_a_id", "team_b_id", "match_type_id", "venue_id",
            "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id"]
    partial = m.select(*keys, *side_values("a"), *side_values("b"))
    aggs = []
    for x in ("a", "b"):
        aggs += [
            F.max(f"p_overs_{x}").alias(f"overs_played_by_team_{x}"),
            F.sum(f"p_bowls_{x}").alias(f"bowls_played_by_team_{x}"),
            F.sum(f"p_extras_{x}").alias(f"extra_bowls_played_by_team_{x}"),
            F.sum(f"p_xr_{x}").alias(f"extra_runs_scored_by_team_{x}"),
            F.lit(0).alias(f"fours_by_team_{x}"),
            F.lit(0).alias(f"sixes_by_team_{x}"),
            (F.sum(f"p_runs_{x}") + F.sum(f"p_xr_{x}")).alias(f"total_score_by_team_{x}"),
            F.sum(f"p_wk_{x}").alias(f"wicket_lost_by_team_{x}"),
        ]
    # A calendar that repeats dates repeats whole fact rows, so it comes after the aggregate.
    grouped = partial.groupBy(*keys).agg(*aggs).join(_dates(dates), "event_date")
    return grouped.select(
        F.col("match_type_number").alias("match_id"), "date_id", F.lit(0).alias("referee_id"),
        "team_a_id", "team_b_id", "match_type_id", "venue_id",
        F.lit(50).alias("total_overs"), F.lit(6).alias("balls_per_over"),
        *[c for c in MATCH_FACT_COLUMNS if "_by_team_" in c],
        "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
    ).select(*[F.col(c).cast("bigint") if c not in ("toss_decision", "match_result") else F.col(c)
               for c in MATCH_FACT_COLUMNS])


def delivery_enriched(deliveries: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Clean deliveries with team and player ids; players matched by name only.

    A name listed for two teams multiplies the row, an unlisted name drops it.
    """
    def role(name: str, id_col: str) -> DataFrame:
        return players.select(F.col("player_name").alias(name), F.col("player_id").alias(id_col))

    d = deliveries.select("match_type_number", "team_name", "bowler", "batter", "non_striker", "over",
                          "runs", "extra_runs", "extras_type", "player_out", "player_out_kind")
    joined = (d.join(teams.select("team_name", "team_id"), "team_name")
              .join(role("bowler", "bowler_id"), "bowler")
              .join(role("batter", "batter_id"), "batter")
              .join(role("non_striker", "non_striker_id"), "non_striker"))
    return joined.select(
        F.col("match_type_number").alias("match_id"), "team_id", "team_name", "bowler_id", "bowler",
        "batter_id", "batter", "non_striker_id", "non_striker", "over",
        _num("runs").alias("runs"), "extra_runs", "extras_type", "player_out", "player_out_kind")


def delivery_fact(enriched: DataFrame) -> DataFrame:
    """The 11-column delivery fact: missing extras as 0, missing text as 'None'."""
    none = F.lit("None")
    return enriched.select(
        "match_id", "team_id", "bowler_id", "batter_id", "non_striker_id", "over", "runs",
        F.coalesce("extra_runs", F.lit(0)).cast("bigint").alias("extra_runs"),
        F.coalesce("extras_type", none).alias("extra_type"),
        F.coalesce("player_out", none).alias("player_out"),
        F.coalesce("player_out_kind", none).alias("player_out_kind"),
    )


CORRECTED_MATCH_FACT_COLUMNS = ["match_type", *MATCH_FACT_COLUMNS]


def side_totals(balls: DataFrame) -> DataFrame:
    """Per (match type, match number, batting team): the scorecard measures."""
    return balls.groupBy("match_type", "match_type_number", "team_name").agg(
        F.max("over_number").alias("overs_played"),
        F.count_if("is_legal").alias("bowls_played"),
        F.count_if(~F.col("is_legal")).alias("extra_bowls_played"),
        F.coalesce(F.sum("extras_runs"), F.lit(0)).alias("extra_runs_scored"),
        F.count_if("is_four").alias("fours"),
        F.count_if("is_six").alias("sixes"),
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("total_score"),
        F.sum("counted_wickets").alias("wicket_lost"),
    )


def match_fact_corrected(latest: DataFrame, balls: DataFrame, dates: DataFrame, teams: DataFrame,
                         types: DataFrame, venues: DataFrame, referees: DataFrame,
                         officials: DataFrame) -> DataFrame:
    """One scorecard row per latest match; sides without balls get zeros."""
    # One row per match and side, read for both sides: settle it once.
    totals = cut_lineage(side_totals(balls))
    key = ["match_type", "match_type_number"]
    m = latest.select(*key, "event_date", "first_team", "second_team", "venue", "city", "overs",
                      "toss_winner", "toss_decision", "match_result", "winner",
                      "stg_file_name", "stg_file_row_number")
    for side, team_col in (("a", "first_team"), ("b", "second_team")):
        t = totals.select(*key, F.col("team_name").alias(team_col),
                          *[F.col(c).alias(f"{c}_by_team_{side}") for c in MATCH_FACT_MEASURES])
        m = m.join(t, [*key, team_col], "left")
    ref = officials.select("stg_file_name", "stg_file_row_number", "match_referee")
    m = (
        m.join(dates.select(F.col("full_dt").alias("event_date"), "date_id"), "event_date", "left")
        .join(_team(teams, "first_team", "team_a_id"), "first_team", "left")
        .join(_team(teams, "second_team", "team_b_id"), "second_team", "left")
        .join(_team(teams, "toss_winner", "toss_winner_team_id"), "toss_winner", "left")
        .withColumn("_winner", F.when(F.col("match_result") == "Result Declared", F.col("winner")))
        .join(_team(teams, "_winner", "winner_team_id"), "_winner", "left")
        .join(types.select("match_type", "match_type_id"), "match_type", "left")
        .withColumn("_city", F.coalesce("city", F.lit("NA")))
        .join(venues.select(F.col("venue_name").alias("venue"), F.col("city").alias("_city"), "venue_id"),
              ["venue", "_city"], "left")
        .join(ref, ["stg_file_name", "stg_file_row_number"], "left")
        .join(referees.where(F.col("referee_type") == "match_referee").select(
            F.col("referee_name").alias("match_referee"), "referee_id"), "match_referee", "left")
    )
    measures = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in MATCH_FACT_COLUMNS if "_by_team_" in c]
    return m.select(
        "match_type", F.col("match_type_number").alias("match_id"), "date_id", "referee_id",
        "team_a_id", "team_b_id", "match_type_id", "venue_id",
        F.expr("try_cast(overs as bigint)").alias("total_overs"), F.lit(6).cast("bigint").alias("balls_per_over"),
        *measures, "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
    )


CORRECTED_DELIVERY_FACT_COLUMNS = [
    "match_type", "match_id", "innings_number", "over", "ball_number", "team_id", "bowler_id",
    "batter_id", "non_striker_id", "runs", "extra_runs", "extra_type", "player_out", "player_out_kind"]


def delivery_fact_corrected(balls: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """One row per ball; batters resolved on the batting side, the bowler on the other."""
    other = (F.when(F.col("team_name") == F.col("first_team"), F.col("second_team"))
             .when(F.col("team_name") == F.col("second_team"), F.col("first_team")))
    b = balls.select("match_type", "match_type_number", "innings_number", "over_number", "ball_number",
                     "team_name", other.alias("other_team"), "bowler", "batter", "non_striker",
                     "batter_runs", "extras_runs", "extras_types", "player_out", "player_out_kind")

    def role(team_col: str, name: str, id_col: str) -> DataFrame:
        return players.select(F.col("team_id").alias(team_col), F.col("player_name").alias(name),
                              F.col("player_id").alias(id_col))

    j = (b.join(_team(teams, "team_name", "team_id"), "team_name", "left")
         .join(_team(teams, "other_team", "other_team_id"), "other_team", "left")
         .join(role("team_id", "batter", "batter_id"), ["team_id", "batter"], "left")
         .join(role("team_id", "non_striker", "non_striker_id"), ["team_id", "non_striker"], "left")
         .join(role("other_team_id", "bowler", "bowler_id"), ["other_team_id", "bowler"], "left"))
    none = F.lit("None")
    return j.select(
        "match_type", F.col("match_type_number").alias("match_id"), "innings_number",
        F.col("over_number").alias("over"), "ball_number", "team_id", "bowler_id", "batter_id",
        "non_striker_id", F.col("batter_runs").alias("runs"),
        F.coalesce("extras_runs", F.lit(0)).alias("extra_runs"),
        F.coalesce("extras_types", none).alias("extra_type"),
        F.coalesce("player_out", none).alias("player_out"),
        F.coalesce("player_out_kind", none).alias("player_out_kind"),
    )
