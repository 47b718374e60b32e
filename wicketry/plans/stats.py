"""Statistics over the latest match documents: careers, seasons, venues, awards.

Each report is an aggregation keyed by its output grain; Spark combines
partial aggregates on the map side, so a season or match type holding a
large share of all matches is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, int_leaf, null_tokens, text_leaf
from wicketry.operators.flatten import flatten_array, flatten_object
from wicketry.plans.clean import officials_long
from wicketry.plans.corrected import NOT_BOWLER_WICKETS
from wicketry.plans.reports import faces_ball

MATCH = ["match_type", "match_type_number"]
RUN_RATE_SUMS = ["runs_for", "balls_for", "runs_against", "balls_against"]


def registry_people(latest_raw: DataFrame) -> DataFrame:
    """(match type, match number, name, person id) from ``info.registry.people``."""
    p = flatten_object(latest_raw.select(*MATCH, "info"), "info", "$.registry.people", "name", "_id",
                       keep=MATCH)
    return p.select(*MATCH, "name", text_leaf("_id", "$").alias("person_id")).where(
        F.col("person_id").isNotNull())


def rosters(raw: DataFrame, keep: list[str]) -> DataFrame:
    """(document columns ``keep``, team key, listed name) from ``info.players``."""
    teams = flatten_object(raw.select(*keep, "info"), "info", "$.players", "team_name", "_names", keep=keep)
    names = flatten_array(teams, "_names", "$", "_pos", "_n", keep=[*keep, "team_name"])
    return names.select(*keep, "team_name", text_leaf("_n", "$").alias("player_name")).where(
        F.col("player_name").isNotNull())


def _ratio(num, den):
    return F.when(den != 0, num / den).cast("double")


def player_career_batting(batting: DataFrame, people: DataFrame) -> DataFrame:
    rows = batting.join(people.withColumnRenamed("name", "batter"), [*MATCH, "batter"])
    agg = rows.groupBy("person_id", "match_type").agg(
        F.min("batter").alias("player_name"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"), F.sum("balls_faced").alias("balls_faced"),
        F.count_if(F.col("dismissal_kind").isNotNull() & (F.col("dismissal_kind") != "retired hurt")).alias("outs"),
        F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes"), F.max("runs").alias("high_score"))
    return agg.select(
        "person_id", "match_type", "player_name",
        *[F.col(c).cast("bigint") for c in ["innings", "runs", "balls_faced", "outs", "fours", "sixes", "high_score"]],
        _ratio(F.col("runs"), F.col("outs")).alias("average"),
        _ratio(100 * F.col("runs"), F.col("balls_faced")).alias("strike_rate"))


def player_career_bowling(bowling: DataFrame, people: DataFrame) -> DataFrame:
    rows = bowling.join(people.withColumnRenamed("name", "bowler"), [*MATCH, "bowler"])
    agg = rows.groupBy("person_id", "match_type").agg(
        F.min("bowler").alias("player_name"), F.count(F.lit(1)).alias("innings"),
        F.sum("legal_balls").alias("legal_balls"), F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"), F.max("wickets").alias("best_wickets"))
    return agg.select(
        "person_id", "match_type", "player_name",
        *[F.col(c).cast("bigint") for c in ["innings", "legal_balls", "runs_conceded", "wickets"]],
        _ratio(6 * F.col("runs_conceded"), F.col("legal_balls")).alias("economy"),
        _ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
        F.col("best_wickets").cast("bigint"))


def batter_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Balls, runs, boundaries and dismissals between each batter and bowler.

    ``balls`` carries ``people``, its document's map from name to person id, so
    persons are told apart before one aggregate, without joins.
    """
    def dismissed(w):
        credited = F.coalesce(~null_tokens(w["kind"]).isin(*NOT_BOWLER_WICKETS), F.lit(True))
        return credited & F.coalesce(null_tokens(w["player_out"]) == F.col("batter"), F.lit(False))

    faced = balls.select(
        F.col("people")[F.col("batter")].alias("batter_id"), F.col("people")[F.col("bowler")].alias("bowler_id"),
        "match_type", "batter_runs", "is_four", "is_six", faces_ball().alias("_faced"),
        F.when(F.col("_d.wickets").isNull(), 0).otherwise(F.size(F.filter("_d.wickets", dismissed))).alias("_out"),
    ).where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
    return faced.groupBy("batter_id", "bowler_id", "match_type").agg(
        F.count_if("_faced").alias("balls"), F.coalesce(F.sum("batter_runs"), F.lit(0)).alias("runs"),
        F.count_if("is_four").alias("fours"), F.count_if("is_six").alias("sixes"),
        F.sum("_out").cast("bigint").alias("dismissals"))


# How a dismissal is credited in the field.
FIELDING_CREDITS = {"caught": "catches", "caught and bowled": "catches", "stumped": "stumpings",
                    "run out": "run_outs"}


def player_career_fielding(balls: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per person and match type.

    ``balls`` carries ``people``, its document's map from name to person id.  A
    person is credited once per wicket, however often listed; 'caught and
    bowled' credits the bowler alone.
    """
    w = balls.select("match_type", "bowler", "people", F.explode("_d.wickets").alias("_w"))
    listed = F.transform(F.coalesce(as_array("_w.fielders"), F.array().cast("array<variant>")),
                         lambda f: text_leaf(f, "$.name"))
    kind = null_tokens(F.col("_w.kind"))
    w = w.select("match_type", "people", kind.alias("kind"),
                 F.when(kind == "caught and bowled", F.array("bowler"))
                 .otherwise(listed).alias("names")).where(F.col("kind").isin(*FIELDING_CREDITS))
    persons = F.transform(F.filter("names", lambda n: n.isNotNull()),
                          lambda n: F.struct(F.col("people")[n].alias("id"), n.alias("name")))
    # One entry per person: the first of those with the same id.
    once = F.filter(persons, lambda p, i: F.array_position(F.transform(persons, lambda q: q["id"]), p["id"]) == i + 1)
    credits = w.select("match_type", "kind", F.explode(once).alias("_p"))
    columns = ["catches", "stumpings", "run_outs"]
    per = credits.groupBy(F.col("_p.id").alias("person_id"), "match_type").agg(
        F.min("_p.name").alias("player_name"),
        *[F.count_if(F.col("kind").isin(*[k for k, v in FIELDING_CREDITS.items() if v == c])).alias(c)
          for c in columns])
    return per.withColumn("dismissals", F.col("catches") + F.col("stumpings") + F.col("run_outs"))


def limited_overs_sides(latest: DataFrame, innings: DataFrame) -> DataFrame:
    """Runs and balls for and against of both sides of each match that counts for net run rates.

    Counts limited-overs matches that were won or tied and had two innings.  A
    side that lost ten wickets is charged its full overs.
    """
    side = F.struct("team_name", "runs", "wickets", "legal_balls")
    both = innings.where(F.col("innings_number") <= 2).groupBy(*MATCH).agg(
        F.max(F.when(F.col("innings_number") == 1, side)).alias("_a"),
        F.max(F.when(F.col("innings_number") == 2, side)).alias("_b"))
    counted = latest.where(F.col("match_result").isin("Result Declared", "Tie") & F.col("overs").rlike("^[0-9]+$"))
    m = counted.select(*MATCH, "event_name", "season", F.col("overs").cast("bigint").alias("_overs")).join(
        both, MATCH).where(F.col("_a.team_name") != F.col("_b.team_name"))
    sides = m.select(*MATCH, "event_name", "season", "_overs", F.explode(F.array(
        F.struct(F.col("_a").alias("own"), F.col("_b").alias("other")),
        F.struct(F.col("_b").alias("own"), F.col("_a").alias("other")))).alias("_s"))

    def balls(s: str):
        return F.when(F.col(f"_s.{s}.wickets") >= 10, 6 * F.col("_overs")).otherwise(F.col(f"_s.{s}.legal_balls"))

    return sides.select(*MATCH, "event_name", "season", F.col("_s.own.team_name").alias("team_name"),
                        F.col("_s.own.runs").alias("runs_for"), balls("own").alias("balls_for"),
                        F.col("_s.other.runs").alias("runs_against"), balls("other").alias("balls_against"))


def with_run_rates(totals: DataFrame) -> DataFrame:
    """Add the rates for and against and their difference to summed runs and balls."""
    rated = totals.select("*", _ratio(6 * F.col("runs_for"), F.col("balls_for")).alias("run_rate_for"),
                          _ratio(6 * F.col("runs_against"), F.col("balls_against")).alias("run_rate_against"))
    return rated.withColumn("net_run_rate", F.col("run_rate_for") - F.col("run_rate_against"))


def competition_net_run_rates(latest: DataFrame, innings: DataFrame) -> DataFrame:
    """Run rates for and against per competition, season, match type and team."""
    return with_run_rates(limited_overs_sides(latest, innings).groupBy(
        "event_name", "season", "match_type", "team_name").agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in RUN_RATE_SUMS]))


def team_results_by_season(latest: DataFrame) -> DataFrame:
    sides = latest.select("season", "match_type", "winner", "match_result", F.explode(F.array(
        F.struct(F.col("first_team").alias("team"), F.col("second_team").alias("other")),
        F.struct(F.col("second_team").alias("team"), F.col("first_team").alias("other")))).alias("_s"))
    sides = sides.select("season", "match_type", "winner", "match_result",
                         F.col("_s.team").alias("team_name"), F.col("_s.other").alias("other")).where(
        F.col("team_name").isNotNull())
    outcome = (F.when(F.col("winner") == F.col("team_name"), "won")
               .when(F.col("winner") == F.col("other"), "lost")
               .when(F.col("match_result") == "Tie", "tied")
               .when(F.col("match_result") == "No Result", "no_result")
               .when(F.col("match_result") == "draw", "drawn")
               .otherwise("other"))
    s = sides.withColumn("_o", outcome)
    return s.groupBy("team_name", "season", "match_type").agg(
        F.count(F.lit(1)).alias("played"),
        *[F.count_if(F.col("_o") == k).alias(k) for k in ["won", "lost", "tied", "no_result", "drawn", "other"]])


def head_to_head(latest: DataFrame) -> DataFrame:
    m = latest.where(F.col("first_team").isNotNull() & F.col("second_team").isNotNull()
                     & (F.col("first_team") != F.col("second_team")))
    m = m.select("match_type", "winner", F.least("first_team", "second_team").alias("team_1"),
                 F.greatest("first_team", "second_team").alias("team_2"))
    return m.groupBy("team_1", "team_2", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_1")).alias("team_1_wins"),
        F.count_if(F.col("winner") == F.col("team_2")).alias("team_2_wins"),
        F.count_if((F.col("winner") != F.col("team_1")) & (F.col("winner") != F.col("team_2"))).alias("undecided"))


def _decided():
    return F.col("match_result") == "Result Declared"


def venue_scoring_profile(latest: DataFrame, innings: DataFrame) -> DataFrame:
    first = innings.where(F.col("innings_number") == 1).select(
        *MATCH, F.col("runs").alias("_r1"), F.col("team_name").alias("_t1"))
    m = latest.join(first, MATCH, "left")
    return m.groupBy("venue", F.coalesce("city", F.lit("NA")).alias("city"), "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("_r1").cast("double").alias("avg_first_innings_runs"),
        F.count_if(_decided()).alias("decided"),
        F.count_if(_decided() & (F.col("winner") == F.col("_t1"))).alias("bat_first_wins"))


def toss_impact(latest: DataFrame) -> DataFrame:
    m = latest.where(F.col("toss_winner").isNotNull() & F.col("toss_decision").isNotNull())
    agg = m.groupBy("match_type", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(_decided()).alias("decided"),
        F.count_if(_decided() & (F.col("winner") == F.col("toss_winner"))).alias("toss_winner_won"))
    return agg.withColumn("win_share", _ratio(F.col("toss_winner_won"), F.col("decided")))


def top_run_scorers_by_season(batting: DataFrame, people: DataFrame, latest: DataFrame,
                              k: int = 10) -> DataFrame:
    """The ``k`` persons with most runs per season and match type (ties by person id).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group in each
    partition before the shuffle.
    """
    rows = batting.join(people.withColumnRenamed("name", "batter"), [*MATCH, "batter"]).join(
        latest.select(*MATCH, "season"), MATCH)
    totals = rows.groupBy("season", "match_type", "person_id").agg(F.sum("runs").cast("bigint").alias("runs"))
    order = Window.partitionBy("season", "match_type").orderBy(F.desc("runs"), F.asc("person_id"))
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("season", "match_type", "rank", "person_id", "runs")


def competition_summary(latest: DataFrame) -> DataFrame:
    per_event = latest.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("matches"), F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.array_sort(F.collect_set("match_type")).alias("match_types"))
    teams = latest.select("event_name", F.explode(F.array("first_team", "second_team")).alias("t")).where(
        F.col("t").isNotNull()).groupBy(F.col("event_name").alias("_event")).agg(F.count_distinct("t").alias("teams"))
    j = per_event.join(teams, F.col("event_name").eqNullSafe(F.col("_event")), "left")
    return j.select("event_name", "matches", F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
                    "first_date", "last_date", "match_types")


def official_appearances(latest_officials: DataFrame) -> DataFrame:
    people = officials_long(latest_officials, keep=[*MATCH, "event_date"])
    return people.groupBy("official_name", "role").agg(
        F.count_distinct(*MATCH).alias("matches"), F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"))


def player_of_match_awards(latest_raw: DataFrame) -> DataFrame:
    awards = flatten_array(latest_raw.select(*MATCH, "info"), "info", "$.player_of_match", "_p", "_n",
                           keep=MATCH).select(*MATCH, text_leaf("_n", "$").alias("player_name")).where(
        F.col("player_name").isNotNull())
    listed = rosters(latest_raw, MATCH).distinct()
    team_of = listed.groupBy(*MATCH, "player_name").agg(F.min("team_name").alias("team_name"))
    per = awards.join(team_of, [*MATCH, "player_name"], "left").groupBy("player_name", "team_name").agg(
        F.count(F.lit(1)).alias("awards"))
    played = listed.groupBy("player_name", "team_name").agg(F.count(F.lit(1)).alias("matches_played"))
    j = per.join(played, ["player_name", "team_name"], "left")
    return j.select("player_name", "team_name", F.col("awards").cast("bigint"),
                    F.coalesce("matches_played", F.lit(0)).cast("bigint").alias("matches_played"))


def extras_breakdown(balls: DataFrame) -> DataFrame:
    ex = balls.select("team_name", "match_type", F.explode("_d.extras").alias("extras_type", "_runs"))
    return ex.groupBy("team_name", "match_type", "extras_type").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("_runs").cast("bigint").alias("runs"))


def dismissal_kinds(wickets: DataFrame) -> DataFrame:
    per = wickets.groupBy("match_type", "kind").agg(F.count(F.lit(1)).alias("wickets"))
    total = Window.partitionBy("match_type")
    return per.withColumn("share", (F.col("wickets") / F.sum("wickets").over(total)).cast("double"))


def powerplay_scoring(balls: DataFrame) -> DataFrame:
    b = balls.where(F.col("match_type").isin("T20", "ODI", "ODM"))
    phase = F.col("over_number") <= F.when(F.col("match_type") == "T20", 6).otherwise(10)
    return b.groupBy("match_type", "match_type_number", "innings_number").agg(
        F.max("team_name").alias("team_name"),
        F.coalesce(F.sum(F.when(phase, F.col("total_runs"))), F.lit(0)).cast("bigint").alias("phase_runs"),
        F.coalesce(F.sum(F.when(phase, F.col("counted_wickets"))), F.lit(0)).cast("bigint").alias("phase_wickets"),
        F.count_if(phase & F.col("is_legal")).alias("phase_legal_balls"))


def result_margins(latest_raw: DataFrame) -> DataFrame:
    m = latest_raw.select(
        "match_type", text_leaf("info", "$.outcome.winner").alias("w"),
        int_leaf("info", "$.outcome.by.runs").alias("by_runs"),
        int_leaf("info", "$.outcome.by.wickets").alias("by_wickets"),
        F.try_variant_get("info", "$.outcome.method", "variant").isNotNull().alias("has_method"),
    ).where(F.col("w").isNotNull())
    return m.groupBy("match_type").agg(
        F.count("by_runs").alias("wins_by_runs"), F.count("by_wickets").alias("wins_by_wickets"),
        F.avg("by_runs").cast("double").alias("avg_runs_margin"),
        F.avg("by_wickets").cast("double").alias("avg_wickets_margin"),
        F.count_if(F.col("by_runs").isNull() & F.col("by_wickets").isNull()).alias("other_wins"),
        F.count_if("has_method").alias("method_wins"))
