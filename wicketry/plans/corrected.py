"""Corrected tables: the latest document per match and one row per ball.

The clean delivery table multiplies a ball by its kinds of extras and its
wickets, and keeps every landed copy of a match.  These plans keep the
latest revision of each (match type, match number) and give exactly one row
per ball, with extras and wickets as child tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, as_object, int_leaf, null_tokens, text_leaf
from wicketry.operators.flatten import explode_positions
from wicketry.operators.latest import latest_per_key, nulls_lowest
from wicketry.plans.clean import delivery_elements, match_header

LATEST_COLUMNS = [
    "match_type", "match_type_number", "revision", "event_name", "match_stage", "event_date",
    "season", "city", "venue", "first_team", "second_team", "match_result", "winner",
    "toss_winner", "toss_decision", "stg_file_name", "stg_file_row_number", "stg_modified_ts",
]
# Carried along for the facts, not part of the published header.
_LATEST_EXTRA = ["overs", "team_type", "gender"]

CORRECTED_COLUMNS = [
    "match_type", "match_type_number", "innings_number", "over_number", "ball_number", "team_name",
    "bowler", "batter", "non_striker", "batter_runs", "extras_runs", "total_runs", "extras_types",
    "is_legal", "is_four", "is_six", "wicket_count", "player_out", "player_out_kind",
]
# Dismissals that count for the batting side but are not credited to the bowler.
NOT_BOWLER_WICKETS = ["run out", "retired out", "obstructing the field", "retired hurt"]
BALL_KEY = ["match_type", "match_type_number", "innings_number", "over_number", "ball_number"]


def _ordered_headers(raw: DataFrame, extra: list[str]) -> tuple[DataFrame, list]:
    with_rev = raw.withColumn("revision", int_leaf("meta", "$.revision"))
    header = match_header(with_rev, extra=["revision", *extra]).where(
        F.col("match_type_number").isNotNull() & F.col("match_type").isNotNull())
    order = [*nulls_lowest(F.col("revision")), F.col("stg_modified_ts"), F.col("stg_file_name"),
             F.col("stg_file_row_number")]
    return header, order


def match_detail_latest(raw: DataFrame) -> DataFrame:
    """One header per (match type, match number): the winning document.

    The highest ``meta.revision`` wins (NULL lowest), then the latest landing
    time, the greatest file name and the greatest position.
    """
    header, order = _ordered_headers(raw, [])
    payload = [c for c in LATEST_COLUMNS + _LATEST_EXTRA if c not in ("match_type", "match_type_number")]
    return latest_per_key(header, ["match_type", "match_type_number"], order, payload)


def latest_documents(raw: DataFrame, roots: tuple[str, ...] = ("meta", "info", "innings")) -> DataFrame:
    """The winning raw document of each match, with its key and teams attached.

    The documents ride in the same partial aggregate that picks the winner,
    so the raw table is read once and shuffled once, by match key.  Only the
    given ``roots`` ride along: a report on headers asks for ``info`` alone and
    never moves an innings.
    """
    header, order = _ordered_headers(raw, list(roots))
    payload = [*roots, "stg_file_name", "stg_file_row_number", "stg_file_hashkey",
               "stg_modified_ts", "first_team", "second_team", "event_date", "season"]
    return latest_per_key(header, ["match_type", "match_type_number"], order, payload)


def with_people(latest_raw: DataFrame) -> DataFrame:
    """Add ``people``: each document's own map from player name to person id."""
    ids = F.transform_values(as_object("info", "$.registry.people"), lambda _, v: text_leaf(v, "$"))
    return latest_raw.withColumn("people", ids)


def corrected_balls(latest_raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ball of the latest documents, with internal helper columns
    and the document's ``extra`` columns."""
    d = delivery_elements(latest_raw, extra=["match_type", "first_team", "second_team", *extra])
    kinds = F.array_sort(F.map_keys("_d.extras"))
    wickets = F.col("_d.wickets")
    batter_runs = F.col("_d.runs.batter")

    def wickets_where(counts) -> Column:
        """How many wickets' kinds count; an unknown kind does."""
        counted = F.filter(wickets, lambda w: F.coalesce(counts(null_tokens(w["kind"])), F.lit(True)))
        return F.when(wickets.isNull(), F.lit(0)).otherwise(F.size(counted)).cast("bigint")

    def extra_runs(kind: str) -> Column:
        return F.coalesce(F.try_element_at("_d.extras", F.lit(kind)), F.lit(0))

    illegal = F.coalesce(F.array_contains(kinds, "wides") | F.array_contains(kinds, "noballs"),
                         F.lit(False))
    return d.select(
        "match_type", "match_type_number", "innings_number",
        (F.col("over") + 1).alias("over_number"), "ball_number", "team_name",
        null_tokens(F.col("_d.bowler")).alias("bowler"),
        null_tokens(F.col("_d.batter")).alias("batter"),
        null_tokens(F.col("_d.non_striker")).alias("non_striker"),
        batter_runs.alias("batter_runs"),
        F.col("_d.runs.extras").alias("extras_runs"),
        F.col("_d.runs.total").alias("total_runs"),
        F.when(F.size(kinds) > 0, F.array_join(kinds, ",")).alias("extras_types"),
        (~illegal).alias("is_legal"),
        (F.coalesce(batter_runs == 4, F.lit(False))
         & ~F.coalesce("_d.runs.non_boundary", F.lit(False))).alias("is_four"),
        F.coalesce(batter_runs == 6, F.lit(False)).alias("is_six"),
        F.when(wickets.isNull(), F.lit(0)).otherwise(F.size(wickets)).cast("bigint").alias("wicket_count"),
        null_tokens(F.get(wickets, 0)["player_out"]).alias("player_out"),
        null_tokens(F.get(wickets, 0)["kind"]).alias("player_out_kind"),
        wickets_where(lambda kind: kind != F.lit("retired hurt")).alias("counted_wickets"),
        (extra_runs("wides") + extra_runs("noballs")).alias("bowler_extras"),
        wickets_where(lambda kind: ~kind.isin(*NOT_BOWLER_WICKETS)).alias("bowler_wickets"),
        "first_team", "second_team", "stg_file_name", "stg_file_row_number", "_d", *extra,
    )


def delivery_clean_corrected(balls: DataFrame) -> DataFrame:
    return balls.select(*CORRECTED_COLUMNS)


def delivery_extras_detail(balls: DataFrame) -> DataFrame:
    """One row per ball and kind of extras; balls without extras give none."""
    return balls.select(*BALL_KEY, F.explode("_d.extras").alias("extras_type", "extra_runs"))


def delivery_wickets_detail(balls: DataFrame) -> DataFrame:
    """One row per wicket with its fielders' names; 'retired hurt' does not count."""
    w = explode_positions(balls, F.col("_d.wickets"), "wicket_number", "_w", keep=BALL_KEY)
    fielders = F.coalesce(as_array("_w.fielders"), F.array().cast("array<variant>"))
    kind = null_tokens(F.col("_w.kind"))
    return w.select(
        *BALL_KEY, "wicket_number",
        null_tokens(F.col("_w.player_out")).alias("player_out"),
        kind.alias("kind"),
        F.transform(fielders, lambda f: text_leaf(f, "$.name")).alias("fielders"),
        F.coalesce(kind != F.lit("retired hurt"), F.lit(True)).alias("counts_as_wicket"),
    )


def latest_officials(latest_raw: DataFrame) -> DataFrame:
    from wicketry.plans.clean import match_officials
    return match_officials(latest_raw, extra=["match_type", "event_date"])
