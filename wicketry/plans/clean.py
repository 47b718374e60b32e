"""Raw documents to the clean zone: match headers, rosters and deliveries.

All functions take the raw table (``meta``, ``info``, ``innings`` as VARIANT
plus lineage) and return DataFrames.  Extraction and flattening are narrow:
the whole chain runs in the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import int_leaf, json_text, null_tokens, text_leaf, vget
from wicketry.operators.checks import split_not_null
from wicketry.operators.flatten import explode_positions, flatten_array, flatten_object
from wicketry.sources.rawload import LINEAGE

DOC_ID = ["stg_file_name", "stg_file_row_number"]

MATCH_DETAIL_COLUMNS = [
    "match_type_number", "event_name", "match_stage", "event_date", "event_year", "event_month",
    "event_day", "match_type", "season", "team_type", "overs", "city", "venue", "gender",
    "first_team", "second_team", "match_result", "winner", "toss_winner", "toss_decision", *LINEAGE,
]

DELIVERY_CLEAN_COLUMNS = [
    "match_type_number", "team_name", "over", "bowler", "batter", "non_striker", "runs", "extras",
    "total", "extras_type", "extra_runs", "player_out", "player_out_kind", "player_out_fielders",
    *LINEAGE,
]
DELIVERY_REQUIRED = ["match_type_number", "team_name", "over", "bowler", "batter", "non_striker"]
PLAYER_REQUIRED = ["match_type_number", "country", "player_name"]


def match_number() -> Column:
    return int_leaf("info", "$.match_type_number")


def file_meta(raw: DataFrame) -> DataFrame:
    """Data version, created date and revision of each document's ``meta``."""
    return raw.select(
        *DOC_ID,
        text_leaf("meta", "$.data_version").alias("data_version"),
        null_tokens_date("meta", "$.created").alias("created"),
        int_leaf("meta", "$.revision").alias("revision"),
    )


def null_tokens_date(col: str, path: str) -> Column:
    return F.try_to_date(text_leaf(col, path))


def match_summary(raw: DataFrame) -> DataFrame:
    """Match number, type, season, team type, overs, city and venue as typed."""
    return raw.select(
        *DOC_ID,
        match_number().alias("match_type_number"),
        *[text_leaf("info", f"$.{k}").alias(k)
          for k in ["match_type", "season", "team_type", "overs", "city", "venue"]],
    )


def first_upper(c: Column) -> Column:
    """First letter upper case, the rest lower ('field' -> 'Field')."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def match_header(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every raw document as a 24-column header row, before the not-null check.

    Stage is the match number, else the stage name, else 'NA'; the result
    is 'Result Declared' with a winner, 'Tie' or 'No Result', else the raw
    result; the winner defaults to 'NA'.
    """
    info = "info"
    event_date = null_tokens_date(info, "$.dates[0]")
    winner = text_leaf(info, "$.outcome.winner")
    result = text_leaf(info, "$.outcome.result")
    return raw.select(
        match_number().alias("match_type_number"),
        text_leaf(info, "$.event.name").alias("event_name"),
        F.coalesce(text_leaf(info, "$.event.match_number"), text_leaf(info, "$.event.stage"),
                   F.lit("NA")).alias("match_stage"),
        event_date.alias("event_date"),
        F.year(event_date).cast("bigint").alias("event_year"),
        F.month(event_date).cast("bigint").alias("event_month"),
        F.dayofmonth(event_date).cast("bigint").alias("event_day"),
        *[text_leaf(info, f"$.{k}").alias(k)
          for k in ["match_type", "season", "team_type", "overs", "city", "venue", "gender"]],
        text_leaf(info, "$.teams[0]").alias("first_team"),
        text_leaf(info, "$.teams[1]").alias("second_team"),
        F.when(winner.isNotNull(), F.lit("Result Declared"))
        .when(result == "tie", F.lit("Tie"))
        .when(result == "no result", F.lit("No Result"))
        .otherwise(result).alias("match_result"),
        F.coalesce(winner, F.lit("NA")).alias("winner"),
        text_leaf(info, "$.toss.winner").alias("toss_winner"),
        first_upper(text_leaf(info, "$.toss.decision")).alias("toss_decision"),
        *LINEAGE,
        *(extra or []),
    )


def match_detail_clean(raw: DataFrame) -> DataFrame:
    """The clean match table: headers of documents that carry a match number."""
    return split_not_null(match_header(raw), ["match_type_number"])[0]


def match_rosters(raw: DataFrame, number: int | None = None) -> DataFrame:
    """Each document's unflattened players object and teams array as JSON text."""
    df = raw.select(*DOC_ID, match_number().alias("match_type_number"),
                    json_text("info", "$.players").alias("players"),
                    json_text("info", "$.teams").alias("teams"))
    return df if number is None else df.where(F.col("match_type_number") == number)


def match_countries(raw: DataFrame, number: int | None = None) -> DataFrame:
    """Team names of each match, from the keys of its players object."""
    df = raw.select(*DOC_ID, match_number().alias("match_type_number"), "info")
    if number is not None:
        df = df.where(F.col("match_type_number") == number)
    return flatten_object(df, "info", "$.players", "country", "_v",
                          keep=[*DOC_ID, "match_type_number"]).drop("_v")


def player_rows(raw: DataFrame) -> DataFrame:
    """One row per match, team key and listed name, before the not-null check."""
    df = raw.select(match_number().alias("match_type_number"), "info", *LINEAGE)
    teams = flatten_object(df, "info", "$.players", "_country", "_names",
                           keep=["match_type_number", *LINEAGE])
    names = flatten_array(teams, "_names", "$", "_pos", "_name",
                          keep=["match_type_number", "_country", *LINEAGE])
    return names.select(
        "match_type_number",
        null_tokens(F.col("_country")).alias("country"),
        text_leaf("_name", "$").alias("player_name"),
        *LINEAGE,
    )


def player_clean(raw: DataFrame) -> DataFrame:
    return split_not_null(player_rows(raw), PLAYER_REQUIRED)[0]


def match_innings(raw: DataFrame, number: int | None = None) -> DataFrame:
    """Each document's innings with its 1-based number and batting team."""
    df = raw.select(*DOC_ID, match_number().alias("match_type_number"), "innings")
    if number is not None:
        df = df.where(F.col("match_type_number") == number)
    inn = flatten_array(df, "innings", "$", "innings_number", "_inn",
                        keep=[*DOC_ID, "match_type_number"])
    return inn.select(*DOC_ID, "match_type_number", "innings_number",
                      text_leaf("_inn", "$.team").alias("team_name"))


def _innings_type(runs: str) -> str:
    """The innings of a document with all that is read of a delivery; run counts as ``runs``."""
    delivery = (f"struct<bowler:string,batter:string,non_striker:string,"
                f"runs:struct<batter:{runs},extras:{runs},total:{runs},non_boundary:boolean>,"
                f"extras:map<string,bigint>,"
                f"wickets:array<struct<player_out:string,kind:string,fielders:variant>>>")
    return f"array<struct<team:string,overs:array<struct<over:bigint,deliveries:array<{delivery}>>>>>"


def delivery_elements(raw: DataFrame, extra: list[str | Column] | None = None, runs: str = "bigint") -> DataFrame:
    """One row per delivery element, with the delivery's fields in the struct ``_d``.

    Columns: document lineage, ``match_type_number``, ``innings_number``,
    ``team_name``, ``over``, ``ball_number`` and any ``extra`` columns of the
    document (for example the match type).

    The innings are cast once per document: taking arrays of VARIANT out of it
    level by level would encode every delivery anew at each level.  A value that
    can't be cast is NULL by itself and leaves those around it as they are.
    """
    df = raw.select(*LINEAGE, match_number().alias("match_type_number"), *(extra or []), "innings")
    names = [c for c in df.columns if c != "innings"]
    inn = explode_positions(df, vget("innings", "$", _innings_type(runs)), "innings_number", "_inn", keep=names)
    inn = inn.select(*names, "innings_number", null_tokens(F.col("_inn.team")).alias("team_name"), "_inn.overs")
    names = [*names, "innings_number", "team_name"]
    overs = explode_positions(inn, F.col("overs"), "_over_pos", "_ov", keep=names)
    overs = overs.select(*names, "_ov.over", "_ov.deliveries")
    return explode_positions(overs, F.col("deliveries"), "ball_number", "_d", keep=[*names, "over"])


def ball_columns() -> list[Column]:
    return [null_tokens(F.col(f"_d.{c}")).alias(c) for c in ("bowler", "batter", "non_striker")]


BALL_COLUMNS = [
    "stg_file_name", "stg_file_row_number", "match_type_number", "innings_number", "over",
    "ball_number", "team_name", "bowler", "batter", "non_striker", "batter_runs", "extras_runs",
    "total_runs",
]


def balls_with_doc(raw: DataFrame) -> DataFrame:
    """``balls`` plus the delivery struct ``_d`` and full lineage."""
    d = delivery_elements(raw)
    return d.select(
        *LINEAGE, "match_type_number", "innings_number", "over", "ball_number", "team_name",
        *ball_columns(),
        *[F.col(f"_d.runs.{c}").alias(f"{c}_runs") for c in ("batter", "extras", "total")],
        "_d",
    )


def balls(raw: DataFrame) -> DataFrame:
    """Exactly one row per delivery with its positions and typed run counts."""
    return balls_with_doc(raw).select(*BALL_COLUMNS)


def ball_extras(raw: DataFrame) -> DataFrame:
    """One row per delivery and kind of extras; deliveries without extras keep one row."""
    b = balls_with_doc(raw)
    return b.select(*BALL_COLUMNS, F.explode_outer("_d.extras").alias("extras_type", "extra_runs"))


def _delivery_cross(raw: DataFrame) -> DataFrame:
    """Deliveries expanded by extras kind and by wicket (outer on both)."""
    d = delivery_elements(raw, runs="string")
    base = d.select(
        *LINEAGE, "match_type_number", "team_name", "over", *ball_columns(),
        null_tokens(F.col("_d.runs.batter")).alias("runs"),
        null_tokens(F.col("_d.runs.extras")).alias("extras"),
        null_tokens(F.col("_d.runs.total")).alias("total"),
        F.col("_d.extras").alias("_extras"), F.col("_d.wickets").alias("_wickets"),
    )
    cols = [c for c in base.columns if c not in ("_extras", "_wickets")]
    ex = base.select(*cols, "_wickets", F.explode_outer("_extras").alias("extras_type", "extra_runs"))
    cols = [*cols, "extras_type", "extra_runs"]
    wk = ex.select(*cols, F.explode_outer("_wickets").alias("_w"))
    return wk.select(
        *cols,
        null_tokens(F.col("_w.player_out")).alias("player_out"),
        null_tokens(F.col("_w.kind")).alias("player_out_kind"),
        F.to_json("_w.fielders").alias("player_out_fielders"),
    )


def ball_wickets(raw: DataFrame) -> DataFrame:
    """The trial expansion: overs counted from 1 and no lineage."""
    x = _delivery_cross(raw)
    return x.select(*[(F.col("over") + 1).alias("over") if c == "over" else F.col(c)
                      for c in DELIVERY_CLEAN_COLUMNS if c not in LINEAGE])


def delivery_rows(raw: DataFrame) -> DataFrame:
    """Candidate clean delivery rows (before the not-null check)."""
    return _delivery_cross(raw).select(*DELIVERY_CLEAN_COLUMNS)


def delivery_clean(raw: DataFrame) -> DataFrame:
    """The clean delivery table: one row per delivery, extras kind and wicket."""
    return split_not_null(delivery_rows(raw), DELIVERY_REQUIRED)[0]


def match_officials(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """First match referee, reserve umpire, TV umpire and the two field umpires."""
    o = "$.officials"
    return raw.select(
        *DOC_ID, match_number().alias("match_type_number"), *(extra or []),
        text_leaf("info", f"{o}.match_referees[0]").alias("match_referee"),
        text_leaf("info", f"{o}.reserve_umpires[0]").alias("reserve_umpire"),
        text_leaf("info", f"{o}.tv_umpires[0]").alias("tv_umpire"),
        text_leaf("info", f"{o}.umpires[0]").alias("first_umpire"),
        text_leaf("info", f"{o}.umpires[1]").alias("second_umpire"),
    )


OFFICIAL_ROLES = [
    ("match_referee", "match_referee"), ("reserve_umpire", "reserve_umpire"),
    ("tv_umpire", "tv_umpire"), ("first_umpire", "field_umpire"), ("second_umpire", "field_umpire"),
]


def officials_long(officials: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document and official slot: name and role, NULL names dropped."""
    slots = F.array(*[F.struct(F.col(c).alias("name"), F.lit(role).alias("role"))
                      for c, role in OFFICIAL_ROLES])
    return officials.select(*keep, F.explode(slots).alias("_s")).select(
        *keep, F.col("_s.name").alias("official_name"), F.col("_s.role").alias("role")
    ).where(F.col("official_name").isNotNull())


def match_date_span(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


def raw_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("document_count"))
