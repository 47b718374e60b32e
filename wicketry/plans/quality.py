"""Data-quality reports: declared constraints and consistency of the documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, int_leaf, text_leaf
from wicketry.operators import checks
from wicketry.plans import clean
from wicketry.plans.stats import rosters
from wicketry.sources.rawload import RAW_COLUMNS

DOC = ["stg_file_name", "stg_file_row_number"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violations(raw: DataFrame) -> DataFrame:
    """NULL counts of every declared NOT NULL column of the raw and clean tables."""
    return _union([
        checks.not_null_counts(raw, "match_raw_table", RAW_COLUMNS),
        checks.not_null_counts(clean.match_header(raw), "match_detail_clean", ["match_type_number"]),
        checks.not_null_counts(clean.player_rows(raw), "player_clean_table", clean.PLAYER_REQUIRED),
        checks.not_null_counts(clean.delivery_rows(raw), "delivery_clean_table", clean.DELIVERY_REQUIRED),
    ])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    keys = {
        "match_detail_clean": "match_type_number", "date_dim": "date_id", "referee_dim": "referee_id",
        "team_dim": "team_id", "player_dim": "player_id", "venue_dim": "venue_id",
        "match_type_dim": "match_type_id", "match_fact": "match_id",
    }
    return _union([checks.primary_key_violations(tables[t], t, k) for t, k in keys.items()])


FOREIGN_KEYS = [
    ("player_clean_table", "match_type_number", "match_detail_clean", "match_type_number"),
    ("delivery_clean_table", "match_type_number", "match_detail_clean", "match_type_number"),
    ("player_dim", "team_id", "team_dim", "team_id"),
    ("match_fact", "date_id", "date_dim", "date_id"),
    ("match_fact", "referee_id", "referee_dim", "referee_id"),
    ("match_fact", "team_a_id", "team_dim", "team_id"),
    ("match_fact", "team_b_id", "team_dim", "team_id"),
    ("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_team_id", "team_dim", "team_id"),
    ("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ("match_fact", "venue_id", "venue_dim", "venue_id"),
    ("delivery_fact", "match_id", "match_fact", "match_id"),
    ("delivery_fact", "team_id", "team_dim", "team_id"),
    ("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ("delivery_fact", "batter_id", "player_dim", "player_id"),
    ("delivery_fact", "non_striker_id", "player_dim", "player_id"),
]


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        checks.foreign_key_violations(tables[child], ccol, tables[parent], pcol, f"{child}.{ccol}")
        for child, ccol, parent, pcol in FOREIGN_KEYS])


def _match_fact_digits() -> dict[str, int]:
    bounds = {"total_overs": 3, "balls_per_over": 1}
    for x in ("a", "b"):
        bounds[f"overs_played_by_team_{x}"] = 2
        bounds[f"wicket_lost_by_team_{x}"] = 2
        for m in ["bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes", "total_score"]:
            bounds[f"{m}_by_team_{x}"] = 3
    return bounds


MATCH_FACT_DIGITS = _match_fact_digits()
DELIVERY_FACT_LENGTHS = {"extra_type": 255, "player_out": 255, "player_out_kind": 255}
DATE_DIM_LENGTHS = {"dayofweekname": 3}


def bounds_violations(date_dim: DataFrame, match_fact: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    return _union([
        checks.length_bound_violations(date_dim, "date_dim", DATE_DIM_LENGTHS),
        checks.digit_bound_violations(match_fact, "match_fact", MATCH_FACT_DIGITS),
        checks.length_bound_violations(delivery_fact, "delivery_fact", DELIVERY_FACT_LENGTHS),
    ])


def scorecard_consistency(balls_with_doc: DataFrame) -> DataFrame:
    """Deliveries whose run counts disagree with each other or with their extras."""
    key = [*DOC, "innings_number", "over", "ball_number"]
    values = F.coalesce(F.map_values("_d.extras"), F.array().cast("array<bigint>"))
    extras_sum = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))
    b, e, t = F.col("batter_runs"), F.col("extras_runs"), F.col("total_runs")
    rules = F.array(
        F.when(t != b + e, F.lit("total_mismatch")),
        F.when(e != extras_sum, F.lit("extras_mismatch")),
        F.when(b.isNull() | e.isNull() | t.isNull(), F.lit("missing_runs")),
    )
    return balls_with_doc.select(*key, F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())


def roster_consistency(raw: DataFrame, balls_with_doc: DataFrame) -> DataFrame:
    """Players in deliveries who are not listed for their side.

    A player's balls are counted per document first, so what is joined grows with
    the players in the documents and not with their deliveries.
    """
    teams = raw.select(*DOC, text_leaf("info", "$.teams[0]").alias("_t0"),
                       text_leaf("info", "$.teams[1]").alias("_t1"))
    counted = balls_with_doc.select(*DOC, "team_name", F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("player_name")) for r in ("batter", "non_striker", "bowler")
    ])).alias("_r")).select(*DOC, "team_name", "_r.role", "_r.player_name").where(
        F.col("player_name").isNotNull()).groupBy(*DOC, "team_name", "role", "player_name").agg(
        F.count(F.lit(1)).alias("_balls"))
    other = (F.when(F.col("team_name") == F.col("_t0"), F.col("_t1"))
             .when(F.col("team_name") == F.col("_t1"), F.col("_t0")))
    side = F.when(F.col("role") == "bowler", other).otherwise(F.col("team_name"))
    roles = counted.join(teams, DOC).select(*DOC, "role", "player_name", side.alias("side"), "_balls")
    listed = rosters(raw, DOC).select(*DOC, F.col("team_name").alias("side"), "player_name").distinct()
    unlisted = roles.join(listed, [*DOC, "side", "player_name"], "left_anti")
    return unlisted.groupBy(*DOC, "role", "player_name").agg(F.sum("_balls").alias("ball_count"))


def player_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Listed names that carry more than one registry person id across documents."""
    listed = rosters(raw, DOC)
    people = raw.select(*DOC, "info")
    from wicketry.operators.flatten import flatten_object
    ids = flatten_object(people, "info", "$.registry.people", "player_name", "_id", keep=DOC).select(
        *DOC, "player_name", text_leaf("_id", "$").alias("person_id")).where(F.col("person_id").isNotNull())
    named = ids.join(listed.select(*DOC, "player_name").distinct(), [*DOC, "player_name"], "left_semi")
    conflicts = named.groupBy("player_name").agg(F.count_distinct("person_id").alias("id_count")).where(
        F.col("id_count") > 1)
    teams = listed.groupBy("player_name").agg(
        F.array_sort(F.collect_set("team_name")).alias("teams"),
        F.count_distinct(*DOC).alias("documents"))
    return conflicts.join(teams, "player_name").select("player_name", "id_count", "teams", "documents")


def duplicate_documents(raw: DataFrame) -> DataFrame:
    """Groups of documents equal as JSON values, landed two or more times.

    Variant objects keep their keys sorted, so the JSON text of the three
    roots is a canonical form; documents are grouped on a SHA-256 of it, so
    the shuffle carries a fixed-size key rather than the documents.
    """
    canon = F.sha2(F.concat_ws("\u0001", F.to_json("meta"), F.to_json("info"), F.to_json("innings")), 256)
    g = raw.select(
        canon.alias("_k"), text_leaf("info", "$.match_type").alias("match_type"),
        int_leaf("info", "$.match_type_number").alias("match_type_number"),
        int_leaf("meta", "$.revision").alias("revision"), "stg_modified_ts", "stg_file_name")
    agg = g.groupBy("_k").agg(
        F.first("match_type").alias("match_type"), F.first("match_type_number").alias("match_type_number"),
        F.first("revision").alias("revision"), F.count(F.lit(1)).alias("copies"),
        F.min("stg_modified_ts").alias("first_landed"), F.max("stg_modified_ts").alias("last_landed"),
        F.count_distinct("stg_file_name").alias("file_count"))
    return agg.where(F.col("copies") > 1).drop("_k")


def revision_history(raw: DataFrame) -> DataFrame:
    h = clean.match_header(raw.withColumn("revision", int_leaf("meta", "$.revision")), extra=["revision"])
    h = h.where(F.col("match_type_number").isNotNull() & F.col("match_type").isNotNull())
    return h.groupBy("match_type", "match_type_number").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("revision").alias("revisions"),
        F.max("revision").alias("latest_revision"), F.min("stg_modified_ts").alias("first_landed"),
        F.max("stg_modified_ts").alias("last_landed"))


def last_match_date() -> Column:
    """The greatest valid date in a document's ``info.dates``."""
    dates = F.transform(F.coalesce(as_array("info", "$.dates"), F.array().cast("array<variant>")),
                        lambda d: F.try_to_date(text_leaf(d, "$")))
    return F.array_max(F.filter(dates, lambda d: d.isNotNull()))


def late_arrivals(raw: DataFrame, days: int = 30) -> DataFrame:
    """Documents landed more than ``days`` after the match's last day (UTC dates)."""
    r = raw.select(*DOC, text_leaf("info", "$.match_type").alias("match_type"),
                   int_leaf("info", "$.match_type_number").alias("match_type_number"),
                   last_match_date().alias("last_match_date"), "stg_modified_ts")
    r = r.withColumn("lag_days", F.datediff(F.to_date("stg_modified_ts"), "last_match_date").cast("bigint"))
    return r.where(F.col("last_match_date").isNotNull() & (F.col("lag_days") > days))
