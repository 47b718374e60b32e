"""Zones and tables: declared schemas, creation and whole-table replacement.

Tables are Parquet folders registered in the session catalog under one
database per zone.  A table is replaced by overwriting its folder, so a rerun
(or a rerun after a failure part-way) leaves exactly one copy of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.session import ROW_GROUPS

ZONES = {"raw": "cricket_raw", "clean": "cricket_clean", "consumption": "cricket_consumption"}


@dataclass(frozen=True)
class TableSpec:
    name: str
    zone: str
    columns: list[tuple[str, str]]
    comment: str

    @property
    def qualified(self) -> str:
        return f"{ZONES[self.zone]}.{self.name}"

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def zone_location(warehouse: str, zone: str) -> str:
    return f"{warehouse.rstrip('/')}/{ZONES[zone]}.db"


def table_location(warehouse: str, spec: TableSpec) -> str:
    return f"{zone_location(warehouse, spec.zone)}/{spec.name}"


def ensure_zones(spark: SparkSession, warehouse: str) -> None:
    """Create the raw, clean and consumption databases if they are absent."""
    for zone, db in ZONES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{zone_location(warehouse, zone)}'")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns, cast to the declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def replace_table(spark: SparkSession, df: DataFrame, spec: TableSpec, warehouse: str) -> DataFrame:
    """Create the table if needed (declared types and comment), then replace its rows.

    Returns the stored table, read back, for the next step to build on.
    """
    path = table_location(warehouse, spec)
    conform(df, spec).write.mode("overwrite").options(**ROW_GROUPS).parquet(path)
    comment = spec.comment.replace("'", "\\'")
    # Dropping an external table removes only its catalog entry, never its files.
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified}")
    spark.sql(f"CREATE TABLE {spec.qualified} ({spec.ddl_columns()}) USING parquet "
              f"COMMENT '{comment}' LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {spec.qualified}")
    return spark.read.parquet(path)


LINEAGE_COLUMNS = [("stg_file_name", "string"), ("stg_file_row_number", "bigint"),
                   ("stg_file_hashkey", "string"), ("stg_modified_ts", "timestamp")]


def _spec(name, zone, cols, comment):
    return TableSpec(name, zone, cols, comment)


SPECS = {
    "match_raw_table": _spec("match_raw_table", "raw", [
        ("meta", "variant"), ("info", "variant"), ("innings", "variant"), *LINEAGE_COLUMNS],
        "One row per accepted landed match document with its file lineage"),
    "match_raw_rejects": _spec("match_raw_rejects", "raw", [
        ("stg_file_name", "string"), ("stg_file_row_number", "bigint"), ("reason", "string"),
        ("stg_modified_ts", "timestamp")], "Landed records the raw load skipped"),
    "match_detail_clean": _spec("match_detail_clean", "clean", [
        ("match_type_number", "bigint"), ("event_name", "string"), ("match_stage", "string"),
        ("event_date", "date"), ("event_year", "bigint"), ("event_month", "bigint"), ("event_day", "bigint"),
        *[(c, "string") for c in ["match_type", "season", "team_type", "overs", "city", "venue", "gender",
                                  "first_team", "second_team", "match_result", "winner", "toss_winner",
                                  "toss_decision"]], *LINEAGE_COLUMNS],
        "Match header, one row per raw document with a match number"),
    "player_clean_table": _spec("player_clean_table", "clean", [
        ("match_type_number", "bigint"), ("country", "string"), ("player_name", "string"), *LINEAGE_COLUMNS],
        "Listed players per match and team"),
    "delivery_clean_table": _spec("delivery_clean_table", "clean", [
        ("match_type_number", "bigint"), ("team_name", "string"), ("over", "bigint"), ("bowler", "string"),
        ("batter", "string"), ("non_striker", "string"), ("runs", "string"), ("extras", "string"),
        ("total", "string"), ("extras_type", "string"), ("extra_runs", "bigint"), ("player_out", "string"),
        ("player_out_kind", "string"), ("player_out_fielders", "string"), *LINEAGE_COLUMNS],
        "Deliveries expanded by extras kind and wicket"),
    "team_dim": _spec("team_dim", "consumption", [("team_id", "bigint"), ("team_name", "string")],
                      "Teams"),
    "player_dim": _spec("player_dim", "consumption", [
        ("player_id", "bigint"), ("team_id", "bigint"), ("player_name", "string")], "Players per team"),
    "venue_dim": _spec("venue_dim", "consumption", [
        ("venue_id", "bigint"), ("venue_name", "string"), ("city", "string"), ("state", "string"),
        ("country", "string"), ("capacity", "bigint"), ("pitch", "string"), ("flood_light", "boolean"),
        ("established_dt", "date"), ("playing_are", "string"), ("other_sports", "string"),
        ("curator", "string"), ("lattitude", "decimal(10,6)"), ("longitude", "decimal(10,6)")], "Venues"),
    "match_type_dim": _spec("match_type_dim", "consumption", [
        ("match_type_id", "bigint"), ("match_type", "string")], "Match types"),
    "date_dim": _spec("date_dim", "consumption", [
        ("date_id", "bigint"), ("full_dt", "date"), *[(c, "bigint") for c in [
            "day", "month", "year", "quarter", "dayofweek", "dayofmonth", "dayofyear"]],
        ("dayofweekname", "string"), ("isweekend", "boolean")], "Calendar of match dates"),
    "referee_dim": _spec("referee_dim", "consumption", [
        ("referee_id", "bigint"), ("referee_name", "string"), ("referee_type", "string")], "Match officials"),
}
