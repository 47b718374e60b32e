"""The full refresh: landing area -> raw -> clean -> consumption, in order.

Each zone is written once and the next zone is built from the stored
tables, so every landed document is parsed exactly once per refresh.
Before each write the declared NOT NULL columns are checked (offending
rows go to a quarantine table) and, in the consumption zone, the declared
sizes; a table that fails its check is not written, and later zones are not
built when an earlier zone is blocked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.operators import checks
from wicketry.plans import clean, corrected, facts, quality, star
from wicketry.session import apply_recommended_conf, staged_table
from wicketry.sources import landing, rawload
from wicketry.sources.refresh_state import landed_fingerprint, record_refresh
from wicketry.sources.tables import SPECS, TableSpec, ensure_zones, replace_table


def _spec_of(name: str, zone: str, df: DataFrame, comment: str) -> TableSpec:
    return TableSpec(name, zone, [(f.name, f.dataType.simpleString()) for f in df.schema.fields], comment)


class Refresh:
    """One refresh run: writes tables and records (table, rows) as it goes."""

    def __init__(self, spark: SparkSession, warehouse: str, source_dir: str, corrected_mode: bool):
        self.spark = spark
        self.warehouse = warehouse
        self.corrected_mode = corrected_mode
        self.landed = landed_fingerprint(spark, source_dir)
        self.written: list[tuple[str, int]] = []
        self.blocked: list[str] = []

    def write(self, df: DataFrame, spec: TableSpec, report_as: str | None = None) -> DataFrame:
        stored = replace_table(self.spark, df, spec, self.warehouse)
        self.written.append((report_as or spec.name, stored.count()))
        return stored

    def write_checked_not_null(self, candidates: DataFrame, spec: TableSpec, required: list[str]) -> DataFrame:
        """Quarantine rows with a NULL required column, then write the rest.

        The candidates are worked out once and split from a staged copy.
        """
        good, bad = checks.split_not_null(staged_table(candidates, spec.name), required)
        return self.write_split(good, bad, spec)

    def write_split(self, good: DataFrame, bad: DataFrame, spec: TableSpec) -> DataFrame:
        """Write ``good`` to the table and ``bad`` to its quarantine."""
        quarantine = _spec_of(f"{spec.name}_quarantine", spec.zone, bad,
                              f"Rows held back from {spec.name}: a required column is NULL")
        replace_table(self.spark, bad, quarantine, self.warehouse)
        return self.write(good, spec)

    def write_checked_bounds(self, df: DataFrame, spec: TableSpec, violations) -> DataFrame | None:
        """Write unless a value exceeds its declared size; return None when refused.

        The rows are worked out once and both checked and written from a staged copy.
        """
        staged = staged_table(df, spec.name)
        if violations(staged).limit(1).count() > 0:
            self.blocked.append(spec.name)
            return None
        return self.write(staged, spec)

    def write_checked_keys(self, df: DataFrame, spec: TableSpec, key: str, required: list[str],
                           parents: list[tuple[str, DataFrame, str]] = ()) -> DataFrame | None:
        """Write a dimension or fact after checking its key and references.

        Blocks when the key repeats or is NULL, a required column is NULL, or
        a reference has no parent row; the table is then not written.
        """
        staged = df.checkpoint(eager=True)
        problems = [checks.primary_key_violations(staged, spec.name, key)]
        nulls = checks.not_null_counts(staged, spec.name, required).where("blocks")
        orphans = [checks.foreign_key_violations(staged, col, parent, pcol, f"{spec.name}.{col}")
                   for col, parent, pcol in parents]
        blocked = any(p.limit(1).count() > 0 for p in [*problems, nulls, *orphans])
        if blocked:
            self.blocked.append(spec.name)
            return None
        return self.write(staged, spec)

    def report(self) -> DataFrame:
        """Record what this run stored, so that no earlier run's table passes for it."""
        record_refresh(self.spark, self.warehouse, [name for name, _ in self.written], self.corrected_mode, self.landed)
        return self.spark.createDataFrame(self.written, "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str, corrected_mode: bool = False) -> DataFrame:
    apply_recommended_conf(spark)
    ensure_zones(spark, warehouse)
    run = Refresh(spark, warehouse, source_dir, corrected_mode)
    files = landing.read_table(spark, source_dir, landing.MATCH_FILES)
    lines = landing.read_table(spark, source_dir, landing.MATCH_LINES)

    # Raw zone: parse once, store documents and rejects.
    records = staged_table(rawload.landed_records(files, lines), "landed-records")
    good, bad = checks.split_not_null(rawload.accepted_documents(records), rawload.RAW_COLUMNS)
    raw = run.write_split(good, bad, SPECS["match_raw_table"])
    replace_table(spark, rawload.rejected_records(records), SPECS["match_raw_rejects"], warehouse)

    # Clean zone, from the stored raw table.
    matches = run.write_checked_not_null(clean.match_header(raw), SPECS["match_detail_clean"],
                                         ["match_type_number"])
    players = run.write_checked_not_null(clean.player_rows(raw), SPECS["player_clean_table"],
                                         clean.PLAYER_REQUIRED)
    if corrected_mode:
        latest = corrected.match_detail_latest(raw)
        latest_raw = corrected.latest_documents(raw)
        balls = corrected.corrected_balls(latest_raw)
        dc = corrected.delivery_clean_corrected(balls)
        deliveries = run.write(dc, _spec_of("delivery_clean_table", "clean", dc,
                                            "One row per ball of each match's latest document"))
    else:
        deliveries = run.write_checked_not_null(clean.delivery_rows(raw), SPECS["delivery_clean_table"],
                                                clean.DELIVERY_REQUIRED)
    # Deliveries whose match number has no clean header are reported, not blocked.
    orphans = checks.foreign_key_violations(deliveries, "match_type_number", matches, "match_type_number",
                                            "delivery_clean_table.match_type_number")
    replace_table(spark, orphans, _spec_of("delivery_clean_table_orphans", "clean", orphans,
                                           "Delivery match numbers without a clean match row"), warehouse)

    # Consumption zone, from the stored clean tables.
    teams = run.write_checked_keys(star.team_dim(matches), SPECS["team_dim"], "team_id", ["team_name"])
    if teams is None:
        return run.report()
    player_dim = run.write_checked_keys(star.player_dim(players, teams), SPECS["player_dim"], "player_id",
                                        ["team_id", "player_name"], [("team_id", teams, "team_id")])
    if player_dim is None:
        return run.report()
    venues = run.write(star.venue_dim(matches), SPECS["venue_dim"])
    types = run.write(star.match_type_dim(matches), SPECS["match_type_dim"])
    officials = clean.match_officials(raw)
    referees = run.write(star.referee_dim(officials), SPECS["referee_dim"])
    if corrected_mode:
        dates = run.write(star.date_dim_corrected(latest), SPECS["date_dim"])
        mf = facts.match_fact_corrected(latest, balls, dates, teams, types, venues, referees,
                                        corrected.latest_officials(latest_raw))
        mf_spec = _spec_of("match_fact", "consumption", mf, "One scorecard row per match")
        keyed = mf.withColumn("_match_key", F.concat_ws(":", "match_type", F.col("match_id").cast("string")))
        run.write_checked_keys(keyed, mf_spec, "_match_key", ["match_id"], [
            ("date_id", dates, "date_id"), ("team_a_id", teams, "team_id"), ("team_b_id", teams, "team_id"),
            ("match_type_id", types, "match_type_id"), ("venue_id", venues, "venue_id"),
            ("referee_id", referees, "referee_id"), ("winner_team_id", teams, "team_id"),
            ("toss_winner_team_id", teams, "team_id")])
        df = facts.delivery_fact_corrected(balls, teams, player_dim)
        run.write(df, _spec_of("delivery_fact", "consumption", df, "One row per ball"))
    else:
        dd = star.date_dim(matches)
        dates = run.write_checked_bounds(
            dd, SPECS["date_dim"], lambda x: checks.length_bound_violations(x, "date_dim", quality.DATE_DIM_LENGTHS))
        if dates is None:
            return run.report()
        mf = facts.match_fact(matches, deliveries, dates, teams, types, venues)
        run.write_checked_bounds(
            mf, _spec_of("match_fact", "consumption", mf, "Scorecard per match and side"),
            lambda x: checks.digit_bound_violations(x, "match_fact", quality.MATCH_FACT_DIGITS))
        df = facts.delivery_fact(facts.delivery_enriched(deliveries, teams, player_dim))
        run.write_checked_bounds(
            df, _spec_of("delivery_fact", "consumption", df, "Deliveries with team and player ids"),
            lambda x: checks.length_bound_violations(x, "delivery_fact", quality.DELIVERY_FACT_LENGTHS))
    return run.report()
