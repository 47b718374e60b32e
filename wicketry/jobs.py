"""Entry points: one function per report or table, each taking
``(spark, source_dir)`` where ``source_dir`` is the landing folder holding the
``match_files``, ``match_lines`` and ``venue_registry`` Parquet tables.

Every function returns a DataFrame.  Most only plan it; those that read one
intermediate result from several branches work that out at once.  Parameterised reports take their parameters as keyword
arguments with defaults, so they can be called with the landing folder alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.operators import jsonpaths, uniques
from wicketry.plans import (analytics, clean, corrected, facts, incremental, ledger, names, pipeline, quality,
                            ratings, reports, resources, revisions, scorecards, selections, standings, stats,
                            venues)
from wicketry.plans.context import MatchData
from wicketry.session import cut_lineage, scratch_path, staged_table
from wicketry.sources import landing, rawload
from wicketry.sources.refresh_state import stored_tables
from wicketry.streaming import landing_log, live_totals, milestones

# Match used by the single-match spot checks when none is given.
DEFAULT_MATCH_NUMBER = 3000
DEFAULT_MATCH_TYPE = "T20"
# City used by the venue lookup when none is given: venues without a city.
DEFAULT_CITY = "NA"


def _data(spark: SparkSession, source_dir: str, materialize: bool | str = False) -> MatchData:
    return MatchData(spark, source_dir, materialize=materialize)


# -- landing and raw zone -----------------------------------------------------

def landed_file_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files currently in the landing area with their size and landing time."""
    d = _data(spark, source_dir)
    return landing.file_listing(d.files, d.lines)


def raw_match_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted match documents: three roots as JSON text plus file lineage."""
    return rawload.raw_as_json(_data(spark, source_dir).raw)


def staged_file_preview(spark: SparkSession, source_dir: str, file_path: str | None = None) -> DataFrame:
    """What the raw load would produce for one current file (or all), writing nothing."""
    d = _data(spark, source_dir)
    files, lines = d.files, d.lines
    if file_path is not None:
        files = files.where(F.col("file_path") == file_path)
        lines = lines.where(F.col("file_path") == file_path)
    return rawload.raw_as_json(rawload.accepted_documents(rawload.landed_records(files, lines)))


def raw_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records the raw load skipped, with the reason."""
    return _data(spark, source_dir).rejects


def raw_document_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.raw_count(_data(spark, source_dir).raw)


# -- clean zone ---------------------------------------------------------------

def file_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.file_meta(_data(spark, source_dir).raw)


def match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.match_summary(_data(spark, source_dir).raw)


def match_detail_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).clean


def match_detail_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).latest.select(*corrected.LATEST_COLUMNS)


def match_lookup(spark: SparkSession, source_dir: str, number: int = DEFAULT_MATCH_NUMBER) -> DataFrame:
    return reports.match_lookup(_data(spark, source_dir).clean, number)


def match_rosters(spark: SparkSession, source_dir: str, number: int | None = None) -> DataFrame:
    return clean.match_rosters(_data(spark, source_dir).raw, number)


def match_countries(spark: SparkSession, source_dir: str, number: int | None = None) -> DataFrame:
    return clean.match_countries(_data(spark, source_dir).raw, number)


def player_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).players


def match_innings(spark: SparkSession, source_dir: str, number: int | None = None) -> DataFrame:
    return clean.match_innings(_data(spark, source_dir).raw, number)


def balls(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.balls(_data(spark, source_dir).raw)


def ball_extras(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.ball_extras(_data(spark, source_dir).raw)


def ball_wickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.ball_wickets(_data(spark, source_dir).raw)


def delivery_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).deliveries


def delivery_clean_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).deliveries_corrected


def delivery_extras_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).extras_detail


def delivery_wickets_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).wickets_detail


def match_officials(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).officials


def match_date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.match_date_span(_data(spark, source_dir).clean)


# -- dimensions ---------------------------------------------------------------

def team_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).team_dim


def player_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize="headers").player_dim


def venue_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).venue_dim


def match_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).match_type_dim


def date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).date_dim


def date_dim_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).date_dim_corrected


def referee_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir).referee_dim


# -- facts --------------------------------------------------------------------

def match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="headers")
    return facts.match_keys(d.clean, d.date_dim, d.team_dim, d.match_type_dim, d.venue_dim)


def match_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize=True).match_fact


def match_fact_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize=True).match_fact_corrected


def delivery_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize=True).delivery_enriched


def delivery_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize=True).delivery_fact


def delivery_fact_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _data(spark, source_dir, materialize=True).delivery_fact_corrected


# -- spot checks ------------------------------------------------------------

def batter_runs(spark: SparkSession, source_dir: str, number: int = DEFAULT_MATCH_NUMBER) -> DataFrame:
    return reports.batter_runs(_data(spark, source_dir).deliveries, number)


def batter_runs_corrected(spark: SparkSession, source_dir: str, match_type: str = DEFAULT_MATCH_TYPE,
                          number: int = DEFAULT_MATCH_NUMBER) -> DataFrame:
    return reports.batter_runs_corrected(_data(spark, source_dir).balls_corrected, match_type, number)


def team_totals(spark: SparkSession, source_dir: str, number: int = DEFAULT_MATCH_NUMBER) -> DataFrame:
    return reports.team_totals(_data(spark, source_dir).deliveries, number)


def team_totals_corrected(spark: SparkSession, source_dir: str, match_type: str = DEFAULT_MATCH_TYPE,
                          number: int = DEFAULT_MATCH_NUMBER) -> DataFrame:
    return reports.team_totals_corrected(_data(spark, source_dir).balls_corrected, match_type, number)


def _stored(spark: SparkSession, source_dir: str, warehouse: str | None) -> dict[str, DataFrame]:
    return stored_tables(spark, warehouse or spark.conf.get("spark.sql.warehouse.dir"), source_dir)


def match_fact_lookup(spark: SparkSession, source_dir: str, number: int | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """One match's fact rows (default: the smallest number).

    Read from the stored fact if a refresh of this landing area wrote it under
    ``warehouse`` (default: the session's), else built anew.
    """
    fact = _stored(spark, source_dir, warehouse).get("match_fact")
    if fact is None:
        fact = match_fact(spark, source_dir)
        fact = cut_lineage(fact) if number is None else fact
    return reports.of_match(fact, "match_id", number)


def match_delivery_lookup(spark: SparkSession, source_dir: str, number: int | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """One match's clean delivery rows, stored or built anew as in ``match_fact_lookup``."""
    deliveries = _stored(spark, source_dir, warehouse).get("delivery_clean_table")
    if deliveries is None:
        deliveries = delivery_clean(spark, source_dir)
    return reports.of_match(deliveries, "match_type_number", number)


def stored_match_trace(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows of each match number in the clean and fact tables; shows lost and doubled matches.

    Tables that a refresh of this landing area stored are read, the others built anew.
    """
    stored, d = _stored(spark, source_dir, warehouse), _data(spark, source_dir, materialize="tables")

    def table(name: str, build: str) -> DataFrame:
        return stored[name] if name in stored else getattr(d, build)

    return reports.match_trace({
        "header_rows": (table("match_detail_clean", "clean"), "match_type_number"),
        "player_rows": (table("player_clean_table", "players"), "match_type_number"),
        "delivery_rows": (table("delivery_clean_table", "deliveries"), "match_type_number"),
        "match_fact_rows": (table("match_fact", "match_fact"), "match_id"),
        "delivery_fact_rows": (table("delivery_fact", "delivery_fact"), "match_id"),
    })


def distinct_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_matches(_data(spark, source_dir).deliveries)


def venues_in_city(spark: SparkSession, source_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return reports.venues_in_city(_data(spark, source_dir).venue_dim, city)


def multi_venue_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.multi_venue_cities(_data(spark, source_dir).venue_dim)


# -- innings scorecards -------------------------------------------------------

def batting_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    return scorecards.batting_scorecard(d.balls_corrected, d.wickets_detail)


def bowling_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.bowling_scorecard(_data(spark, source_dir).balls_corrected)


def innings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.innings_totals(_data(spark, source_dir).balls_corrected)


def fall_of_wickets(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    return scorecards.fall_of_wickets(d.balls_corrected, d.wickets_detail)


def partnerships(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.partnerships(_data(spark, source_dir).balls_corrected)


def batting_partnership_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two batters of each partnership and what either contributed."""
    return scorecards.batting_partnership_pairs(_data(spark, source_dir).balls_corrected)


def bowler_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bowler's spells of overs from one end, with runs and wickets."""
    return scorecards.bowler_spells(_data(spark, source_dir).balls_corrected)


def over_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecards.over_progression(_data(spark, source_dir).balls_corrected)


# -- statistics ---------------------------------------------------------------

def player_career_batting(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    bat = scorecards.batting_scorecard(d.balls_corrected, d.wickets_detail)
    return stats.player_career_batting(bat, stats.registry_people(d.latest_raw))


def player_career_bowling(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    return stats.player_career_bowling(scorecards.bowling_scorecard(d.balls_corrected),
                                       stats.registry_people(d.latest_raw))


def player_career_fielding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career catches, stumpings and run-outs per person and match type."""
    return stats.player_career_fielding(_data(spark, source_dir).balls_with_people)


def batter_bowler_matchups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balls, runs, boundaries and dismissals between each batter and bowler."""
    return stats.batter_bowler_matchups(_data(spark, source_dir).balls_with_people)


def competition_net_run_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net run rates per competition, season, match type and team, as league tables rank them."""
    d = _data(spark, source_dir, materialize="latest")
    return stats.competition_net_run_rates(d.latest, scorecards.innings_totals(d.balls_corrected))


def competition_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each competition's league table after every match day."""
    d = _data(spark, source_dir, materialize="latest")
    return standings.competition_standings(d.latest, standings.match_days(d.latest_info),
                                           scorecards.innings_totals(d.balls_corrected))


def player_form_before_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listed player's record before each match, as a forecast of it may know it."""
    d = _data(spark, source_dir, materialize="latest")
    return standings.player_form_before_match(
        d.latest_info, stats.registry_people(d.latest_info),
        scorecards.batting_scorecard(d.balls_corrected, d.wickets_detail),
        scorecards.bowling_scorecard(d.balls_corrected))


def team_results_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.team_results_by_season(_data(spark, source_dir).latest)


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.head_to_head(_data(spark, source_dir).latest)


def venue_scoring_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    return stats.venue_scoring_profile(d.latest, scorecards.innings_totals(d.balls_corrected))


def toss_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.toss_impact(_data(spark, source_dir).latest)


def top_run_scorers_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    bat = scorecards.batting_scorecard(d.balls_corrected, d.wickets_detail)
    return stats.top_run_scorers_by_season(bat, stats.registry_people(d.latest_raw), d.latest)


def competition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.competition_summary(_data(spark, source_dir).latest)


def official_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.official_appearances(_data(spark, source_dir).latest_officials)


def player_of_match_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.player_of_match_awards(_data(spark, source_dir).latest_info)


def extras_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.extras_breakdown(_data(spark, source_dir).balls_corrected)


def dismissal_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.dismissal_kinds(_data(spark, source_dir).wickets_detail)


def powerplay_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.powerplay_scoring(_data(spark, source_dir).balls_corrected)


def result_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.result_margins(_data(spark, source_dir).latest_info)


# -- data quality -------------------------------------------------------------

def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(_data(spark, source_dir, materialize=True).raw)


def _compat_tables(d: MatchData) -> dict[str, DataFrame]:
    return {
        "match_detail_clean": d.clean, "player_clean_table": d.players, "delivery_clean_table": d.deliveries,
        "date_dim": d.date_dim, "referee_dim": d.referee_dim, "team_dim": d.team_dim,
        "player_dim": d.player_dim, "venue_dim": d.venue_dim, "match_type_dim": d.match_type_dim,
        "match_fact": d.match_fact, "delivery_fact": d.delivery_fact,
    }


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_key_violations(_compat_tables(_data(spark, source_dir, materialize=True)))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _compat_tables(_data(spark, source_dir, materialize="tables"))
    # Both facts hold several references, each checked by itself: joined once.
    facts_once = {name: staged_table(tables[name], name) for name in ("match_fact", "delivery_fact")}
    return quality.foreign_key_violations(tables | facts_once)


def bounds_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="tables")
    return quality.bounds_violations(d.date_dim, d.match_fact, d.delivery_fact)


def scorecard_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.scorecard_consistency(clean.balls_with_doc(_data(spark, source_dir).raw))


def roster_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize=True)
    return quality.roster_consistency(d.raw, clean.balls_with_doc(d.raw))


def player_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.player_identity_conflicts(_data(spark, source_dir, materialize="headers").raw)


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_documents(_data(spark, source_dir).raw)


def revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.revision_history(_data(spark, source_dir).raw)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrivals(_data(spark, source_dir).raw)


def minimal_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of the two match header tables."""
    d = _data(spark, source_dir, materialize="headers")
    tables = {"match_detail_clean": d.clean, "match_detail_latest": d.latest.select(*corrected.LATEST_COLUMNS)}
    found = [(name, ",".join(key), len(key)) for name, df in tables.items()
             for key in uniques.minimal_keys(staged_table(df, name))]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count bigint")


def undeclared_references(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Text and date columns of the refreshed tables whose values all occur in another column.

    Tables that a refresh of this landing area stored are read; otherwise those that it would write.
    """
    tables = _stored(spark, source_dir, warehouse)
    if not tables:
        d = _data(spark, source_dir, materialize="tables")
        # The deliveries and dimensions are stored already.
        tables = _compat_tables(d) | {"match_raw_table": d.raw}
        tables |= {name: staged_table(tables[name], name) for name in (
            "match_detail_clean", "player_clean_table", "match_fact", "delivery_fact")}
        refused = {r.table_name for r in quality.bounds_violations(
            *[tables[t] for t in ("date_dim", "match_fact", "delivery_fact")]).collect()}
        # Without a calendar no facts are built.
        refused |= {"match_fact", "delivery_fact"} if "date_dim" in refused else set()
        tables = {name: df for name, df in tables.items() if name not in refused}
    return uniques.included_columns(tables, skip=("player_out_fielders",))


# -- venue reference feed -----------------------------------------------------

def venue_registry_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return venues.registry_latest(_data(spark, source_dir).venues)


def venue_enrichment_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The venue dimension with descriptive columns from the latest registry records.

    With ``warehouse`` (holding a refreshed consumption zone) the stored
    venue dimension is updated in place and returned.
    """
    d = _data(spark, source_dir)
    if warehouse is not None:
        return venues.enrich_stored_venue_dim(spark, warehouse, d.venues)
    return venues.venue_enrichment(d.venue_dim, venues.registry_latest(d.venues))


def venue_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir)
    return venues.venue_reconciliation(d.clean, venues.registry_latest(d.venues))


def match_venue_at_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each match with the venue registry record that was in force on its day."""
    d = _data(spark, source_dir)
    return venues.match_venue_at_date(d.latest, d.venues)


def venue_dim_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store and return each venue's periods of unchanged registry details."""
    target = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return venues.store_venue_history(spark, target, _data(spark, source_dir).venues)


# -- document structure -------------------------------------------------------

def json_leaf_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _data(spark, source_dir).raw
    return jsonpaths.leaf_paths(raw, {"meta": "$.meta", "info": "$.info", "innings": "$.innings"},
                                keep=["stg_file_name", "stg_file_row_number"])


def json_path_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    leaves = json_leaf_paths(spark, source_dir)
    g = leaves.select(jsonpaths.generic_path(F.col("path")).alias("generic_path"), "type",
                      "stg_file_name", "stg_file_row_number")
    return g.groupBy("generic_path", "type").agg(
        F.count_distinct("stg_file_name", "stg_file_row_number").alias("documents"),
        F.count(F.lit(1)).alias("occurrences"))


def document_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest parts in which each further document of a match differs from the one before."""
    d = _data(spark, source_dir)
    return revisions.document_revision_changes(d.files, d.lines)


# -- estimates, ratings and models --------------------------------------------

def approx_distinct_players_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir, materialize="latest")
    return analytics.approx_distinct_players(d.deliveries_corrected, d.latest)


def innings_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.innings_total_quantiles(scorecards.innings_totals(_data(spark, source_dir).balls_corrected))


def team_elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.team_elo_ratings(spark, _data(spark, source_dir).latest)


def match_winner_model(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _data(spark, source_dir)
    return analytics.match_winner_model(d.latest, scorecards.innings_totals(d.balls_corrected))


def innings_total_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """After each over of a limited-overs first innings: the total to expect."""
    d = _data(spark, source_dir)
    return analytics.innings_total_forecast(d.latest, scorecards.over_progression(d.balls_corrected))


def innings_resource_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs to expect in a limited-overs innings for the overs and wickets left."""
    d = _data(spark, source_dir, materialize="latest")
    return resources.innings_resource_table(d.latest, scorecards.over_progression(d.balls_corrected))


def player_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batters and bowlers by runs per 100 balls, allowing for the opponents they faced."""
    return ratings.player_strength(_data(spark, source_dir).balls_with_people)


def balanced_delivery_sample(spark: SparkSession, source_dir: str, per_group: int = 500, seed: int = 1) -> DataFrame:
    """Equally many balls of every outcome, with weights."""
    return selections.balanced_delivery_sample(_data(spark, source_dir).balls_corrected, per_group, seed)


def best_innings_skyline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The innings that no other beats on runs, strike rate and boundaries together."""
    return selections.best_innings_skyline(batting_scorecard(spark, source_dir))


def player_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's listed names with the person they stand for, told by spelling and shared lists alone."""
    listed = stats.rosters(_data(spark, source_dir).raw, clean.DOC_ID)
    persons = names.resolve_persons(listed.select(
        F.col("team_name").alias("side"), F.struct(*clean.DOC_ID).alias("list_id"), "player_name"))
    return persons.withColumnRenamed("side", "team_name")


def player_name_resolution_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of spellings on one club's team sheets that name the same person."""
    sheets = landing.read_table(spark, source_dir, landing.TEAM_SHEETS)
    pairs = names.same_person_pairs(sheets.select(
        F.col("club_id").alias("side"), F.col("sheet_id").alias("list_id"), "player_name"))
    return pairs.withColumnRenamed("side", "club_id")


# -- pipeline -----------------------------------------------------------------

def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                 corrected_mode: bool = False) -> DataFrame:
    """Rebuild the raw, clean and consumption zones; one row per written table.

    Tables are written under ``warehouse`` (default: the session's
    ``spark.sql.warehouse.dir``), one database folder per zone.
    """
    target = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return pipeline.full_refresh(spark, source_dir, target, corrected_mode)


# -- incremental and streaming loads ------------------------------------------

def incremental_raw_load(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landing tables into the landing log; return the raw table it implies.

    ``state_dir`` holds the log and the stream progress; rerunning with the
    same folder resumes where the last run stopped.  Without one, a fresh
    folder under the shared checkpoint folder is used.
    """
    state = state_dir or scratch_path(spark, "incremental-raw")
    landing_log.ingest(spark, source_dir, state)
    return rawload.raw_as_json(landing_log.raw_from_log(spark, state))


def landing_volume_by_hour(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landing tables; files, documents, rejects and bytes per landing hour."""
    state = state_dir or scratch_path(spark, "landing-volume")
    landing_log.ingest(spark, source_dir, state)
    return landing_log.volume_by_hour(spark, state)


def live_team_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream landed documents; runs and wickets per match and team of the winning document."""
    state = state_dir or scratch_path(spark, "live-totals")
    table = live_totals.run_live_totals(spark, source_dir, state)
    return live_totals.live_totals_table(spark, table)


def batting_milestones_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream landed documents; each fifty, hundred and further multiple of 50 once."""
    state = state_dir or scratch_path(spark, "milestones")
    milestones.announce_milestones(spark, source_dir, state)
    return milestones.announced_milestones(spark, state)


# -- batch-by-batch maintenance -----------------------------------------------

def match_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                 batches: int = 3) -> DataFrame:
    """Apply the landing area in ``batches`` batches by landing time; the stored latest matches."""
    d = _data(spark, source_dir)
    state = state_dir or scratch_path(spark, "match-upsert")
    for files, lines in incremental.landing_batches(d.files, d.lines,
                                                    incremental.landing_cuts(d.files, d.lines, batches)):
        incremental.apply_match_batch(spark, state, files, lines)
    return incremental.stored_latest(spark, state)


def incremental_star_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             batches: int = 3) -> DataFrame:
    """Grow the dimensions over ``batches`` landing-time batches; every member and its id."""
    d = _data(spark, source_dir)
    state = state_dir or scratch_path(spark, "star-refresh")
    for files, lines in incremental.landing_batches(d.files, d.lines,
                                                    incremental.landing_cuts(d.files, d.lines, batches)):
        incremental.apply_dimension_batch(spark, state, files, lines)
    return incremental.dimension_members(spark, state)


def match_fact_deltas(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      batches: int = 3) -> DataFrame:
    """Ledger of what each landing changed in every side's scorecard, kept over ``batches`` batches."""
    d = _data(spark, source_dir)
    state = state_dir or scratch_path(spark, "scorecard-ledger")
    for files, lines in incremental.landing_batches(d.files, d.lines,
                                                    incremental.landing_cuts(d.files, d.lines, batches)):
        ledger.apply_ledger_batch(spark, state, files, lines)
    return ledger.stored_ledger(spark, state)
