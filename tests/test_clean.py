import datetime as dt

from pyspark.sql import functions as F

from wicketry import jobs


def _by_number(df):
    return {r.match_type_number: r for r in df.collect()}


def test_match_header_rules(spark, edge_dir):
    clean = _by_number(jobs.match_detail_clean(spark, edge_dir).where(F.col("match_type_number") > 9000))
    assert [clean[n].match_stage for n in range(9001, 9006)] == ["1", "Final", "NA", "NA", "NA"]
    assert [clean[n].match_result for n in range(9001, 9006)] == [
        "Result Declared", "Result Declared", "Tie", "Result Declared", "No Result"]
    assert [clean[n].winner for n in range(9001, 9006)] == ["Avon", "Cole", "NA", "Avon", "NA"]
    assert clean[9004].city is None
    assert clean[9001].toss_decision == "Bat" and clean[9002].toss_decision == "Field"
    assert clean[9002].season == "2024"


def test_players_and_deliveries(spark, edge_dir):
    edge = F.col("match_type_number") > 9000
    assert jobs.player_clean(spark, edge_dir).where(edge).count() == 14
    assert jobs.delivery_clean(spark, edge_dir).where(edge).count() == 12
    assert jobs.delivery_clean_corrected(spark, edge_dir).where(edge).count() == 10
    assert jobs.balls(spark, edge_dir).where(edge).count() == 10
    assert jobs.ball_extras(spark, edge_dir).where(edge).count() == 11


def test_dimensions(spark, edge_dir):
    assert [r.team_name for r in jobs.team_dim(spark, edge_dir).orderBy("team_id").collect()] == [
        "Avon", "Brent", "Cole"]
    assert jobs.player_dim(spark, edge_dir).count() == 6
    assert jobs.venue_dim(spark, edge_dir).count() == 4
    assert jobs.match_type_dim(spark, edge_dir).count() == 2
    assert jobs.referee_dim(spark, edge_dir).count() == 5
    dates = jobs.date_dim(spark, edge_dir)
    assert sorted(r.date_id for r in dates.collect()) == list(range(1, 8))
    cal = {r.full_dt: r for r in jobs.date_dim_corrected(spark, edge_dir).collect()}
    sat = cal[dt.date(2024, 1, 6)]
    assert (sat.dayofweek, sat.dayofweekname, sat.isweekend) == (6, "Sat", True)
    sun = cal[dt.date(2024, 4, 7)]
    assert (sun.dayofweek, sun.dayofyear, sun.quarter) == (7, 98, 2)


def test_multi_venue_cities(spark, edge_dir):
    rows = jobs.multi_venue_cities(spark, edge_dir).collect()
    assert [(r.city, r.venue_count) for r in rows] == [("Bengaluru", 2)]
