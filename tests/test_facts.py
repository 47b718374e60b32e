from pyspark.sql import functions as F

from wicketry import jobs

EDGE = "match_id > 9000"
SIDE = ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes",
        "total_score", "wicket_lost"]


def _side(row, x):
    return [row[f"{m}_by_team_{x}"] for m in SIDE]


def test_match_fact_classic_form(spark, edge_dir):
    rows = jobs.match_fact(spark, edge_dir).where(EDGE).collect()
    assert sorted(r.match_id for r in rows) == [9001, 9001, 9002, 9002]
    m9001 = [r for r in rows if r.match_id == 9001]
    assert len({r.date_id for r in m9001}) == 2
    for r in m9001:
        assert _side(r, "a") == [1, 6, 7, 4, 0, 0, 14, 1]
        assert _side(r, "b") == [0, 3, 0, 0, 0, 0, 4, 2]
        assert (r.referee_id, r.total_overs, r.balls_per_over) == (0, 50, 6)
    for r in (r for r in rows if r.match_id == 9002):
        assert r.extra_runs_scored_by_team_b is None and r.total_score_by_team_b is None


def test_match_fact_corrected(spark, edge_dir):
    rows = {r.match_id: r for r in jobs.match_fact_corrected(spark, edge_dir).where(EDGE).collect()}
    assert sorted(rows) == [9001, 9002, 9003, 9004, 9005]
    assert _side(rows[9001], "a") == [2, 3, 2, 4, 1, 1, 14, 1]
    assert _side(rows[9001], "b") == [1, 2, 0, 0, 0, 0, 3, 1]
    assert (rows[9002].extra_runs_scored_by_team_b, rows[9002].total_score_by_team_b) == (0, 1)
    assert rows[9003].winner_team_id is None
    assert rows[9005].bowls_played_by_team_a == 0
    assert rows[9001].referee_id is not None and rows[9002].referee_id is None
    assert rows[9004].venue_id is not None


def test_delivery_facts(spark, edge_dir):
    compat = jobs.delivery_fact(spark, edge_dir).where(EDGE)
    assert compat.count() == 16
    corrected = jobs.delivery_fact_corrected(spark, edge_dir).where(EDGE).collect()
    assert len(corrected) == 10
    bowlers = {r.bowler_id for r in corrected if r.match_id == 9002}
    assert None not in bowlers
    orphans = jobs.foreign_key_violations(spark, edge_dir).where(
        F.col("constraint_name") == "delivery_fact.match_id").collect()
    assert {r.child_value: r.orphan_rows for r in orphans}[9004] > 0


def test_classic_scorecard_checks(spark, edge_dir):
    runs = [(r.team_name, r.batter, r.runs) for r in jobs.batter_runs(spark, edge_dir, number=9001).collect()]
    assert runs == [("Avon", "A1", 4), ("Avon", "A2", 6), ("Brent", "B1", 4)]
    fixed = [(r.batter, r.runs) for r in
             jobs.batter_runs_corrected(spark, edge_dir, match_type="ODI", number=9001).collect()]
    assert fixed == [("A1", 4), ("A2", 6), ("B1", 3)]
    totals = [(r.team_name, r.total) for r in jobs.team_totals(spark, edge_dir, number=9001).collect()]
    assert totals == [("Avon", 17), ("Brent", 4)]
    fixed = [(r.team_name, r.total, r.wickets) for r in
             jobs.team_totals_corrected(spark, edge_dir, match_type="ODI", number=9001).collect()]
    assert fixed == [("Avon", 14, 1), ("Brent", 3, 1)]


def test_key_checks(spark, edge_dir):
    pk = {(r.table_name, r.key_value) for r in jobs.primary_key_violations(spark, edge_dir).collect()}
    assert ("match_fact", "9001") in pk and ("match_detail_clean", "7001") in pk
    nn = {(r.table_name, r.column_name): r.null_count for r in jobs.not_null_violations(spark, edge_dir).collect()}
    assert nn[("match_detail_clean", "match_type_number")] == 0
    assert nn[("match_raw_table", "meta")] == 0 and len(nn) == 17


def test_full_refresh_is_repeatable(spark, edge_dir, tmp_path):
    wh = str(tmp_path / "warehouse")
    first = {r.table_name: r.row_count for r in jobs.full_refresh(spark, edge_dir, wh).collect()}
    again = {r.table_name: r.row_count for r in jobs.full_refresh(spark, edge_dir, wh).collect()}
    assert first == again
    assert first["match_raw_table"] == 7 and first["delivery_clean_table"] == 12
    fixed = {r.table_name: r.row_count for r in jobs.full_refresh(spark, edge_dir, wh, corrected_mode=True).collect()}
    assert fixed["match_fact"] == 6 and fixed["delivery_fact"] == 10
    venue = sorted(map(tuple, jobs.venue_enrichment_upsert(spark, edge_dir, warehouse=wh).collect()))
    twice = sorted(map(tuple, jobs.venue_enrichment_upsert(spark, edge_dir, warehouse=wh).collect()))
    assert venue == twice
    assert spark.table("cricket_consumption.venue_dim").where("source_record_id = 2").count() == 1
