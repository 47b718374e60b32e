"""Reports on the small invented landing area, against rows worked out from its documents."""

import datetime as dt
import json

import pytest
from edge_fixture import write_documents
from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import quality
from wicketry.plans.context import MatchData

DAY = dt.date
FILE = "tri/9001.json"
EXPORT = "exports/history-0000001.jsonl"

# Job, its arguments, the columns compared, and the expected rows.
EXPECTED = [
    ("match_date_span", {}, None, [(DAY(2023, 5, 1), DAY(2024, 4, 7))]),
    ("file_meta", {}, None, [
        (EXPORT, 1, None, None, 1), (EXPORT, 5, None, None, 1), (FILE, 1, "1.1.0", DAY(2024, 1, 7), 1),
        ("tri/9002.json", 1, "1.1.0", DAY(2024, 1, 7), 2), *[("tri/batch.json", i, None, None, None) for i in (1, 2, 3)]]),
    ("match_summary", {}, ["match_type_number", "season", "team_type", "overs", "city", "venue"], [
        (7001, None, None, None, None, None), (7001, None, None, None, None, None),
        (9001, "2023/24", "international", "50", "Bengaluru", "North Oval"), (9002, "2024", None, "50", "Bengaluru", "South Park"),
        (9003, None, None, None, "Bengaluru", "North Oval"), (9004, None, None, None, None, "Desert Ground"),
        (9005, None, None, None, "Leeds", "East Field")]),
    ("match_rosters", {"number": 9002}, None, [
        ("tri/9002.json", 1, 9002, '{"Avon":["A1","A2"],"Cole":["C1","X"]}', '["Avon","Cole"]')]),
    ("match_countries", {}, ["match_type_number", "country"], [
        (n, c) for n in (9001, 9003, 9004) for c in ("Avon", "Brent")] + [(9002, "Avon"), (9002, "Cole")]),
    ("match_innings", {}, ["match_type_number", "innings_number", "team_name"], [
        (9001, 1, "Avon"), (9001, 2, "Brent"), (9002, 1, "Cole"), (9003, 1, "Avon"), (9004, 1, "Avon")]),
    ("ball_wickets", {}, ["match_type_number", "over", "batter", "total", "extras_type", "player_out", "player_out_fielders"], [
        (9001, 1, "A1", "4", None, None, None), (9001, 1, "A1", "1", "wides", None, None), (9001, 1, "A1", "3", "legbyes", None, None),
        (9001, 1, "A1", "3", "noballs", None, None), (9001, 2, "A2", "6", None, None, None), (9001, 2, "A2", "0", None, "A2", '[{"name":"X"}]'),
        (9001, 1, "B1", "2", None, None, None), (9001, 1, "B1", "1", None, "B1", None), (9001, 1, "B1", "1", None, "X", None),
        (9002, 1, "X", "1", None, None, None), (9003, 1, "A1", "0", None, None, None), (9004, 1, "A1", "3", None, None, None)]),
    ("match_officials", {}, ["match_type_number", "match_referee", "reserve_umpire", "tv_umpire", "first_umpire", "second_umpire"], [
        (9001, "R1", "U4", "U3", "U1", "U2"), *[(n, None, None, None, None, None) for n in (7001, 7001, 9002, 9003, 9004, 9005)]]),
    # Two matches share a day, and the calendar has a row for each of them.
    ("match_keys", {}, None, [
        (9001, 3, 1, 2, 1, 3), (9001, 4, 1, 2, 1, 3), (9002, 3, 1, 3, 1, 4), (9002, 4, 1, 3, 1, 4), (9003, 5, 1, 2, 1, 3),
        (9004, 6, 1, 2, 1, 1), (9005, 7, 2, 3, 1, 2)]),
    # X is listed for two teams, so each of the balls that X took part in comes twice.
    ("delivery_enriched", {}, ["match_id", "bowler_id", "batter_id", "non_striker_id", "runs"], [
        *[(9001, 3, 1, 2, 0)] * 3, (9001, 3, 1, 2, 4), (9001, 3, 2, 1, 0), (9001, 3, 2, 1, 6), *[(9001, 1, 3, x, r) for x in (4, 6) for r in (1, 1, 2)],
        (9002, 2, 4, 5, 1), (9002, 2, 6, 5, 1), (9003, 3, 1, 2, 0), (9004, 3, 1, 2, 3)]),
    ("match_lookup", {"number": 9002}, ["match_type_number", "event_date", "match_result", "winner"], [(9002, DAY(2024, 1, 6), "Result Declared", "Cole")]),
    ("distinct_matches", {}, None, [(9001,), (9002,), (9003,), (9004,)]),
    ("venues_in_city", {"city": "Bengaluru"}, ["venue_name"], [("North Oval",), ("South Park",)]),
    ("extras_breakdown", {}, None, [("Avon", "ODI", "legbyes", 1, 2), ("Avon", "ODI", "noballs", 1, 1), ("Avon", "ODI", "wides", 1, 1)]),
    ("dismissal_kinds", {}, ["kind", "wickets"], [("caught", 1), ("retired hurt", 1), ("run out", 1)]),
    ("powerplay_scoring", {}, ["match_type_number", "innings_number", "phase_runs", "phase_wickets", "phase_legal_balls"], [
        (9001, 1, 14, 1, 3), (9001, 2, 3, 1, 2), (9002, 1, 1, 0, 1), (9003, 1, 0, 0, 1), (9004, 1, 3, 0, 1)]),
    ("top_run_scorers_by_season", {}, None, [
        ("2023/24", "ODI", 1, "aaaa0002", 6), ("2023/24", "ODI", 2, "aaaa0001", 4), ("2023/24", "ODI", 3, "bbbb0001", 3),
        ("2023/24", "ODI", 4, "xxxx0001", 0)]),
    ("player_career_batting", {}, ["person_id", "runs", "balls_faced", "outs", "fours", "sixes", "average", "strike_rate"], [
        ("aaaa0001", 4, 2, 0, 1, 0, None, 200.0), ("aaaa0002", 6, 2, 1, 0, 1, 6.0, 300.0), ("bbbb0001", 3, 2, 1, 0, 0, 3.0, 150.0),
        ("xxxx0001", 0, 0, 0, 0, 0, None, None)]),
    ("player_career_bowling", {}, ["person_id", "legal_balls", "runs_conceded", "wickets", "economy", "average"], [
        ("aaaa0001", 2, 3, 0, 9.0, None), ("bbbb0001", 3, 12, 1, 24.0, 12.0)]),
    ("venue_scoring_profile", {}, ["venue", "matches", "avg_first_innings_runs", "decided", "bat_first_wins"], [
        ("Desert Ground", 1, 3.0, 1, 1), ("East Field", 1, None, 0, 0), ("North Oval", 2, 7.0, 1, 1), ("South Park", 1, 1.0, 1, 1), (None, 1, None, 0, 0)]),
    ("bounds_violations", {}, None, []),
    ("player_identity_conflicts", {}, None, []),
]


@pytest.mark.parametrize("name, arguments, columns, rows", EXPECTED, ids=[e[0] for e in EXPECTED])
def test_report(spark, edge_dir, name, arguments, columns, rows):
    found = getattr(jobs, name)(spark, edge_dir, **arguments)
    got = [tuple(r) for r in (found.select(*columns) if columns else found).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_a_fact_beyond_its_declared_digits_is_reported(spark, edge_dir):
    d = MatchData(spark, edge_dir)
    column, digits = next(iter(quality.MATCH_FACT_DIGITS.items()))
    too_long = d.match_fact.withColumn(column, F.lit(10 ** digits).cast("bigint"))
    got = [tuple(r) for r in quality.bounds_violations(d.date_dim, too_long, d.delivery_fact).collect()]
    assert got == [("match_fact", column, d.match_fact.count(), 10 ** digits)]


def test_one_name_with_two_ids_is_a_conflict(spark, tmp_path):
    document = lambda number, people: json.dumps({"meta": {}, "innings": [], "info": {
        "match_type": "T20", "match_type_number": number, "teams": ["Avon", "Brent"], "players": {"Avon": list(people)}, "registry": {"people": people}}})
    folder = write_documents(spark, str(tmp_path), [document(1, {"A": "id-1", "B": "id-2"}), document(2, {"A": "id-3", "B": "id-2"})])
    assert [(r.player_name, r.id_count) for r in jobs.player_identity_conflicts(spark, folder).collect()] == [("A", 2)]
