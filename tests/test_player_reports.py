"""Reports on persons, pairs and spells, against values worked out by hand."""

import json

from edge_fixture import write_documents
from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import ratings
from wicketry.session import staged_table


def _ball(batter, bowler, runs=0, other="N", extras=None, wickets=None):
    extra_runs = sum((extras or {}).values())
    ball = {"batter": batter, "bowler": bowler, "non_striker": other,
            "runs": {"batter": runs, "extras": extra_runs, "total": runs + extra_runs}}
    return ball | ({"extras": extras} if extras else {}) | ({"wickets": wickets} if wickets else {})


# A made-up match: six short overs of one innings, and a reply of one ball.
MATCH = {
    "meta": {"revision": 1},
    "info": {"match_type": "T20", "match_type_number": 1, "overs": 20, "season": "2024", "dates": ["2024-05-02"],
             "event": {"name": "Cup"}, "teams": ["Avon", "Brent"], "venue": "Oval", "city": "Leeds",
             "outcome": {"winner": "Avon"},
             "registry": {"people": {"A": "id-a", "N": "id-n", "C": "id-c", "P": "id-p", "Q": "id-q", "Q2": "id-q"}}},
    "innings": [
        {"team": "Avon", "overs": [
            {"over": 0, "deliveries": [_ball("A", "P", 4), _ball("A", "P", extras={"wides": 1})]},
            {"over": 1, "deliveries": [_ball("A", "Q", 6)]},
            {"over": 2, "deliveries": [_ball("A", "P", wickets=[
                {"player_out": "A", "kind": "caught", "fielders": [{"name": "Q"}, {"name": "Q2"}, {"name": "Z"}]}])]},
            {"over": 4, "deliveries": [_ball("C", "P", 1, wickets=[{"player_out": "N", "kind": "retired hurt"}])]},
            {"over": 7, "deliveries": [_ball("C", "P", 2, other="A2", wickets=[
                {"player_out": "C", "kind": "caught and bowled", "fielders": [{"name": "Q"}]}])]},
        ]},
        {"team": "Brent", "overs": [{"over": 0, "deliveries": [
            _ball("P", "A", 3, other="Q", wickets=[{"player_out": "Q", "kind": "run out", "fielders": [{"name": "N"}]}]),
        ]}]},
    ],
}


def _landing(spark, tmp_path, *documents):
    return write_documents(spark, str(tmp_path), [json.dumps(d) for d in documents])


def test_batter_against_bowler(spark, tmp_path):
    got = {(r.batter_id, r.bowler_id): (r.balls, r.runs, r.fours, r.sixes, r.dismissals)
           for r in jobs.batter_bowler_matchups(spark, _landing(spark, tmp_path, MATCH)).collect()}
    assert got == {("id-a", "id-p"): (2, 4, 1, 0, 1), ("id-a", "id-q"): (1, 6, 0, 1, 0),
                   ("id-c", "id-p"): (2, 3, 0, 0, 1), ("id-p", "id-a"): (1, 3, 0, 0, 0)}


def test_fielding_credits_each_person_once_per_wicket(spark, tmp_path):
    got = {r.person_id: (r.catches, r.stumpings, r.run_outs, r.dismissals)
           for r in jobs.player_career_fielding(spark, _landing(spark, tmp_path, MATCH)).collect()}
    assert got == {"id-q": (1, 0, 0, 1), "id-p": (1, 0, 0, 1), "id-n": (0, 0, 1, 1)}


def test_spells_end_at_a_missed_turn(spark, tmp_path):
    got = {(r.innings_number, r.bowler, r.spell_number): (r.first_over, r.last_over, r.overs_bowled, r.legal_balls,
                                                          r.runs_conceded, r.wickets)
           for r in jobs.bowler_spells(spark, _landing(spark, tmp_path, MATCH)).collect()}
    assert got == {(1, "P", 1): (1, 5, 3, 3, 6, 1), (1, "P", 2): (8, 8, 1, 1, 2, 1), (1, "Q", 1): (2, 2, 1, 1, 6, 0),
                   (2, "A", 1): (1, 1, 1, 1, 3, 0)}


def test_partnership_pairs(spark, tmp_path):
    got = {(r.innings_number, r.partnership_number, r.batter_1, r.batter_2):
           (r.runs, r.extras, r.batter_1_runs, r.batter_1_balls, r.batter_2_runs, r.batter_2_balls)
           for r in jobs.batting_partnership_pairs(spark, _landing(spark, tmp_path, MATCH)).collect()}
    assert got == {(1, 1, "A", "N"): (11, 1, 10, 3, 0, 0), (1, 2, "C", "N"): (1, 0, 1, 1, 0, 0),
                   (1, 2, "A2", "C"): (2, 0, 0, 0, 2, 1), (2, 1, "P", "Q"): (3, 0, 3, 1, 0, 0)}


def test_net_run_rate_charges_full_overs_when_all_out(spark, tmp_path):
    all_out = json.loads(json.dumps(MATCH))
    all_out["info"]["match_type_number"] = 2
    last = all_out["innings"][1]["overs"][0]["deliveries"]
    last.extend(_ball("P", "A", wickets=[{"player_out": "P", "kind": "bowled"}]) for _ in range(9))
    undecided = json.loads(json.dumps(MATCH))
    undecided["info"] |= {"match_type_number": 3, "outcome": {"result": "no result"}}
    rows = {r.team_name: r for r in jobs.competition_net_run_rates(
        spark, _landing(spark, tmp_path, MATCH, all_out, undecided)).collect()}
    avon, brent = rows["Avon"], rows["Brent"]
    assert (avon.matches, avon.runs_for, avon.balls_for) == (2, 28, 10)
    assert (avon.runs_against, avon.balls_against) == (6, 1 + 120)
    assert (brent.runs_for, brent.balls_for, brent.runs_against) == (6, 121, 28)
    assert abs(avon.net_run_rate - (6 * 28 / 10 - 6 * 6 / 121)) < 1e-9


def test_venue_record_in_force_on_the_day(spark, tmp_path):
    later = json.loads(json.dumps(MATCH))
    later["info"] |= {"match_type_number": 2, "dates": ["2024-05-03"]}
    early = json.loads(json.dumps(MATCH))
    early["info"] |= {"match_type_number": 3, "dates": ["2020-01-01"]}
    folder = _landing(spark, tmp_path, MATCH, later, early)
    spark.sql("""
        SELECT record_id, venue_name, city, capacity, updated_ts, CAST(NULL AS STRING) AS state,
               CAST(NULL AS STRING) AS country, 'dry' AS pitch, true AS flood_light, CAST(NULL AS DATE) AS established_dt,
               CAST(NULL AS STRING) AS playing_area, CAST(NULL AS STRING) AS other_sports, 'Cu' AS curator,
               CAST(NULL AS DECIMAL(10,6)) AS latitude, CAST(NULL AS DECIMAL(10,6)) AS longitude
        FROM VALUES (1L, 'OVAL ', 'Leeds', 100L, TIMESTAMP '2021-01-01 00:00:00'),
                    (2L, 'Oval', 'Leeds', 200L, TIMESTAMP '2024-05-02 00:00:00'),
                    (2L, 'Oval', 'Leeds', 200L, TIMESTAMP '2024-05-02 00:00:00')
             AS t(record_id, venue_name, city, capacity, updated_ts)
    """).write.parquet(f"{folder}/venue_registry.parquet")
    got = {r.match_type_number: (r.record_id, r.capacity) for r in jobs.match_venue_at_date(spark, folder).collect()}
    assert got == {1: (1, 100), 2: (2, 200), 3: (None, None)}


def test_leaves_of_deeply_nested_documents(spark, tmp_path):
    deep = json.loads(json.dumps(MATCH))
    deep["info"]["odd [\"{"] = json.loads('{"k":' * 40 + '"]"' + "}" * 40)
    leaves = jobs.json_leaf_paths(spark, _landing(spark, tmp_path, deep))
    values = [r.value for r in leaves.where("path like '%.k.k.k%'").collect()]
    assert values == ['"]"']


def test_documents_are_walked_in_one_pass_however_deep(spark, tmp_path):
    deep = json.loads(json.dumps(MATCH))
    deep["info"]["$.info"] = json.loads("[" * 30 + '2.50, {}, "\\u00e9\\\""' + "]" * 30)
    folder = _landing(spark, tmp_path, deep)
    leaves, raw = jobs.json_leaf_paths(spark, folder), jobs.raw_match_load(spark, folder)
    generates = [df._jdf.queryExecution().optimizedPlan().toString().count("Generate") for df in (leaves, raw)]
    assert generates[0] == generates[1]
    inner = "$.info['$.info']" + "[0]" * 29
    found = {r.path: (r.type, json.loads(r.value)) for r in leaves.where(F.col("path").startswith(inner)).collect()}
    assert found == {f"{inner}[0]": ("number", 2.5), f"{inner}[1]": ("object", {}), f"{inner}[2]": ("string", 'é"')}


def test_players_are_stored_once_a_step(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(ratings, "staged_table", lambda df, name: stored.append(name) or staged_table(df, name))
    jobs.player_strength(spark, _landing(spark, tmp_path, MATCH))
    steps = stored.count("strength-move")
    # The pairings, their two directions and the players' start are stored before the first step.
    assert steps > 1 and len(stored) == steps + 3


def test_path_profile_counts_leaves_and_their_documents(spark, tmp_path):
    profile = jobs.json_path_profile(spark, _landing(spark, tmp_path, MATCH, MATCH | {"meta": {"odd": [1, 2, None]}}))
    odd = {r.type: (r.documents, r.occurrences) for r in profile.where("generic_path = '$.meta.odd[*]'").collect()}
    assert odd == {"number": (1, 2), "null": (1, 1)}
    # Apart from parsing, nothing takes documents apart row by row.
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") <= 5


def test_header_reports_do_not_move_innings(spark, tmp_path):
    folder = _landing(spark, tmp_path, MATCH)
    for job in (jobs.result_margins, jobs.official_appearances, jobs.player_of_match_awards):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "max_by" in line]
        assert aggregates and not any("innings" in line for line in aggregates)
