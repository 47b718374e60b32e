"""League tables and players' form, against made-up matches worked out by hand."""

import datetime
import json

import pytest
from edge_fixture import write_documents

from wicketry import jobs

PEOPLE = {"A": "id-a", "B": "id-b", "P": "id-p"}


def _match(number, day, sides, runs, outcome, league=True, last_day=None, match_type="T20"):
    """One ball an innings: the first side's A faces P, then P faces A."""
    def innings(team, batter, bowler, scored, kind=None):
        ball = {"batter": batter, "bowler": bowler, "non_striker": "B",
                "runs": {"batter": scored, "extras": 0, "total": scored}}
        if kind:
            ball["wickets"] = [{"player_out": batter, "kind": kind}]
        return {"team": team, "overs": [{"over": 0, "deliveries": [ball]}]}

    event = {"name": "Cup"} | ({"match_number": number} if league else {"stage": "Final"})
    return json.dumps({"meta": {"revision": 1}, "info": {
        "match_type": match_type, "match_type_number": number, "overs": 20, "season": "2024",
        "dates": [day, *([last_day] if last_day else [])], "event": event, "teams": sides, "outcome": outcome,
        "players": {sides[0]: ["A", "B", "A", "Unknown"], sides[1]: ["P"]}, "registry": {"people": PEOPLE}},
        "innings": [innings(sides[0], "A", "P", runs[0], "bowled"), innings(sides[1], "P", "A", runs[1])]})


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_documents(spark, str(tmp_path_factory.mktemp("standings")), [
        _match(1, "2024-05-01", ["Avon", "Brent"], (4, 2), {"winner": "Avon"}),
        _match(2, "2024-05-01", ["Calder", "Derwent"], (4, 2), {"winner": "Calder"}),
        _match(3, "2024-05-03", ["Avon", "Calder"], (1, 1), {"result": "no result"}),
        _match(4, "2024-05-04", ["Brent", "Derwent"], (3, 1), {"winner": "Brent"}, last_day="2024-05-06"),
        _match(5, "2024-05-09", ["Avon", "Calder"], (6, 1), {"winner": "Avon"}, league=False),
        _match(6, "2025-05-05", ["Eden", "Avon"], (0, 0), {"result": "no result"}, league=False),
        _match(7, "2024-05-05", ["Avon", "Brent"], (2, 5), {"winner": "Brent"}, league=False, match_type="ODI"),
    ])


def test_table_after_each_match_day(spark, landing):
    rows = {(r.table_date.day, r.team_name): (r.played, r.won, r.lost, r.points, r.net_run_rate, r["rank"])
            for r in jobs.competition_standings(spark, landing).collect()}
    first = {"Avon": (1, 1, 0, 2, 12.0, 1), "Calder": (1, 1, 0, 2, 12.0, 1),
             "Brent": (1, 0, 1, 0, -12.0, 3), "Derwent": (1, 0, 1, 0, -12.0, 3)}
    drawn = {"Avon": (2, 1, 0, 3, 12.0, 1), "Calder": (2, 1, 0, 3, 12.0, 1)}
    last = {"Brent": (2, 1, 1, 2, 0.0, 3), "Derwent": (2, 0, 2, 0, -12.0, 4)}
    expected = {1: first, 3: first | drawn, 6: drawn | last}
    assert rows == {(day, team): values for day, table in expected.items() for team, values in table.items()}


def test_form_covers_only_matches_over_before_the_day(spark, landing):
    rows = {(r.match_type, r.match_type_number, r.person_id): r
            for r in jobs.player_form_before_match(spark, landing).collect()}
    assert len(rows) == 7 * 3

    def form(number, person, match_type="T20"):
        return tuple(rows[match_type, number, person])[3:]

    def day(*date):
        return datetime.date(*date)

    assert form(2, "id-a") == (day(2024, 5, 1), 0, 0, 0, None, 0, 0, 0, 0, 0)
    # Both matches of the first day count.
    assert form(3, "id-a") == (day(2024, 5, 3), 2, 8, 2, 4.0, 2, 4, 0, 8, 0)
    assert form(5, "id-a") == (day(2024, 5, 9), 4, 12, 4, 3.0, 4, 6, 0, 12, 0)
    assert form(5, "id-p") == (day(2024, 5, 9), 4, 6, 0, None, 4, 12, 4, 6, 4)
    # 365 days before 2025-05-05 is 2024-05-05: only matches 4 and 5 are recent.
    assert form(6, "id-p") == (day(2025, 5, 5), 5, 7, 0, None, 5, 18, 5, 2, 2)
    assert form(7, "id-a", "ODI")[1:3] == (0, 0)
