
from wicketry import jobs

M9001 = "match_type = 'ODI' AND match_type_number = 9001"


def test_batting_and_bowling(spark, edge_dir):
    bat = {(r.innings_number, r.batter): r for r in jobs.batting_scorecard(spark, edge_dir).where(M9001).collect()}
    assert bat[(1, "A1")].batting_position == 1 and bat[(1, "A2")].batting_position == 2
    assert (bat[(1, "A1")].runs, bat[(1, "A1")].balls_faced, bat[(1, "A1")].fours) == (4, 2, 1)
    assert bat[(1, "A2")].dismissal_kind == "caught" and bat[(2, "X")].dismissal_kind == "retired hurt"
    bowl = {r.bowler: r for r in jobs.bowling_scorecard(spark, edge_dir).where(M9001).collect()}
    b1 = bowl["B1"]
    assert (b1.legal_balls, b1.overs, b1.runs_conceded, b1.wickets, b1.wides, b1.noballs) == (3, "0.3", 12, 1, 1, 1)
    assert bowl["A1"].wickets == 0


def test_innings_partnerships_and_falls(spark, edge_dir):
    tot = {r.innings_number: r for r in jobs.innings_totals(spark, edge_dir).where(M9001).collect()}
    assert (tot[1].runs, tot[1].wickets, tot[1].legal_balls, tot[1].overs, tot[1].extras) == (14, 1, 3, "0.3", 4)
    parts = sorted((r.innings_number, r.partnership_number, r.runs, r.legal_balls, r.ended_by_wicket)
                   for r in jobs.partnerships(spark, edge_dir).where(M9001).collect())
    assert parts == [(1, 1, 14, 3, True), (2, 1, 3, 2, True)]
    falls = [(r.innings_number, r.wicket_index, r.player_out, r.team_score)
             for r in jobs.fall_of_wickets(spark, edge_dir).where(M9001).orderBy("innings_number").collect()]
    assert falls == [(1, 1, "A2", 14), (2, 1, "B1", 3)]
    prog = sorted((r.innings_number, r.over_number, r.cumulative_runs)
                  for r in jobs.over_progression(spark, edge_dir).where(M9001).collect())
    assert prog == [(1, 1, 8), (1, 2, 14), (2, 1, 3)]
