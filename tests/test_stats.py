from wicketry import jobs


def test_awards_and_margins(spark, edge_dir):
    awards = [(r.player_name, r.team_name, r.awards, r.matches_played)
              for r in jobs.player_of_match_awards(spark, edge_dir).collect()]
    assert awards == [("A2", "Avon", 1, 4)]
    margins = {r.match_type: r for r in jobs.result_margins(spark, edge_dir).collect()}
    odi = margins["ODI"]
    assert (odi.wins_by_runs, odi.avg_runs_margin, odi.wins_by_wickets, odi.other_wins) == (1, 11.0, 0, 2)
    assert "T20" not in margins


def test_results_and_head_to_head(spark, edge_dir):
    res = {(r.team_name, r.season, r.match_type): r for r in jobs.team_results_by_season(spark, edge_dir).collect()}
    avon = res[("Avon", "2023/24", "ODI")]
    assert (avon.played, avon.won, avon.lost) == (1, 1, 0)
    h2h = {(r.team_1, r.team_2, r.match_type): r for r in jobs.head_to_head(spark, edge_dir).collect()}
    ab = h2h[("Avon", "Brent", "ODI")]
    assert (ab.matches, ab.team_1_wins, ab.team_2_wins, ab.undecided) == (3, 2, 0, 1)
    toss = {(r.match_type, r.toss_decision): r for r in jobs.toss_impact(spark, edge_dir).collect()}
    bat = toss[("ODI", "Bat")]
    assert (bat.matches, bat.decided, bat.toss_winner_won, bat.win_share) == (3, 2, 2, 1.0)
