"""Stored and streamed results equal a batch run when files repeat or are rewritten."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.operators.keys import number_rows
from wicketry.plans import incremental
from wicketry.plans.context import MatchData
from wicketry.plans.stats import competition_summary
from wicketry.streaming import live_totals


def document(number, runs, teams=("Reds", "Blues")):
    """A made-up match with one ball for each of ``runs``."""
    balls = [{"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": r, "extras": 0, "total": r}} for r in runs]
    return json.dumps({
        "meta": {"data_version": "1.0.0", "created": "2024-01-01", "revision": 1},
        "info": {"match_type": "T20", "match_type_number": number, "dates": ["2024-01-01"], "teams": list(teams),
                 "players": {t: ["A", "B", "C"] for t in teams}, "season": "2024", "gender": "male", "overs": 20},
        "innings": [{"team": teams[0], "overs": [{"over": 0, "deliveries": balls}]}] if balls else []})


STEPS = [
    [],
    [("a", 1, document(1, [4, 1])), ("a", 1, document(1, [4, 1])), ("b", 1, document(2, [6])), ("c", 1, document(3, [2]))],
    [("d", 2, document(5, [1])), ("d", 3, document(5, [1, 1]))],  # two versions at once
    [("a", 4, document(1, [4])[:50])],  # cut short: its match is gone
    [("b", 5, document(9, [3]))],  # now another match
    [("c", 6, document(3, []))],  # the winner has no ball
]


def land(spark, folder, step, old=False):
    rows = [(f"cup/{name}.json", len(text), dt.datetime(2024, 2, day), text) for name, day, text in STEPS[step]]
    for table, schema, found in (
            ("match_files", "file_path string, size_bytes bigint, last_modified timestamp, content string", rows),
            ("match_lines", "file_path string, line_number bigint, last_modified timestamp, line string", [])):
        path = f"{folder}/{table}.parquet"
        spark.createDataFrame(found, schema).coalesce(1).write.mode("append").parquet(path)
        for name in os.listdir(path) if old else ():
            os.utime(f"{path}/{name}", (1_600_000_000, 1_600_000_000))


def test_live_totals_follow_rewrites_and_old_files(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for step in range(len(STEPS)):
        land(spark, source, step, old=step == 2)
        table = live_totals.live_totals_table(spark, live_totals.run_live_totals(spark, source, state))
        data = MatchData(spark, source)
        batch = data.balls_corrected.groupBy("match_type", "match_type_number", "team_name").agg(F.sum("total_runs"))
        assert {tuple(r)[:4] for r in table.collect()} == {tuple(r) for r in batch.collect()}
    assert {r["match_type_number"] for r in table.collect()} == {5, 9}


def test_stored_matches_follow_rewrites(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    seen = 0
    for step in range(len(STEPS)):
        land(spark, source, step)
        files = spark.read.parquet(f"{source}/match_files.parquet")
        days = [day for _, day, _ in STEPS[step]]
        new = files.where(F.dayofmonth("last_modified").isin(days)) if days else files.limit(0)
        incremental.apply_match_batch(spark, state, new, spark.read.parquet(f"{source}/match_lines.parquet"))
        seen += len(days)
        if seen:
            want = jobs.match_detail_latest(spark, source).select(*incremental.UPSERT_COLUMNS)
            assert {tuple(r) for r in incremental.stored_latest(spark, state).collect()} == {tuple(r) for r in want.collect()}


def test_numbers_do_not_repeat(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    numbered = number_rows(rows, ["key"], "n")
    found = numbered.where("length(other) = 64").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (1_000_000, 1, 1_000_000)


def test_competition_without_team_names_keeps_its_name(spark):
    latest = spark.createDataFrame(
        [("Cup", "T20", dt.date(2024, 1, 1), None, None), (None, "ODI", dt.date(2024, 1, 2), "Reds", "Blues")],
        "event_name string, match_type string, event_date date, first_team string, second_team string")
    found = {r["event_name"]: (r["matches"], r["teams"]) for r in competition_summary(latest).collect()}
    assert found == {"Cup": (1, 0), None: (1, 2)}
