import datetime as dt
import json
import random

from pyspark.sql import functions as F

from wicketry.operators.timeline import best_over_time
from wicketry.plans import ledger


def test_best_over_time_against_a_scan_of_all_periods(spark):
    rng = random.Random(5)
    rows = []
    for key, n in (("busy", 120), ("quiet", 3), ("one", 1)):
        for i in range(n):
            start = rng.randint(0, 90)
            rows.append((key, start, rng.choice([None, start + rng.randint(1, 40)]), rng.randint(0, 10_000) * 200 + i, f"v{i}"))
    table = spark.createDataFrame(rows, "k string, s bigint, e bigint, r bigint, v string").repartition(4)
    got = {(r["k"], r["at"]): r["v"] for r in best_over_time(table, ["k"], "s", "e", "r", "v").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == key]
        for at in {t for r in own for t in r[1:3] if t is not None}:
            open_now = [r for r in own if r[1] <= at and (r[2] is None or at < r[2])]
            want[key, at] = max(open_now, key=lambda r: r[3])[4] if open_now else None
    assert got == want


def _document(number, revision, *runs, team="Avon"):
    """A made-up match of one innings, one ball for each count of runs; None is a wide that took a wicket."""
    balls = [{"batter": "A", "bowler": "P", "non_striker": "N", "runs": {"batter": r or 0, "extras": int(r is None), "total": r or int(r is None)}}
             | ({} if r is not None else {"extras": {"wides": 1}, "wickets": [{"player_out": "A", "kind": "run out"}, {"player_out": "N", "kind": "retired hurt"}]})
             for r in runs]
    return {"meta": {"revision": revision}, "info": {"match_type": "T20", "match_type_number": number},
            "innings": [{"team": team, "overs": [{"over": 0, "deliveries": balls}]}] if runs else []}


DAY = lambda n: dt.datetime(2024, 3, n)
# Invented landings: a revision, a lower revision that loses, and a file rewritten without its match.
FILES = [("a.json", DAY(1), _document(1, 1, 4, 6, None)), ("b.json", DAY(2), _document(1, 2, 4, 4)), ("c.json", DAY(3), _document(1, 1, 1)),
         ("b.json", DAY(4), _document(2, 1, 6)), ("b.json", DAY(4), _document(2, 1, 6)), ("d.json", DAY(5), _document(3, 1)),
         ("d.json", DAY(6), {"meta": {}}), ("c.json", DAY(7), _document(1, 1, 2))]
WANT = {
    (1, 1): (11, 2, 1, 1, 1), (1, 2): (-3, 0, -1, 1, -1),
    # Without its second revision, the match falls back to the first one that landed last.
    (1, 4): (-7, -1, 0, -2, 0), (2, 4): (6, 1, 0, 0, 1), (1, 7): (1, 0, 0, 0, 0),
}


def _landed(spark, rows):
    files = spark.createDataFrame([(p, 1, t, json.dumps(d)) for p, t, d in rows],
                                  "file_path string, size_bytes bigint, last_modified timestamp, content string")
    return files, spark.createDataFrame([], "file_path string, line_number bigint, last_modified timestamp, line string")


def _stored(spark, state):
    rows = ledger.stored_ledger(spark, state).collect()
    got = {(r["match_type_number"], r["changed_at"].day): tuple(r[f"{c}_change"] for c in ledger.COUNTS) for r in rows}
    assert len(got) == len(rows)
    return got


def test_ledger_takes_back_and_adds_whatever_the_batches(spark, tmp_path):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ledger.apply_ledger_batch(spark, whole, *_landed(spark, FILES))
    assert _stored(spark, whole) == WANT
    # Out of order, and one batch twice.
    for rows in (FILES[4:6], FILES[:2], FILES[6:], FILES[2:5], FILES[:2]):
        ledger.apply_ledger_batch(spark, parts, *_landed(spark, rows))
    assert _stored(spark, parts) == WANT
    totals = ledger.stored_ledger(spark, whole).groupBy("match_type_number").agg(F.sum("runs_change")).collect()
    assert dict(map(tuple, totals)) == {1: 2, 2: 6}
