"""Fair targets, player strength, milestones, skyline, balanced sample and venue history."""

import datetime as dt
import itertools
import json
import random

import numpy as np
from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import ratings, resources, selections, venues


def test_falling_table_against_the_min_max_formula():
    rng = np.random.default_rng(4)
    cells = list(itertools.product(range(3), range(3)))
    stairs = [{(r, c) for r, c in cells if c < cut[r]} for cut in itertools.product(range(4), repeat=3) if cut[0] >= cut[1] >= cut[2]]
    for _ in range(40):
        mean, weight = rng.normal(50, 20, (3, 3)), rng.integers(0, 4, (3, 3)).astype(float)
        got = resources.falling_table(mean, weight)
        average = lambda part: sum(weight[x] * mean[x] for x in part) / w if (w := sum(weight[x] for x in part)) else None
        for cell in cells:
            if weight[cell]:
                want = max(min(average(up - low) for low in stairs if cell not in low and average(up - low) is not None)
                           for up in stairs if cell in up)
                assert abs(got[cell] - want) < 1e-9


def test_resource_observations(spark):
    latest = spark.createDataFrame([("T20", 1, "3", "Tie"), ("T20", 2, "3", "No Result"), ("Test", 3, None, "Tie"), ("ODI", 4, "2.5", "Tie")],
                                   "match_type string, match_type_number bigint, overs string, match_result string")
    progress = spark.createDataFrame([(t, n, i, o, 10 * o, o - 1) for t, n in (("T20", 1), ("T20", 2), ("Test", 3), ("ODI", 4)) for i in (1, 2) for o in (1, 2, 3)],
                                     "match_type string, match_type_number bigint, innings_number bigint, over_number bigint, cumulative_runs bigint, cumulative_wickets bigint")
    got = sorted(map(tuple, resources.innings_resource_table(latest, progress).collect()))
    assert got == [("T20", 1, 1, 1, 10.0, 10.0), ("T20", 2, 0, 1, 20.0, 20.0), ("T20", 3, 0, 1, 30.0, 30.0)]


def test_player_strength_against_a_dense_solution(spark):
    rng = random.Random(2)
    rows = [("T20", f"b{rng.randint(0, 7)}", f"w{rng.randint(0, 4)}", rng.choice([None, 0, 1, 2, 4, 6])) for _ in range(400)] + [("ODI", "b0", "w0", 3)]
    balls = spark.createDataFrame(rows, "match_type string, batter string, bowler string, batter_runs bigint").withColumn(
        "extras_types", F.lit(None).cast("string")).withColumn("people", F.create_map("batter", "batter", "bowler", "bowler"))
    got = {(r.match_type, r.person_id): (r.balls, r.strength) for r in ratings.player_strength(balls).collect()}
    names = sorted({r[1] for r in rows} | {r[2] for r in rows})
    own = [(b, w, y or 0) for t, b, w, y in rows if t == "T20"]
    mean = sum(y for *_, y in own) / len(own)
    matrix, right = 50.0 * np.eye(len(names)), np.zeros(len(names))
    for b, w, y in own:
        both = [names.index(b), names.index(w)]
        matrix[np.ix_(both, both)] += 1
        right[both] += y - mean
    for name, x in zip(names, np.linalg.solve(matrix, right)):
        assert abs(got["T20", name][1] - 100 * (mean + x)) < 1e-5
    assert got["ODI", "b0"] == (1, 300.0)


def test_unbeaten_innings_against_all_pairs(spark):
    rng = random.Random(8)
    rows = [("T20", i, 1, f"p{i}", rng.randint(0, 30), rng.randint(0, 25), rng.randint(0, 3), rng.randint(0, 2)) for i in range(300)]
    rows += [("ODI", 1, 1, "x", 5, 5, 0, 0), ("ODI", 2, 1, "y", 5, 5, 0, 0), ("ODI", 3, 1, "z", 4, 5, 0, 0)]
    batting = spark.createDataFrame(rows, "match_type string, match_type_number bigint, innings_number bigint, batter string, runs bigint, "
                                          "balls_faced bigint, fours bigint, sixes bigint")
    points = {r[:4]: (r[4], 100 * r[4] / r[5], r[6] + r[7]) for r in rows if r[5]}
    beaten = lambda k: any(o[0] == k[0] and p != points[k] and all(a >= b for a, b in zip(p, points[k])) for o, p in points.items())
    got = {tuple(r)[:4] for r in selections.best_innings_skyline(batting).collect()}
    assert got == {k for k in points if not beaten(k)}


def test_balanced_sample_is_even_repeatable_and_fair(spark):
    balls = spark.range(6_000).select(
        F.lit("T20").alias("match_type"), (F.col("id") % 50).alias("match_type_number"), (F.col("id") % 2 + 1).alias("innings_number"),
        F.lit(1).cast("bigint").alias("over_number"), F.col("id").alias("ball_number"),
        F.when(F.col("id") % 100 == 0, None).otherwise(F.col("id") % 3).alias("total_runs"), (F.col("id") % 500 == 0).cast("bigint").alias("counted_wickets"))
    draw = lambda df, seed: selections.balanced_delivery_sample(df, per_group=200, seed=seed)
    first = {tuple(r) for r in draw(balls, 1).collect()}
    assert first == {tuple(r) for r in draw(balls.repartition(7), 1).collect()} != {tuple(r) for r in draw(balls, 2).collect()}
    groups = {}
    for r in first:
        groups.setdefault(r[5], []).append(r)
    assert {k: len(v) for k, v in groups.items()} == {"wicket": 12, "0": 200, "1": 200, "2": 200}
    for rows in groups.values():
        assert abs(sum(r[7] for r in rows) - rows[0][6]) < 1e-6
    share = sum(r[2] == 1 for r in groups["1"]) / 200
    assert abs(share - 0.5) < 5 * (0.25 / 200) ** 0.5


def _innings(*runs, revision=1):
    """A made-up innings of one batter; None is a wide."""
    balls = [{"batter": "A", "bowler": "P", "non_striker": "N", "runs": {"batter": r or 0, "extras": 0, "total": r or 0}}
             | ({"extras": {"wides": 1}} if r is None else {}) for r in runs]
    return json.dumps({"meta": {"revision": revision}, "info": {"match_type": "T20", "match_type_number": 1},
                       "innings": [{"team": "Avon", "overs": [{"over": 0, "deliveries": balls}]}]})


def test_milestones_are_announced_once_over_restarts_and_revisions(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    empty = "file_path string, line_number bigint, last_modified timestamp, line string"

    def land(name, text):
        spark.createDataFrame([(name, 1, dt.datetime(2024, 1, 1), text)], "file_path string, size_bytes bigint, last_modified timestamp, content string"
                              ).coalesce(1).write.mode("append").parquet(f"{source}/match_files.parquet")
        rows = jobs.batting_milestones_stream(spark, source, state).collect()
        return sorted((r.milestone, r.balls_faced) for r in rows)

    spark.createDataFrame([], empty).write.parquet(f"{source}/match_lines.parquet")
    assert land("a.json", _innings(*[6] * 8, None, 1)) == []
    assert land("b.json", _innings(*[6] * 8, None, 4, revision=2)) == [(50, 9)]
    # The revision without the fifty takes nothing back; the next shows it earlier and adds a hundred.
    assert land("c.json", _innings(1, revision=3)) == [(50, 9)]
    assert land("d.json", _innings(50, 55, 45, revision=4)) == [(50, 9), (100, 2), (150, 3)]
    assert land("d.json", _innings(50, 55, 45, revision=4)) == [(50, 9), (100, 2), (150, 3)]


def test_venue_history_whatever_the_order_of_arrival(spark, tmp_path):
    records = [(1, "Oval", 2020, 100), (2, "OVAL ", 2021, 100), (4, "oval", 2022, 0), (3, "oval", 2022, 500), (5, "Oval", 2023, 100), (5, "Oval", 2023, 100)]
    history = {}
    for name, rows in (("in order", records), ("reversed", records[::-1])):
        registry = spark.createDataFrame([(i, v, "Leeds", dt.datetime(y, 1, 1), c) for i, v, y, c in rows],
                                         "record_id bigint, venue_name string, city string, updated_ts timestamp, capacity bigint")
        registry = registry.select("*", *[F.lit(None).cast(t).alias(c) for c, t in {
            "state": "string", "country": "string", "pitch": "string", "flood_light": "boolean", "established_dt": "date", "playing_area": "string",
            "other_sports": "string", "curator": "string", "latitude": "decimal(10,6)", "longitude": "decimal(10,6)"}.items()])
        history[name] = sorted((r.valid_from.year, r.valid_to and r.valid_to.year, r.is_current, r.capacity) for r in venues.venue_history(registry).collect())
    assert history["in order"] == history["reversed"] == [(2020, 2022, False, 100), (2022, 2023, False, None), (2023, None, True, 100)]
