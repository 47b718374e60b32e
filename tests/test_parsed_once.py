"""Reports that read documents or deliveries for several results work them out once."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import clean, incremental, quality, reports, scorecards, star
from wicketry.session import staged_table


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def spy(monkeypatch, module, name, seen):
    """Keep the arguments of the function ``name``, which still does its work."""
    inner = getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: (seen.append(a), inner(*a, **k))[1])


@pytest.fixture(scope="module")
def balls(spark):
    # Made up for the test: two wickets on the second ball, none afterwards.
    return spark.createDataFrame(
        [("T20", 1, 1, 1, 1, "A", "B", 4, 4, True, True, False, 0, None),
         ("T20", 1, 1, 1, 2, "A", "B", 0, 0, True, False, False, 2, None),
         ("T20", 1, 1, 1, 3, "C", "D", 6, 6, True, False, True, 0, None)],
        "match_type string, match_type_number bigint, innings_number bigint, over_number bigint, ball_number bigint, "
        "batter string, non_striker string, batter_runs bigint, total_runs bigint, is_legal boolean, "
        "is_four boolean, is_six boolean, counted_wickets bigint, extras_types string")


def test_partnerships_read_the_balls_once(balls):
    found = scorecards.partnerships(balls)
    assert plan_of(found).count("LogicalRDD") == 1
    assert sorted(tuple(r)[3:] for r in found.collect()) == [
        (1, 4, 2, True), (2, 0, 0, True), (3, 6, 1, False)]


def test_batting_scorecard_reads_the_balls_once(spark, balls):
    wickets = spark.range(0).select(*[F.lit(None).cast(t).alias(c) for c, t in [
        ("match_type", "string"), ("match_type_number", "bigint"), ("innings_number", "bigint"), ("over_number", "bigint"),
        ("ball_number", "bigint"), ("wicket_number", "bigint"), ("player_out", "string"), ("kind", "string")]])
    found = scorecards.batting_scorecard(balls, wickets)
    assert plan_of(found).count("LogicalRDD") == 1
    assert sorted((r.batter, r.batting_position, r.runs, r.balls_faced, r.fours, r.sixes) for r in found.collect()) == [
        ("A", 1, 4, 2, 1, 0), ("B", 2, 0, 0, 0, 0), ("C", 3, 6, 1, 0, 1), ("D", 4, 0, 0, 0, 0)]


def test_dimension_batches_parse_documents_once(spark, edge_dir, monkeypatch):
    seen = []
    spy(monkeypatch, star, "team_names", seen)
    jobs.incremental_star_refresh(spark, edge_dir, batches=1)
    assert seen and all("parseJson" not in plan_of(matches) for (matches,) in seen)


def test_match_batches_choose_the_latest_documents_once(spark, edge_dir, monkeypatch):
    seen = []
    spy(monkeypatch, clean, "player_clean", seen)
    jobs.match_upsert(spark, edge_dir, batches=1)
    assert seen and all("max_by" not in plan_of(raw) for (raw,) in seen)


@pytest.mark.parametrize("report, module, function, tables", [
    ("foreign_key_violations", quality, "foreign_key_violations", lambda a: [a[0]["delivery_fact"], a[0]["match_fact"]]),
    ("bounds_violations", quality, "bounds_violations", lambda a: a[1:]),
    ("stored_match_trace", reports, "match_trace", lambda a: [a[0]["delivery_rows"][0], a[0]["delivery_fact_rows"][0]]),
])
def test_deliveries_are_flattened_once(spark, edge_dir, monkeypatch, report, module, function, tables):
    seen = []
    spy(monkeypatch, module, function, seen)
    jobs_args = {} if report in ("foreign_key_violations", "bounds_violations") else {"warehouse": f"{edge_dir}/no-refresh"}
    getattr(jobs, report)(spark, edge_dir, **jobs_args)
    assert seen and all("$.innings" not in plan_of(df) and "try_variant_get(innings" not in plan_of(df) for df in tables(seen[0]))


def test_unique_keys_parse_documents_once(spark, edge_dir, monkeypatch):
    seen = []
    spy(monkeypatch, jobs, "staged_table", seen)
    jobs.minimal_unique_keys(spark, edge_dir)
    assert seen and all("parseJson" not in plan_of(df) for df, _ in seen)


def test_stored_documents_are_gathered_a_few_at_a_time(spark):
    # Made-up text that does not compress: 60 rows of 1 MB each in one task.
    docs = spark.range(0, 60, 1, 1).select("id", F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(16_000)), lambda i: F.sha2(F.concat_ws(":", "id", i), 256)), "").alias("text"))
    (path,) = {f.removeprefix("file:") for f in staged_table(docs, "row-groups").inputFiles()}
    stored = pq.ParquetFile(path).metadata
    assert max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) < 40 << 20
