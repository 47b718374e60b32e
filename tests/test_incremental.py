import datetime as dt

from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import incremental


def _members(spark, state):
    return {(r.dimension, r.natural_key): r.surrogate_id
            for r in incremental.dimension_members(spark, state).collect()}


def test_dimension_ids_stay_stable(spark, edge_dir, tmp_path):
    files = spark.read.parquet(f"{edge_dir}/match_files.parquet")
    lines = spark.read.parquet(f"{edge_dir}/match_lines.parquet")
    cut = dt.datetime(2024, 1, 7, 0, 0)
    state = str(tmp_path / "dims")
    early = (files.where(F.col("last_modified") < cut), lines.where(F.col("last_modified") < cut))
    late = (files.where(F.col("last_modified") >= cut), lines.where(F.col("last_modified") >= cut))
    incremental.apply_dimension_batch(spark, state, *early)
    first = _members(spark, state)
    incremental.apply_dimension_batch(spark, state, *late)
    second = _members(spark, state)
    incremental.apply_dimension_batch(spark, state, *late)
    assert _members(spark, state) == second
    assert all(second[k] == v for k, v in first.items())
    for dim in {d for d, _ in second}:
        ids = [v for (d, _), v in second.items() if d == dim]
        assert len(ids) == len(set(ids))
    full = {r.team_name for r in jobs.team_dim(spark, edge_dir).collect()}
    assert {k for d, k in second if d == "team_dim"} == full


def test_match_upsert_equals_whole_build(spark, edge_dir, tmp_path):
    state = str(tmp_path / "upsert")
    got = {tuple(r) for r in jobs.match_upsert(spark, edge_dir, state_dir=state, batches=3).collect()}
    want = jobs.match_detail_latest(spark, edge_dir).select(*incremental.UPSERT_COLUMNS)
    assert got == {tuple(r) for r in want.collect()}
