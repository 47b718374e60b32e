import uuid

from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans.context import MatchData
from wicketry.sources import rawload
from wicketry.streaming import landing_log, live_totals


def _land_in_parts(spark, edge_dir, target, parts):
    """Copy the edge landing tables into ``target`` as several files per table."""
    for table in ("match_files", "match_lines"):
        df = spark.read.parquet(f"{edge_dir}/{table}.parquet").withColumn("_i", F.monotonically_increasing_id())
        rows = df.collect()
        for k in parts:
            chunk = [r for j, r in enumerate(rows) if j % 3 == k]
            if chunk:
                spark.createDataFrame(chunk, df.schema).drop("_i").coalesce(1).write.mode("append").parquet(
                    f"{target}/{table}.parquet")


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_incremental_raw_load_survives_restart(spark, edge_dir, tmp_path):
    src, state = str(tmp_path / "landing"), str(tmp_path / f"state-{uuid.uuid4().hex}")
    _land_in_parts(spark, edge_dir, src, [0])
    landing_log.ingest(spark, src, state, files_per_trigger=1)
    _land_in_parts(spark, edge_dir, src, [1, 2])
    landing_log.ingest(spark, src, state, files_per_trigger=1)
    landing_log.ingest(spark, src, state)
    got = rawload.raw_as_json(landing_log.raw_from_log(spark, state))
    want = jobs.raw_match_load(spark, edge_dir)
    assert _as_set(got) == _as_set(want)
    rejects = landing_log.rejects_from_log(spark, state)
    assert _as_set(rejects) == _as_set(jobs.raw_load_rejects(spark, edge_dir))


def test_landing_volume_counts_every_version_once(spark, edge_dir, tmp_path):
    src = str(tmp_path / "landing")
    _land_in_parts(spark, edge_dir, src, [0, 1, 2])
    vol = jobs.landing_volume_by_hour(spark, src)
    totals = {r.source: r for r in vol.groupBy("source").agg(
        F.sum("files").alias("files"), F.sum("documents").alias("documents"),
        F.sum("rejects").alias("rejects")).collect()}
    files = totals["match_files"]
    assert (files.files, files.documents, files.rejects) == (8, 6, 4)
    lines = totals["match_lines"]
    assert (lines.files, lines.documents, lines.rejects) == (1, 2, 2)


def test_live_team_totals_match_batch(spark, edge_dir, tmp_path):
    src, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land_in_parts(spark, edge_dir, src, [0, 1])
    live_totals.run_live_totals(spark, src, state, files_per_trigger=1)
    _land_in_parts(spark, edge_dir, src, [2])
    table = live_totals.run_live_totals(spark, src, state, files_per_trigger=1)
    got = _as_set(live_totals.live_totals_table(spark, table))
    d = MatchData(spark, edge_dir)
    batch = d.balls_corrected.groupBy("match_type", "match_type_number", "team_name").agg(
        F.sum("total_runs").alias("runs"), F.sum("counted_wickets").alias("wickets")).join(
        d.latest.select("match_type", "match_type_number", "revision"), ["match_type", "match_type_number"])
    assert got == _as_set(batch.select("match_type", "match_type_number", "team_name", "runs", "wickets",
                                       "revision"))
