"""Whole documents are large rows: what reading and flattening them must not do."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.plans import clean, quality
from wicketry.session import RECOMMENDED_CONF
from wicketry.sources import rawload

BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def _raw(spark, innings):
    # A match document made up for the test.
    doc = json.dumps({"meta": {}, "info": {"match_type_number": 1, "teams": ["Avon", "Brent"],
                                           "players": {"Avon": ["A1"], "Brent": ["B1"]}}, "innings": innings})
    files = spark.createDataFrame([("a.json", len(doc), dt.datetime(2024, 1, 1), doc)],
                                  "file_path string, size_bytes bigint, last_modified timestamp, content string")
    return rawload.accepted_documents(rawload.classify(rawload.file_records(files)))


def test_streams_read_few_documents_at_once(spark, edge_dir, tmp_path):
    spark.conf.unset(BATCH_ROWS)
    jobs.incremental_raw_load(spark, edge_dir, str(tmp_path / "state"))
    assert int(spark.conf.get(BATCH_ROWS)) <= 256


def test_refresh_reads_few_documents_at_once(spark, edge_dir, tmp_path):
    spark.conf.unset(BATCH_ROWS)
    jobs.full_refresh(spark, edge_dir, str(tmp_path / "warehouse"))
    assert int(spark.conf.get(BATCH_ROWS)) == int(RECOMMENDED_CONF[BATCH_ROWS]) <= 256


def test_innings_are_cast_once(spark):
    raw = _raw(spark, []).select("info", "innings", *rawload.LINEAGE).checkpoint()
    for deliveries in (clean.delivery_clean(raw), clean.balls(raw)):
        plan = deliveries._jdf.queryExecution().optimizedPlan().toString()
        # Besides the match number, one value is taken out of the document.
        assert len(re.findall(r"variant_get\((?!info)", plan)) == 1, plan


def test_values_of_other_types_are_null_by_themselves(spark):
    rows = clean.balls(_raw(spark, [{"team": "Avon", "overs": [{"over": "0", "deliveries": [
        {"batter": "A1", "bowler": 7, "runs": {"batter": "four", "extras": "1", "total": 5}, "extras": [], "wickets": {}},
        "no delivery", None]}, {"over": 1, "deliveries": {}}]}, 3])).orderBy("ball_number").collect()
    assert [(r.over, r.ball_number, r.batter, r.bowler, r.batter_runs, r.extras_runs, r.total_runs) for r in rows] == [
        (0, 1, "A1", "7", None, 1, 5), (0, 2, None, None, None, None, None), (0, 3, None, None, None, None, None)]


def test_unlisted_players_are_counted_before_joins(spark):
    ball = {"batter": "A1", "non_striker": "A9", "bowler": "A1", "runs": {}}
    raw = _raw(spark, [{"team": "Avon", "overs": [{"over": 0, "deliveries": [ball, ball]}]}]).checkpoint()
    report = quality.roster_consistency(raw, clean.balls_with_doc(raw))
    assert sorted((r.role, r.player_name, r.ball_count) for r in report.collect()) == [
        ("bowler", "A1", 2), ("non_striker", "A9", 2)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    # Below the innermost join, the deliveries are grouped.
    assert "Aggregate" in plan[plan.rindex("Join Inner"):plan.rindex("Generate posexplode")]


def test_lines_of_one_export_are_parsed_in_several_tasks(spark):
    # Match documents made up for the test.
    lines = spark.range(1, 65).coalesce(1).selectExpr(
        "'exports/a.jsonl' file_path", "id line_number", "timestamp'2024-01-01' last_modified",
        """'{"meta": {}, "info": {}, "innings": []}' line""")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        parsed = rawload.line_records(lines).select("doc", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(parsed) == 64
    assert len({r.task for r in parsed}) > 1
