from pyspark.sql import functions as F

from wicketry import jobs
from wicketry.operators.keys import append_members, number_rows
from wicketry.plans.context import MatchData


def test_number_rows_dense_in_order(spark):
    # Made-up keys with repeats and a NULL, spread over many partitions.
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 1000).alias("k"))
    df = df.unionByName(spark.createDataFrame([(None,)], "k bigint"))
    out = number_rows(df, ["k"], "rid").collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, 5002))
    by_id = sorted(out, key=lambda r: r.rid)
    keys = [r.k for r in by_id]
    assert keys[0] is None and keys[1:] == sorted(k for k in keys[1:])


def test_append_members_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("c", 2)], "name string, id bigint")
    batch = spark.createDataFrame([("c",), ("b",), ("b",), ("d",)], "name string")
    new = append_members(stored, batch, ["name"], "id").collect()
    assert sorted((r.name, r.id) for r in new) == [("b", 3), ("d", 4)]
    grown = stored.unionByName(spark.createDataFrame(new))
    assert append_members(grown, batch, ["name"], "id").count() == 0


def test_flatten_chain_stays_in_the_jvm(spark, edge_dir):
    plan = jobs.delivery_clean(spark, edge_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_match_filter_reaches_before_flattening(spark, edge_dir):
    df = jobs.batter_runs(spark, edge_dir, number=9001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    innings_flatten = plan.find("posexplode(try_variant_get(innings")
    match_filter = plan.find("= 9001)")
    # The plan prints top-down: the match filter sits below (after) the
    # innings flatten, i.e. it runs on documents before they are flattened.
    assert 0 < innings_flatten < match_filter


def test_quality_reports(spark, edge_dir):
    dups = jobs.duplicate_documents(spark, edge_dir).collect()
    assert [(r.match_type_number, r.copies, r.file_count) for r in dups] == [(7001, 2, 1)]
    late = {r.match_type_number for r in jobs.late_arrivals(spark, edge_dir).collect()}
    assert late == {7001}
    hist = {r.match_type_number: r for r in jobs.revision_history(spark, edge_dir).collect()}
    assert hist[7001].documents == 2 and hist[9002].latest_revision == 2
    assert jobs.roster_consistency(spark, edge_dir).count() == 0
    assert jobs.scorecard_consistency(spark, edge_dir).count() == 0


def test_consistency_finds_planted_faults(spark):
    import datetime as dt

    from wicketry.plans import clean, quality
    from wicketry.sources import rawload

    # A made-up document: bowler Z is listed nowhere, the second ball's total
    # disagrees with its parts and the third lacks its run counts.
    doc = ('{"meta":{},"info":{"match_type_number":1,"teams":["P","Q"],"players":{"P":["p1","p2"],"Q":["q1"]}},'
           '"innings":[{"team":"P","overs":[{"over":0,"deliveries":['
           '{"batter":"p1","non_striker":"p2","bowler":"Z","runs":{"batter":1,"extras":0,"total":1}},'
           '{"batter":"p1","non_striker":"p2","bowler":"q1","runs":{"batter":1,"extras":1,"total":3},"extras":{"byes":1}},'
           '{"batter":"p1","non_striker":"p2","bowler":"q1"}]}]}]}')
    files = spark.createDataFrame([("f.json", len(doc), dt.datetime(2024, 1, 1), doc)],
                                  "file_path string, size_bytes bigint, last_modified timestamp, content string")
    raw = rawload.accepted_documents(rawload.classify(rawload.file_records(files)))
    roster = [(r.role, r.player_name, r.ball_count) for r in
              quality.roster_consistency(raw, clean.balls_with_doc(raw)).collect()]
    assert roster == [("bowler", "Z", 1)]
    rules = sorted((r.ball_number, r.rule) for r in quality.scorecard_consistency(clean.balls_with_doc(raw)).collect())
    assert rules == [(2, "total_mismatch"), (3, "missing_runs")]


def test_venue_feed(spark, edge_dir):
    latest = {(r.name_key, r.city_key): r for r in jobs.venue_registry_latest(spark, edge_dir).collect()}
    assert latest[("north oval", "bengaluru")].record_id == 2
    enriched = {(r.venue_name, r.city): r for r in jobs.venue_enrichment_upsert(spark, edge_dir).collect()}
    north = enriched[("North Oval", "Bengaluru")]
    assert north.source_record_id == 2 and north.lattitude is None and north.pitch == "green"
    assert enriched[("East Field", "Leeds")].source_record_id is None
    recon = {(r.venue, r.city): r.matched_name_key for r in jobs.venue_name_reconciliation(spark, edge_dir).collect()}
    assert recon[("North Oval", "Bengaluru")] == "north oval"


def test_json_leaves_round_trip(spark, edge_dir):
    leaves = jobs.json_leaf_paths(spark, edge_dir).where(
        (F.col("stg_file_name") == "tri/9001.json")).collect()
    paths = {r.path: (r.type, r.value) for r in leaves}
    assert paths["$.info.teams[1]"] == ("string", '"Brent"')
    assert paths["$.innings[0].overs[0].deliveries[1].extras.wides"] == ("number", "1")
    assert paths["$.meta.revision"] == ("number", "1")
    prof = {(r.generic_path, r.type): r.documents for r in jobs.json_path_profile(spark, edge_dir).collect()}
    assert prof[("$.innings[*].team", "string")] == 4


def test_corrected_children(spark, edge_dir):
    d = MatchData(spark, edge_dir)
    w = d.wickets_detail.where("match_type_number = 9001").orderBy("innings_number", "wicket_number").collect()
    assert [(r.player_out, r.counts_as_wicket, r.fielders) for r in w] == [
        ("A2", True, ["X"]), ("B1", True, []), ("X", False, [])]
    ex = sorted((r.extras_type, r.extra_runs) for r in d.extras_detail.where("match_type_number = 9001").collect())
    assert ex == [("legbyes", 2), ("noballs", 1), ("wides", 1)]
