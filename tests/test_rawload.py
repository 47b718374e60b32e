from pyspark.sql import functions as F

from wicketry import jobs


def test_accepted_and_rejected_records(spark, edge_dir):
    raw = jobs.raw_match_load(spark, edge_dir)
    got = {(r.stg_file_name, r.stg_file_row_number) for r in raw.collect()}
    assert got == {
        ("tri/9001.json", 1), ("tri/9002.json", 1), ("tri/batch.json", 1), ("tri/batch.json", 2),
        ("tri/batch.json", 3), ("exports/history-0000001.jsonl", 1), ("exports/history-0000001.jsonl", 5),
    }
    rejects = {(r.stg_file_name, r.stg_file_row_number, r.reason)
               for r in jobs.raw_load_rejects(spark, edge_dir).collect()}
    assert rejects == {
        ("tri/batch.json", 4, "missing_root"), ("tri/broken.json", 1, "invalid_json"),
        ("tri/junk.json", 1, "invalid_json"), ("tri/dupkey.json", 1, "invalid_json"),
        ("exports/history-0000001.jsonl", 3, "invalid_json"),
        ("exports/history-0000001.jsonl", 4, "missing_root"),
    }
    assert jobs.raw_document_count(spark, edge_dir).first().document_count == 7


def test_current_version_and_lineage(spark, edge_dir):
    raw = jobs.raw_match_load(spark, edge_dir)
    row = raw.where(F.col("stg_file_name") == "tri/9002.json").first()
    assert '"revision":2' in row.meta
    keys = {r.stg_file_name: r.stg_file_hashkey for r in raw.collect()}
    batch_keys = {r.stg_file_hashkey for r in raw.where(F.col("stg_file_name") == "tri/batch.json").collect()}
    assert len(batch_keys) == 1
    line_keys = {r.stg_file_hashkey for r in raw.where(F.col("stg_file_name").startswith("exports")).collect()}
    assert len(line_keys) == 1 and len(set(keys.values())) == 4


def test_landed_file_listing(spark, edge_dir):
    listing = {r.file_path: r for r in jobs.landed_file_listing(spark, edge_dir).collect()}
    assert len(listing) == 8
    assert listing["tri/empty.json"].size_bytes == 0
    from edge_fixture import LINES
    assert listing["exports/history-0000001.jsonl"].size_bytes == sum(len(t.encode()) + 1 for _, _, t in LINES)


def test_staged_file_preview_one_file(spark, edge_dir):
    rows = jobs.staged_file_preview(spark, edge_dir, file_path="tri/batch.json").collect()
    assert sorted(r.stg_file_row_number for r in rows) == [1, 2, 3]
    assert jobs.staged_file_preview(spark, edge_dir, file_path="tri/nothing.json").count() == 0
