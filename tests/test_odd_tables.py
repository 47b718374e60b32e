"""Key invariants over the sample landing area with nulls, repeated rows and keys."""

import os

import pytest

from wicketry import jobs

KEYS = {
    "landed_file_listing": ["file_path"],
    "raw_match_load": ["stg_file_name", "stg_file_row_number"],
    "raw_load_rejects": ["stg_file_name", "stg_file_row_number"],
    "match_detail_latest": ["match_type", "match_type_number"],
    "delivery_clean_corrected": ["match_type", "match_type_number", "innings_number", "over_number",
                                 "ball_number"],
    "team_dim": ["team_name"],
    "venue_registry_latest": ["name_key", "city_key"],
    "match_fact_corrected": ["match_type", "match_id"],
    "batting_scorecard": ["match_type", "match_type_number", "innings_number", "batter"],
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd sample")
    return folder


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_hold(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    key = KEYS[name]
    assert df.count() == df.select(*key).distinct().count()


def test_raw_and_rejects_partition_the_records(spark, odd_dir):
    raw = jobs.raw_match_load(spark, odd_dir).select("stg_file_name", "stg_file_row_number")
    rejects = jobs.raw_load_rejects(spark, odd_dir).select("stg_file_name", "stg_file_row_number")
    assert raw.intersect(rejects).count() == 0
    assert jobs.raw_document_count(spark, odd_dir).first().document_count == raw.count()
