import duckdb
import pytest

from wicketry import jobs
from wicketry.reference_sql import reference_sql


def _canon(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            if v is not None and type(v).__name__ == "Decimal":
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("match_files", "match_lines", "venue_registry"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert _canon(got) == _canon(expected)
