"""Revision changes, read back: applying them to the earlier document gives the later one."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from wicketry import jobs

# Stands for a value that is not there.
ABSENT = object()


def _document(revision, info, innings=()):
    """A made-up match document."""
    return {"meta": {"revision": revision}, "info": {"match_type": "T20", "match_type_number": 7} | info, "innings": list(innings)}


FIRST = _document(1, {"a b'c": {"x": 1, "gone": None}, "teams": ["A", "B", "C"], "n": 1, "same": [1, {"k": 2}], "kind": {"o": 1}}, [{"team": "A"}])
SECOND = _document(2, {"a b'c": {"x": 2, "new": {"deep": []}}, "teams": ["A", "X"], "n": 1.0, "same": [1, {"k": 2}], "kind": [1]}, [{"team": "A", "overs": [1]}, {}])
THIRD = _document(3, {})


def _keys(path):
    return [int(i) if i else name or quoted.replace("\\'", "'")
            for name, quoted, i in re.findall(r"\.(\w+)|\['((?:[^'\\]|\\.)*)'\]|\[(\d+)\]", path)]


def _apply(document, rows):
    """The document after the changes of ``rows``."""
    out = json.loads(json.dumps(document))
    for row in rows:
        *above, last = _keys(row.path)
        at = out
        for key in above:
            at = at[key]
        if isinstance(at, list):
            at.extend([ABSENT] * (last + 1 - len(at)))
        at[last] = ABSENT if row.change == "removed" else json.loads(row.new_value)

    def present(v):
        if isinstance(v, dict):
            return {k: present(x) for k, x in v.items() if x is not ABSENT}
        return [present(x) for x in v if x is not ABSENT] if isinstance(v, list) else v
    return present(out)


def test_changes_lead_from_each_document_to_the_next(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    files = [("m.json", day(1), FIRST), ("m.json", day(2), SECOND), ("m.json", day(2), SECOND), ("copy.json", day(3), SECOND), ("n.json", day(4), THIRD)]
    spark.createDataFrame([(p, 1, t, json.dumps(d)) for p, t, d in files],
                          "file_path string, size_bytes bigint, last_modified timestamp, content string").write.parquet(f"{tmp_path}/match_files.parquet")
    spark.createDataFrame([], "file_path string, line_number bigint, last_modified timestamp, line string").write.parquet(
        f"{tmp_path}/match_lines.parquet")
    rows = jobs.document_revision_changes(spark, str(tmp_path)).collect()
    by_document = {}
    for r in rows:
        by_document.setdefault(r.stg_file_name, []).append(r)
    # The copy changes nothing, so it gives no rows.
    assert by_document.keys() == {"m.json", "n.json"}
    assert _apply(FIRST, by_document["m.json"]) == SECOND
    assert _apply(SECOND, by_document["n.json"]) == THIRD
    got = {(r.path, r.change, r.old_value, r.new_value) for r in by_document["m.json"]}
    assert got == {
        ("$.meta.revision", "changed", "1", "2"), ("$.info['a b\\'c'].x", "changed", "1", "2"),
        ("$.info['a b\\'c'].gone", "removed", "null", None), ("$.info['a b\\'c'].new", "added", None, '{"deep":[]}'),
        ("$.info.teams[1]", "changed", '"B"', '"X"'), ("$.info.teams[2]", "removed", '"C"', None),
        ("$.info.kind", "changed", '{"o":1}', "[1]"), ("$.innings[0].overs", "added", None, "[1]"), ("$.innings[1]", "added", None, "{}")}


def test_every_change_of_the_samples_is_a_leaf_or_one_sided(spark, data_root):
    rows = jobs.document_revision_changes(spark, f"{data_root}/sf0.001")
    both = rows.where(F.col("change") == "changed").select("old_value", "new_value").collect()
    assert not any(type(json.loads(a)) is type(json.loads(b)) and isinstance(json.loads(a), (dict, list)) for a, b in both)


def test_comparing_takes_each_side_apart_once(spark):
    from wicketry.operators.jsondiff import _members
    pair = spark.sql("select named_struct('path', '$', 'old', parse_json('[1, 2]'), 'new', parse_json('[1, 3]')) n")
    plan = pair.select(_members(F.col("n")).alias("m"))._jdf.queryExecution().analyzed().toString()
    # One object and one array reading for each of the two sides.
    assert plan.count("MapType(StringType,VariantType") + plan.count("ArrayType(VariantType") == 4, plan
