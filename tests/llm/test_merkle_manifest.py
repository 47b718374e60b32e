import hashlib

from pyspark.sql import functions as F

from wicketry.llm import merkle_manifest
from wicketry.llm.merkle_manifest import fold, manifest_proofs, row_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_roots_and_proofs_against_plain_hashing(spark, monkeypatch):
    # Blocks of four nodes, so that the larger groups have several stored levels.
    monkeypatch.setattr(merkle_manifest, "_LEVELS", 2)
    rows = [(i, f"text ü {i}", "en" if i % 3 else None, "own") for i in range(70)]
    rows += [(200, "alone", "", "own"), (None, None, "de", "own"), (None, None, "de", "own"), (5, "x" * 50_000, "de", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, leaf string").repartition(5)
    digest = row_digest("doc_id", "lang", "text")
    altered = docs.withColumn("found", F.when(F.col("doc_id") == 5, row_digest("doc_id", "lang", F.lit("other"))).otherwise(digest))
    got = manifest_proofs(altered, digest, "lang", "doc_id", keep=("found",)).withColumn(
        "folded", fold(F.col("found"), F.col("proof"))).collect()

    groups = {}
    for i, text, lang, _ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, _hash(_field(i), _field(lang), _field(text))))
    subroots = {lang: _root([leaf for *_, leaf in sorted(nodes)]) for lang, nodes in groups.items()}
    root = _root([subroots[lang] for lang in (None, "", "de", "en")])
    assert len(got) == len(rows)
    assert {r["root"] for r in got} == {root}
    assert {r["subroot"] for r in got} == set(subroots.values())
    assert sorted(r["leaf"] for r in got) == sorted(leaf for nodes in groups.values() for *_, leaf in nodes)
    assert {r["doc_id"] for r in got if r["folded"] != root} == {5}


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id bigint, lang string, text string")
    digest = row_digest("doc_id", "text")
    assert manifest_proofs(docs.limit(0), digest, "lang", "doc_id").count() == 0
    one = manifest_proofs(docs, digest, "lang", "doc_id").first()
    assert one["leaf"] == one["subroot"] == one["root"] == _hash("1:1", "1:a") and one["proof"] == []
