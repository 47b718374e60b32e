import random

import pytest
from pyspark.sql import functions as F

from wicketry.llm.spelling_groups import near_words, spelling_groups, word_counts


def _near(a, b):
    """Exactly one inserted, deleted or replaced letter, by trying all places."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_of_odd_texts(documents, odd_texts):
    rows = [*odd_texts, (50, "Ärger ÄRGER don't 5xY")]
    counts = {r["word"]: r["n"] for r in word_counts(documents(rows)).collect()}
    assert (counts["Ärger"], counts["Ärger".replace("rger", "RGER").replace("RGER", "rger")], counts["don"], counts["xy"]) == (2, 2, 1, 1)
    assert counts["one"] == 1 and counts["é"] == 30 and counts["x" * 3000] == 1


@pytest.mark.parametrize("block_words", [1_000, 4])
def test_near_words_against_all_pairs(spark, block_words):
    # Few letters and one common start, so that blocks are crowded and have to be cut again.
    rng = random.Random(3)
    words = {"common" + "".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(250)}
    words |= {"ab" * 600, "ab" * 600 + "b", "aab" * 3, "ab" + "aab" * 2}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint").repartition(4)
    got = [(r["word"], r["other"]) for r in near_words(table, block_words).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if _near(a, b)}


def test_forms_roots_ties_and_empty_tables(spark):
    counts = spark.createDataFrame([
        ("sentence", 3000), ("sentense", 200), ("sentens", 9), ("sentenses", 20), ("sentensf", 200),
        ("rareword", 1), ("rarewords", 90), ("short", 50), ("shorts", 5), (None, 70), ("windowss", 2), ("windowsa", 30), ("windowsb", 30),
    ], "word string, n bigint").withColumn("root", F.lit("own column"))
    got = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in spelling_groups(counts).collect()}
    assert got["sentense"] == ("sentence", "sentence", 4, 3000)
    assert got["sentens"] == ("sentense", "sentence", 2, 200)
    assert got["windowss"] == ("windowsa", "windowsa", 2, 30)
    assert got["rarewords"] == (None, "rarewords", 0, None)
    assert "rareword" not in got and "short" not in got and None not in got
    assert spelling_groups(counts.limit(0)).count() == 0
