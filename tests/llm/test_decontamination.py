import random

import pytest

from wicketry.llm import decontamination
from wicketry.llm.decontamination import benchmark_leaks, drop_leaking_documents


def invented(rng, n):
    return [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randint(0, 60)}" for _ in range(n)]


@pytest.fixture(scope="module")
def planted():
    """Items, and documents that hold one of them with up to a fifth of its words edited."""
    rng = random.Random(6)
    items = [invented(rng, rng.randint(10, 60)) for _ in range(40)]
    docs = []
    for i in range(200):
        words = list(items[i % 40])
        for _ in range(rng.randint(0, min(len(words) // 5, len(words) // 3 - 1))):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1])] = rng.choice([[], ["other"]])
        docs.append((i, " ".join([*invented(rng, rng.randint(0, 300)), *words, *invented(rng, rng.randint(0, 300))])))
    clean = [(1000 + i, " ".join(invented(rng, 400))) for i in range(100)]
    return [(i, " ".join(words)) for i, words in enumerate(items)], docs, clean


def test_edited_items_are_found_and_clean_documents_are_not(spark, documents, planted):
    items, docs, clean = planted
    benchmark = spark.createDataFrame([*items, (90, None), (91, "not there"), (92, "")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(docs + clean), benchmark).collect()}
    expected = {(i, i % 40) for i, _ in docs}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)


def test_a_large_benchmark_is_searched_block_by_block(spark, documents, planted, monkeypatch):
    items, docs, _ = planted
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = benchmark_leaks(documents(docs[:40]), benchmark).count()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 4000)
    assert benchmark_leaks(documents(docs[:40]), benchmark).count() == whole


def least_edits(item, words):
    """Edits between the item and the stretch of the words that is most like it."""
    row = [0] * (len(words) + 1)
    for i, word in enumerate(item):
        last, row = row, [i + 1]
        for j, other in enumerate(words):
            row.append(min(last[j] + (word != other), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_short_items_are_found_verbatim_and_agree_with_a_full_search(spark, documents):
    rng = random.Random(3)
    items = [[f"w{rng.randint(0, 9)}" for _ in range(n)] for n in (1, 2, 3, 3, 4, 5, 7)]
    items += [invented(rng, n) for n in (8, 9, 12, 15)]
    docs = []
    for i in range(120):
        words = [f"w{rng.randint(0, 12)}" for _ in range(rng.randint(0, 60))]
        planted = list(items[i % len(items)])
        if i % 3 == 0:
            planted[rng.randrange(len(planted))] = "edited"
        at = rng.randint(0, len(words))
        docs.append((i, words[:at] + planted + words[at:]))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_leaks(
        documents([(i, "  ".join(w).upper()) for i, w in docs]), benchmark).collect()}
    expected = {}
    for doc, words in docs:
        for item_id, item in enumerate(items):
            allowed = min(len(item) // 5, len(item) // 3 - 1) if len(item) >= 8 else 0
            edits = least_edits(item, words)
            if edits <= allowed:
                expected[doc, item_id] = edits
    assert found == expected


def test_items_in_scripts_without_spaces(spark, documents):
    short, long = "\u660e\u65e5\u306f\u96e8", "".join(chr(0x4E00 + 37 * i) for i in range(30))
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id bigint, text string")
    docs = documents([(1, f"\u5929\u6c17{short}\u3067\u3059"), (2, f"\u524d{long[:11]}\u5225{long[12:]}\u5f8c"),
                      (3, short[:3]), (4, "plain text")])
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (2, 2, 1)}


def test_leaking_documents_go(spark, documents, planted):
    items, _, clean = planted
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents([(1, items[3][1].upper()), (2, None), (None, "nothing of it"), (None, items[4][1]), *clean[:2]])
    left = drop_leaking_documents(docs, benchmark)
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(2, None), (None, "nothing of it"), *clean[:2]}
    answers = spark.createDataFrame([(1, "nothing"), (2, "nothing of it")], "item_id bigint, text string")
    assert drop_leaking_documents(docs, answers.limit(1)).count() == docs.count()
    assert drop_leaking_documents(docs, answers).count() == docs.count() - 1
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks(documents([]), benchmark).count() == 0
