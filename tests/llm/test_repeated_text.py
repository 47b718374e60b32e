"""Passages and strings that occur again, against plain Python over all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from wicketry.llm import passage_dedup, shared_windows, suffix_dedup
from wicketry.llm.fm_index import FMIndex
from wicketry.llm.passage_dedup import remove_repeated_passages
from wicketry.llm.suffix_dedup import remove_repeated_strings, suffix_array


def cut(units, size, is_repeated):
    gone = [False] * len(units)
    for i in range(len(units) - size + 1):
        if is_repeated(tuple(units[i:i + size])):
            gone[i:i + size] = [True] * size
    return gone


@pytest.fixture(scope="module")
def texts(odd_texts):
    """The odd texts and made-up ones put together from a few phrases."""
    rng = random.Random(5)
    phrases = [" ".join(rng.choices("the of a in river stone light".split(), k=rng.randint(3, 40))) for _ in range(12)]
    return odd_texts + [(100 + i, "\n".join(rng.choices(phrases, k=rng.randint(1, 12)))) for i in range(60)]


def test_passages_of_earlier_documents_go(documents, texts):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in remove_repeated_passages(documents(texts)).collect()}
    words = {i: (t or "").encode().split() for i, t in texts}
    first = {}
    for i, ws in sorted(words.items()):
        for k in range(len(ws) - 12):
            first.setdefault(tuple(ws[k:k + 13]), i)
    assert len(got) == len(texts)
    for i, ws in words.items():
        gone = cut(ws, 13, lambda w: first[w] < i)
        kept = b" ".join(w for w, g in zip(ws, gone) if not g).decode()
        assert got[i] == (len(ws), sum(gone), kept)


def test_strings_that_occur_twice_go(documents, texts):
    size = 80
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in remove_repeated_strings(documents(texts), size).collect()}
    raw = {i: (t or "").encode() for i, t in texts}
    count = Counter(b[k:k + size] for b in raw.values() for k in range(len(b) - size + 1))
    for i, b in raw.items():
        gone = cut(b, size, lambda w: count[bytes(w)] > 1)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert got[i] == (len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g))


@pytest.mark.parametrize("module, remove", [
    (passage_dedup, remove_repeated_passages), (suffix_dedup, lambda docs: remove_repeated_strings(docs, 80))])
def test_crowded_lanes_are_dealt_out(documents, texts, monkeypatch, module, remove):
    docs, most, decide = documents(texts), 3000, shared_windows.decide_windows
    expected = sorted(remove(docs).collect())

    def bounded(docs, kind, judge, *others, **options):
        def judge_few(contents, *known):
            if sum(map(len, contents)) > most:
                raise ValueError("too much text in one task")
            return judge(contents, *known)

        return decide(docs, kind, judge_few, *others, **options)

    monkeypatch.setattr(shared_windows, "_BYTES_A_SHARD", most)
    monkeypatch.setattr(module, "decide_windows", bounded)
    assert sorted(remove(docs).collect()) == expected


def test_null_ids_and_empty_tables(documents):
    text = " ".join(f"w{i}" for i in range(200))
    rows = remove_repeated_passages(documents([(None, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (2, 200)]
    rows = remove_repeated_strings(documents([(None, text), (1, text)])).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_strings(documents([])).count() == 0


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 20, 90]))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_of_large_numbers():
    rng = random.Random(6)
    text = [rng.choice([1, 2, 2_199_999, 2_200_000]) for _ in range(300)]
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_backward_search_counts_patterns():
    rng = random.Random(4)
    text = [rng.randint(1, 5) for _ in range(400)] + [0]
    index = FMIndex(np.array(text), 6)
    for _ in range(200):
        pattern = [rng.randint(1, 5) for _ in range(rng.randint(1, 6))]
        low, high = np.array([0]), np.array([len(text)])
        for symbol in reversed(pattern):
            low, high = index.extend(np.array([symbol]), low, high)
        places = [i for i in range(len(text)) if text[i:i + len(pattern)] == pattern]
        assert sorted(index.order[low[0]:high[0]].tolist()) == places
