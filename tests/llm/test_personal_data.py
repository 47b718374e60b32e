import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wicketry.llm.char_tagger import Tagger, _loss_gradients, allowed_moves, train
from wicketry.llm.personal_data import _IP, _WIDTH, KINDS, _emails, find_personal_data, sign_windows, training_examples

# All names, numbers and addresses here are made up for the tests.
SEEN = ["write to ann.lee{0}@mail{0}.example.com or call", "host 10.{0}.7.9 was down, said the log of host 7", "paid by 453201511283036{0} on monday",
        "ring +1 (555) 010-99{0}{0} after noon", "order {0}12 of 2024-0{0}-11 at 1{0}:30 came late", "nothing to see in this plain line"]


def _windows():
    return [f"{pad}{text.format(i)}{pad}" for i in range(10) for text in SEEN for pad in ("", " some other words ")]


@pytest.fixture(scope="module")
def tagger():
    return train(*training_examples(_windows()), kinds=len(KINDS), epochs=12)


@settings(deadline=None)
@given(st.text("a1.@-_ %", max_size=40))
def test_linear_patterns_match_the_plain_ones(text):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(_emails(text)) == [m.span() for m in plain.finditer(text)]
    dotted = text.replace("@", "2").replace("a", ".")
    assert [m.span() for m in _IP.finditer(dotted)] == [
        m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", dotted)]


def test_gradients_of_the_transitions():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(5, 2, 3)), rng.normal(size=(3, 3)) + allowed_moves(3)
    tags = np.array([[0, 1], [1, 2], [2, 0], [0, 1], [0, 2]])
    _, by_score, by_move = _loss_gradients(scores, moves, tags)
    for table, gradient, at in ((scores, by_score, (3, 1, 2)), (moves, by_move, (0, 1))):
        table[at] += 1e-4
        up = _loss_gradients(scores, moves, tags)[0]
        table[at] -= 2e-4
        down = _loss_gradients(scores, moves, tags)[0]
        table[at] += 1e-4
        assert abs((up - down) / 2e-4 - gradient[at]) < 1e-3


def test_held_out_windows(tagger: Tagger):
    texts, tags = training_examples([w.replace("ann.lee", "bo_k").replace("paid", "money sent") for w in _windows()[::3]], seed=99)
    found = tagger.tag(texts, _WIDTH)
    assert (found == tags)[tags > 0].mean() > 0.9
    assert (found[tags == 0] == 0).mean() > 0.98


def test_adds_what_the_patterns_miss_and_keeps_the_rest(documents, odd_texts, tagger):
    filler = "plain words without any number " * 20
    rows = [*odd_texts, (100, f"{filler}write to ann.lee4 (at) mail4.example.com or call"), (101, f"{filler}ring +1 (555) 010-9944 after noon"),
            (102, "paid by 4532015112830367 on monday"), (103, "9" * 5_000), (None, "host 10.4.7.9 was down"), (None, "host 10.4.7.9 was down")]
    got = {}
    for r in find_personal_data(documents(rows), tagger).collect():
        got.setdefault(r["doc_id"], []).append((r["known"], r["found"]))
    start = len(filler)
    assert got[100] == [("", f"email:{start + 9}:{start + 40}")]
    assert got[101] == [(f"phone:{start + 5}:{start + 22}",) * 2]
    assert got[102] == [("", "")]
    assert got[None] == [("ip:5:13", "ip:5:13")] * 2
    assert all(got[i] == [("", "")] for i, _ in odd_texts)


def test_tables_without_personal_data(documents):
    assert find_personal_data(documents([])).count() == 0
    assert find_personal_data(documents([(1, None), (2, "words only")])).select("found").distinct().collect() == [("",)]


def test_windows_cover_every_sign():
    text = "x" * 300 + "7" + "x" * 300
    assert any(s <= 300 - 32 and s + _WIDTH >= 300 + 32 for s in sign_windows(text))
    assert sign_windows("short 7") == [0] and sign_windows(None) == []
