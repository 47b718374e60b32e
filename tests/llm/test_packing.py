import os
import random
import zlib

import numpy as np
import pytest

from wicketry.llm.packing import WordTokenizer, pack, pack_documents, plan_sequences
from wicketry.llm.token_counts import TokenTree, apply_edit, count_after_edits, with_token_trees


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordTokenizer(file.read())


def test_ids_equal_the_whole_tokenizer(tokenizer):
    rng = random.Random(1)
    texts = ["", "Don't STOP", "a<|endoftext|>b", "İstanbul ΟΔΟΣ é \x1cx", "ÀÉß÷×º _a__b1_2"] + [
        "".join(rng.choices("aZ19'stred_-.<>|éÀßŒ ſ²łж漢́ \n\t", k=60)) for _ in range(500)]
    for text in texts:
        whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), np.uint32).tolist() == whole


def best_fit_decreasing(counts, capacity):
    """Sequences needed when pieces are placed one by one, longest first, each in the tightest gap."""
    gaps = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= length]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_plan_places_every_length_within_the_capacity():
    rng = random.Random(3)
    for _ in range(100):
        capacity = rng.choice([1, 7, 60, 300])
        counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 40)))}
        taken: dict[int, list[tuple[int, int]]] = {}
        placed: dict[int, int] = {}
        for length, ranks, each, first, offset in plan_sequences(counts, capacity):
            placed[length] = placed.get(length, 0) + ranks
            for i in range(ranks):
                taken.setdefault(first + i // each, []).append((offset + i % each * length, length))
        assert placed == counts
        for parts in taken.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(taken) <= best_fit_decreasing(counts, capacity)


def test_pieces_cover_their_documents(documents, tokenizer, odd_texts):
    rows = pack_documents(documents([*odd_texts, (4, "one")]), with_ids=True).toPandas()
    for doc, text in odd_texts:
        own = rows[rows["doc_id"] == doc].drop_duplicates("piece").sort_values("piece")
        ids = np.concatenate(own["ids"].tolist())
        assert ids.tolist() == [*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in own["ids"]]
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 4096


def test_packing_nothing(documents):
    assert pack_documents(documents([])).count() == 0


def test_tree_follows_edits(tokenizer):
    rng = random.Random(3)
    for _ in range(60):
        text = "".join(rng.choices("ab ced\n ", k=rng.choice([0, 1, 5, 300, 2000])))
        tree = TokenTree.build(text, tokenizer)
        for _ in range(10):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 1, 3, 400])
            new = "".join(rng.choices("ab e\n", k=rng.choice([0, 1, 9, 200])))
            expected = text[:start] + new + text[end:]
            text, _ = apply_edit(text, tree, start, end, new, tokenizer)
            assert text == expected and tree.chars[1] == len(text)
            assert tree.total == len(tokenizer.encode(text)) // 4


def test_counts_before_and_after_edits(spark, tokenizer):
    edit = "array<struct<start: int, end: int, replacement: string>>"
    docs = spark.createDataFrame([
        (1, "hello wide world", [(6, 11, "")]), (2, None, [(0, 5, "new words")]), (None, "left alone", None),
        (3, "text", [None, (0, None, "x"), (90, 99, " end")])], f"doc_id bigint, text string, edits {edit}")
    rows = {r["doc_id"]: (r["n_tokens"], r["n_tokens_after"]) for r in count_after_edits(with_token_trees(docs)).collect()}
    count = lambda text: len(tokenizer.encode(text)) // 4
    assert rows == {1: (count("hello wide world"), count("hello world")), 2: (0, count("new words")),
                    None: (count("left alone"),) * 2, 3: (count("text"), count("text end"))}


def test_stored_trees_follow_later_edits(spark, tokenizer):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["plain", "words", "Here,", "x1\n"], k=4000)) for i in range(4)}
    stored = with_token_trees(spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, n_tokens string"))
    new = spark.createDataFrame([(9, "not counted yet", None, None, None)], stored.schema)
    stored, texts[9] = stored.union(new), "not counted yet"
    for run in range(3):
        changes = {i: (rng.randint(0, len(t)), rng.randint(0, 30), rng.choice(["", "a b", "new"])) for i, t in texts.items()}
        edits = spark.createDataFrame([(i, [(a, a + n, new)]) for i, (a, n, new) in changes.items()],
                                      "doc_id long, edits array<struct<start: int, end: int, replacement: string>>")
        rows = count_after_edits(stored.join(edits, "doc_id", "left")).cache()
        for row in rows.collect():
            start, n, new = changes[row["doc_id"]]
            before = texts[row["doc_id"]]
            texts[row["doc_id"]] = after = before[:start] + new + before[start + n:]
            assert row["text"] == after and row["chars_encoded_again"] < 60
            assert (row["n_tokens"], row["n_tokens_after"]) == tuple(len(tokenizer.encode(t)) // 4 for t in (before, after))
        stored = rows.drop("n_tokens", "n_tokens_after", "chars_encoded_again")


def test_wide_columns_meet_their_own_rows(spark):
    pieces = spark.createDataFrame([(i % 5 or None, 0, 1 + i % 3, f"text {i}", i) for i in range(300)],
                                   "doc_id long, piece int, length int, text string, nth int")
    packed = pack(pieces, 8, wide=("text",))
    assert packed.columns == ["doc_id", "piece", "length", "text", "nth", "sequence_id", "offset"]
    rows = packed.toPandas()
    assert sorted(rows["nth"]) == list(range(300)) and (rows["text"] == "text " + rows["nth"].astype(str)).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()


def test_other_columns_stay(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "a"), (1, 0, 5, "b"), (None, 1, 3, None)], "doc_id long, piece int, length int, offset string")
    rows = pack(pieces.withColumn("tag", pieces["offset"]), 8).collect()
    assert sorted((r["length"], r["tag"] or "") for r in rows) == [(3, ""), (5, "a"), (5, "b")]
    assert len({r["sequence_id"] for r in rows}) == 2
