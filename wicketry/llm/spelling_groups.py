"""Groups the spelling variants of a corpus: which rare words are a frequent word with one letter wrong.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words have nearly the same letters: the squared distance of their
letter counts is at most two.  NumPy finds such pairs as Gram products of blocks
of letter counts, and only those pairs are compared letter by letter.

Blocks are kept small by what near words share.  The one edit lies either in the
first or in the second half of a word, so the other half is equal, and both words
lie in the block of that half and of their length (or of adjacent lengths).  A
block with too many words is cut further: its differing half is halved again,
until the blocks are small.  No pair is lost by that, and each is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.session import staged_table

MIN_LETTERS = 7
MIN_COUNT = 2
# A form must be this many times as frequent as its variant.
FORM_RATIO = 10
# Words of a block before it is cut further.  In the finest blocks words differ in
# one or two given letters only, which bounds them by themselves.
BLOCK_WORDS = 1_000
_PRODUCT_ROWS = 256
_COUNTED_WORDS = 200_000
_RUN = re.compile(rb"[a-z\xc0-\xff]+")


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text: runs of Latin letters as Latin-1 bytes, A-Z in lower case."""
    return _RUN.findall((text or "").encode("latin-1", "replace").lower())


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the whole texts of ``docs`` (null: no words).

    Every task adds up its own words before the shuffle, so a word found in
    every document is a few rows there.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series([w.decode("latin-1") for w in held], dtype=object),
                                 "n": pd.Series(list(held.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                held.update(letter_runs(text))
                if len(held) > _COUNTED_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(words: list[bytes], group: np.ndarray) -> np.ndarray:
    """One row per word: how often it has each letter, in 32 columns, and its group.

    Letters that share a column can only bring words closer, so no near pair is
    lost.  Different groups lie too far apart in the last column to be near.
    """
    letters = np.frombuffer(b"".join(words), np.uint8) & 31
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * 33 + letters, minlength=33 * len(words)).reshape(-1, 33).astype(np.float32)
    counts[:, 32] = 2 * (group - group[0])
    return counts


def _close_pairs(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rows at a squared distance of at most two, by products of blocks of rows."""
    square = np.einsum("ij,ij->i", counts, counts)
    for a in range(0, len(counts), _PRODUCT_ROWS):
        left = slice(a, a + _PRODUCT_ROWS)
        for b in range(a, len(counts), _PRODUCT_ROWS):
            right = slice(b, b + _PRODUCT_ROWS)
            distance = square[left, None] + square[None, right] - 2 * (counts[left] @ counts[right].T)
            i, j = np.nonzero(distance <= 2)
            i, j = i + a, j + b
            yield from zip(i[i < j].tolist(), j[i < j].tolist())


def _edit_within(a: bytes, b: bytes, length: int, low: int, high: int) -> bool:
    """Whether one edit turns ``a`` into ``b`` and its first possible place lies in ``low`` to ``high``.

    The shorter word has ``length`` letters; an edit at its very end counts to the last part.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(a) != length or a[:low] != b[:low]:
        return False
    at = low
    while at < length and a[at] == b[at]:
        at += 1
    if at >= high and high < length:
        return False
    return a[at + 1:] == b[at + 1:] if len(b) == length else a[at:] == b[at + 1:]


def _link(parts: int, limit: int):
    """Near words in a partition sorted by block.

    Output rows are ``word, n, other, other_n``, both ways; or for blocks beyond
    ``limit`` words ``word, n, length, part`` to be cut further.
    """
    def near(held: pd.DataFrame) -> pd.DataFrame:
        words = [w.encode("latin-1") for w in held["word"]]
        lengths, places = held["length"].tolist(), held["part"].tolist()
        pairs = [(i, j) for i, j in _close_pairs(_letter_counts(words, held["group"].to_numpy()))
                 if _edit_within(words[i], words[j], lengths[i], places[i] * lengths[i] // parts,
                                 (places[i] + 1) * lengths[i] // parts)]
        if not pairs:
            return pd.DataFrame()
        i, j = np.array(pairs).T
        one, two = np.concatenate([i, j]), np.concatenate([j, i])
        word, n = held["word"].to_numpy(object), held["n"].to_numpy()
        return pd.DataFrame({"word": word[one], "n": n[one], "other": word[two], "other_n": n[two],
                             "length": pd.array([pd.NA] * len(one), "Int64"), "part": pd.array([pd.NA] * len(one), "Int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, last, groups = None, None, 0

        def done(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
            """Whole blocks: single words have no partner, small blocks share a product."""
            size = frame.groupby("group")["group"].transform("size").to_numpy()
            shared = frame[size > 1]
            start = 0
            while start < len(shared):
                end = min(start + _PRODUCT_ROWS, len(shared))
                if end < len(shared):
                    end = int(np.searchsorted(shared["group"].to_numpy(), shared["group"].iat[end - 1], "right"))
                out = near(shared.iloc[start:end])
                if len(out):
                    yield out
                start = end

        def too_many(frame: pd.DataFrame) -> pd.DataFrame:
            return frame[["word", "n", "length", "part"]].assign(other=None, other_n=pd.array([pd.NA] * len(frame), "Int64"))

        spilled = False
        for batch in batches:
            key = batch["block"].to_numpy()
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            new[0] = last is None or key[0] != last
            batch["group"] = groups + np.cumsum(new)
            open_group, groups, last = groups, int(batch["group"].iat[-1]), key[-1]
            if spilled:
                more = batch["group"].to_numpy() == open_group
                if more.any():
                    yield too_many(batch[more])
                    batch = batch[~more]
                spilled = len(batch) == 0
                if spilled:
                    continue
            held = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            size = held.groupby("group")["group"].transform("size").to_numpy()
            width = (held["part"] + 1) * held["length"] // parts - held["part"] * held["length"] // parts
            crowded = (size > limit) & (width > 1).to_numpy()
            if crowded.any():
                yield too_many(held[crowded])
                spilled = bool(crowded[-1])
                held = held[~crowded]
            if spilled:
                rest = None
                yield from done(held)
            else:
                is_open = held["group"].to_numpy() == groups
                yield from done(held[~is_open])
                rest = held[is_open]
        if rest is not None:
            yield from done(rest)

    return run


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, other, other_n`` for every ordered pair of near words of ``words`` (distinct ``word``, with ``n``)."""
    # A word meets words of its own length and one longer, and as the longer one words one shorter.
    length = F.length("word").cast("bigint")
    left = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length"),
                        F.lit(0).cast("bigint").alias("part"))
    found, parts = [], 1
    while True:
        parts *= 2
        cut = left.select("word", "n", "length", F.explode(F.array(2 * F.col("part"), 2 * F.col("part") + 1)).alias("part"))
        low = F.floor(F.col("part") * F.col("length") / parts)
        high = F.floor((F.col("part") + 1) * F.col("length") / parts)
        rest = F.col("length") - high
        before = F.substring("word", F.lit(1), low.cast("int"))
        after = F.substring("word", (F.length("word") - rest + 1).cast("int"), rest.cast("int"))
        blocks = cut.where(low < high).withColumn("block", F.xxhash64("length", "part", before, after))
        linked = staged_table(
            blocks.repartition("block").sortWithinPartitions("block").mapInPandas(
                _link(parts, block_words),
                "word string, n bigint, other string, other_n bigint, length bigint, part bigint"), f"near-words-{parts}")
        found.append(linked.where("other is not null").select("word", "other", "other_n"))
        left = linked.where("other is null").select("word", "n", "length", "part")
        if left.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def spelling_groups(counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """For each word its standard form and the root that its forms lead to.

    ``counts`` has ``word`` (Latin letters) and ``n``; words that are shorter or
    rarer than the minimum, and nulls, take no part.  A word's ``form`` is its near
    word of largest ``n``, the first in code-point order where several are equal,
    if that is at least ``ratio`` times as frequent; else null.  ``root`` is the
    last of the forms reached from the word: itself where it has none.  Also
    returns ``n``, ``n_near`` (near words) and ``form_n``.
    """
    words = staged_table(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other"))).alias("best"))
    form_n = -F.col("best.n")
    judged = staged_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.col("best.other")).alias("form"),
        F.when(form_n >= ratio * F.col("n"), form_n).alias("form_n")), "word-forms")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step multiplies n by the ratio, so chains are short; every round doubles the steps taken.
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while min_count * ratio ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged_table(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word-roots")
        steps *= 2
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
