"""Finds documents that contain benchmark items, word edits included.

A window of a document is compared with an item of the same length through the
CGK embedding: a random walk over the words that turns edit distance into
Hamming distance.  Walks are repeated, and from each several small sets of
positions are sampled; a window whose sample equals the item's in any of them
is a candidate (locality-sensitive hashing).  Candidates are then verified by
exact edit distance in words.

Windows are laid only where they can match.  An item with at most ``k`` edits,
cut into ``k + 1`` pieces, keeps one piece unchanged, so a document is first
searched for the opening words of the pieces.

In scripts written without spaces every character counts as a word.  Items too
short for edits to mean anything are looked up verbatim.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.tables import read_table

_GRAM = 3
# Items held by a task at once; a larger benchmark is searched block by block.
BLOCK_CHARS = 4_000_000
_WALKS, _SAMPLES, _POSITIONS = 4, 24, 3
_WINDOWS = 20_000
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff])")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _words(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _grams(words: np.ndarray, size: int = _GRAM) -> np.ndarray:
    n = len(words) - size + 1
    gram = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        gram = (gram ^ words[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    return gram


def cgk_embed(windows: np.ndarray, walk: int) -> np.ndarray:
    """Embed each row of word hashes into three times its length.

    At every step the current word is written down, and a random bit of the
    step and the word tells whether to go on to the next word.  Two sequences
    that differ by an edit soon fall into step again.
    """
    count, n = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    out = np.empty((count, 3 * n), np.uint64)
    at, rows = np.zeros(count, np.int64), np.arange(count)
    for step in range(3 * n):
        word = padded[rows, at]
        out[:, step] = word
        move = _mix(word + np.uint64((walk * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(63)
        at = np.minimum(at + move.astype(np.int64), n)
    return out


def _signatures(windows: np.ndarray) -> np.ndarray:
    """One value per window and sample of embedded positions."""
    n = windows.shape[1]
    found = []
    for walk in range(_WALKS):
        embedded = cgk_embed(windows, walk)
        places = np.random.default_rng(walk).integers(0, 3 * n, (_SAMPLES, _POSITIONS))
        value = np.zeros((len(windows), _SAMPLES), np.uint64)
        for i in range(_POSITIONS):
            value = _mix(value * np.uint64(31) + embedded[:, places[:, i]])
        found.append(value)
    return np.concatenate(found, axis=1)


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The least edits between ``item`` and any stretch of ``region``, and where that stretch ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item):
        best = np.minimum(row[:-1] + (region != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i + 1], best]) - steps) + steps
    return int(row.min()), int(row.argmin())


class _Searcher:
    """Searches documents for ``items``; those under ``min_words`` words only verbatim."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float, min_words: int):
        self.items, grams = [], []
        short: dict[int, list[tuple[int, int]]] = {}  # number of words: hash of all words, place
        for item_id, text in items:
            words = _words(text)
            n = len(words)
            if not n:
                continue
            place = len(self.items)
            if n < max(min_words, _GRAM):
                self.items.append((item_id, words, 0, None))
                short.setdefault(n, []).append((int(_grams(words, n)[0]), place))
                continue
            edits = min(int(tolerance * n), n // _GRAM - 1)
            self.items.append((item_id, words, edits, _signatures(words[None, :])[0]))
            of_item = _grams(words)
            grams += [(of_item[start], place, start) for start in
                      (n * piece // (edits + 1) for piece in range(edits + 1))]
        self.short = {n: (np.array([h for h, _ in sorted(own)], np.uint64), [p for _, p in sorted(own)])
                      for n, own in short.items()}
        self.grams = np.array([g[0] for g in grams], np.uint64)
        order = np.argsort(self.grams, kind="stable")
        self.grams = self.grams[order]
        self.place = np.array([g[1] for g in grams], np.int64)[order]
        self.offset = np.array([g[2] for g in grams], np.int64)[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.grams >> np.uint64(44)] = True

    def starts(self, words: np.ndarray) -> np.ndarray:
        """Pairs (item, first word) where an opening of one of the item's pieces lies in place."""
        grams = _grams(words)
        at = np.flatnonzero(self.seen[grams >> np.uint64(44)])
        first = np.searchsorted(self.grams, grams[at], side="left")
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.unique(np.stack([self.place[rows], np.repeat(at, count) - self.offset[rows]], axis=1), axis=0)

    def verbatim(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Short items in the document: item place and where its first occurrence ends."""
        for n, (hashes, places) in self.short.items():
            grams, first = np.unique(_grams(words, n), return_index=True)
            at = np.searchsorted(grams, hashes)
            for i in np.flatnonzero(at < len(grams)):
                if grams[at[i]] == hashes[i]:
                    yield places[i], int(first[at[i]]) + n

    def search(self, documents: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
        """Rows (document, item place, edits, last word) of verified matches."""
        wanted: dict[int, list[np.ndarray]] = {}
        for doc, words in enumerate(documents):
            for place, start in self.starts(words):
                edits, n = self.items[place][2], len(self.items[place][1])
                shifts = np.unique(np.clip(np.arange(start - edits, start + edits + 1), 0, max(len(words) - n, 0)))
                wanted.setdefault(int(place), []).append(np.stack([np.full(len(shifts), doc), shifts], axis=1))
        found = {(doc, place): (0, end) for doc, words in enumerate(documents) for place, end in self.verbatim(words)}
        for place, pairs in wanted.items():
            item_id, item, edits, signature = self.items[place]
            windows = np.unique(np.concatenate(pairs), axis=0)
            for block in np.array_split(windows, -(-len(windows) // _WINDOWS)):
                texts = np.zeros((len(block), len(item)), np.uint64)
                for i, (doc, start) in enumerate(block):
                    part = documents[doc][start:start + len(item)]
                    texts[i, :len(part)] = part
                alike = (_signatures(texts) == signature).any(axis=1)
                last = (-1, -1)
                for doc, start in block[alike]:
                    if last[0] == doc and start <= last[1]:
                        continue  # inside the region just verified
                    low, high = max(start - edits, 0), start + len(item) + 2 * edits
                    last = (doc, start + edits)
                    distance, end = edit_distance_within(item, documents[doc][low:high])
                    if distance <= edits and distance < found.get((doc, place), (edits + 1, 0))[0]:
                        found[doc, place] = (distance, low + end)
        return [(int(doc), place, distance, int(end)) for (doc, place), (distance, end) in found.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.2, min_words: int = 8) -> DataFrame:
    """``doc_id, item_id, edits, item_words, end_word`` for each item found in a document.

    A document contains an item when some stretch of it differs in at most
    ``tolerance`` times the item's words, or, for items of fewer than
    ``min_words`` words, equals it.  Case and white space don't count.  Null and
    blank texts contain nothing and are found nowhere.  Repeated rows give
    repeated results.  The benchmark is
    held by the tasks in blocks of bounded size, and each block is searched in all
    documents.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    wanted = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text")
    found = None
    for block in range(blocks):
        items = [tuple(row) for row in wanted.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()]

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            searcher = _Searcher(items, tolerance, min_words)
            for batch in batches:
                ids = batch["doc_id"].astype("Int64").array
                rows = searcher.search([_words(t) for t in batch["text"]]) if searcher.items else []
                frame = pd.DataFrame(
                    [(searcher.items[p][0], e, len(searcher.items[p][1]), end) for _, p, e, end in rows],
                    columns=["item_id", "edits", "item_words", "end_word"])
                frame["item_id"] = frame["item_id"].astype("Int64")
                frame.insert(0, "doc_id", ids[[d for d, *_ in rows]])
                yield frame

        part = docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
            search, "doc_id bigint, item_id bigint, edits int, item_words int, end_word bigint")
        found = part if found is None else found.union(part)
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, min_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged.

    Items of fewer than ``min_words`` words, such as one-word answers, occur in
    ordinary text and condemn no document.  Rows are told apart by a 64-bit
    hash of ``doc_id`` and text, so a null or repeated ``doc_id`` does no harm.
    """
    row = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks(docs.select(row.alias("doc_id"), "text"), benchmark).where(F.col("item_words") >= min_words)
    keyed = docs.select(row.alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of word edits."""
    return benchmark_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
