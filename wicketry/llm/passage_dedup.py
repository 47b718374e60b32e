"""Removes passages that an earlier document already has, by FM-indexes.

The stretches of text that may repeat are sharded so that all occurrences of a
passage lie in one shard (see ``shared_windows``).  Each shard builds a
compressed FM-index over its stretches and streams them through it: backward
search over the wavelet tree takes each position's match one word further at a
time, up to the threshold.  Matches that reach it are reported with the least
document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.fm_index import FMIndex
from wicketry.llm.shared_windows import WindowKind, decide_windows
from wicketry.llm.tables import read_table

WORDS = 13


def _gram_words(window: int) -> int:
    return max(1, min(6, window // 2))


def _reader(gram: int):
    def read(text: str | None):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        n = max(len(words) - gram + 1, 0)
        grams = np.zeros(n, np.uint64)
        for i in range(gram if n else 0):
            grams ^= hashes[i:n + i]
            grams *= np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(31)
        return grams, lambda a, b: b" ".join(words[a:b])

    return read


def least_documents(contents: list[bytes], least_doc: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of the distinct ``contents``: the least document among all that hold it."""
    places: dict[bytes, int] = {}
    split = [c.split(b" ") for c in contents]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    # Symbol 0 ends a stretch; no pattern holds it.
    text = np.array([s for words in split for s in (*(places.setdefault(w, len(places) + 1) for w in words), 0)], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    index = FMIndex(text, window)
    owner = np.repeat(least_doc, sizes + 1)
    least = owner.copy()
    ends = np.concatenate([np.arange(a + window, a + n + 1) for a, n in zip(starts.tolist(), sizes.tolist())])
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    for step in range(1, window + 1):
        low, high = index.extend(text[ends - step], low, high)
        # A match that only the stretch itself continues can't reach another one.
        shared = high - low > 1
        ends, low, high = ends[shared], low[shared], high[shared]
    if len(ends):
        by_order = np.append(owner[index.order], np.iinfo(np.int64).max)
        lows, first = np.unique(low, return_index=True)
        smallest = np.minimum.reduceat(by_order, np.stack([lows, high[first]], axis=1).ravel())[::2]
        least[ends - window] = smallest[np.searchsorted(lows, low)]
    return [least[a:a + n - window + 1] for a, n in zip(starts.tolist(), sizes.tolist())]


def remove_repeated_passages(docs: DataFrame, window: int = WORDS) -> DataFrame:
    """Cut every word covered by a ``window``-word passage that starts in a smaller ``doc_id``.

    Returns for each row of ``docs`` (``doc_id, text``): ``doc_id, kept`` (the
    remaining words, joined by one space), ``n_words`` and ``n_removed``.  Words
    lie between ASCII white space and are compared unchanged.  A null text has
    none.  Rows that repeat a ``doc_id`` are one document and must hold the same
    text.  Rows with a null ``doc_id`` stay whole and are not compared.
    """
    def judge(contents: list[bytes], copies: np.ndarray, least_doc: np.ndarray) -> list[bytes]:
        return [verdict(least) for least in least_documents(contents, least_doc, window)]

    def verdict(least: np.ndarray) -> bytes:
        return (least[:1] if (least == least[0]).all() else least).astype("<i8").tobytes() + len(least).to_bytes(4, "little")

    def windows(content: bytes) -> Iterator[bytes]:
        words = content.split(b" ")
        return (b" ".join(words[i:i + window]) for i in range(len(words) - window + 1))

    def finish(text: str | None, doc: int, stretches: list[tuple[int, bytes]]) -> tuple[str, int, int]:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        change = np.zeros(len(words) + 1, np.int64)
        for first, verdict in stretches:
            count = int.from_bytes(verdict[-4:], "little")
            least = np.frombuffer(verdict[:-4], "<i8")
            if len(least) == 1:
                if least[0] < doc:
                    change[first] += 1
                    change[first + count - 1 + window] -= 1
            else:
                at = first + np.flatnonzero(least < doc)
                change[at] += 1
                change[at + window] -= 1
        gone = np.cumsum(change)[:-1] > 0
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if stretches else words
        return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), int(gone.sum())

    gram = _gram_words(window)
    kind = WindowKind(window, gram, _reader(gram), windows, 0.35 / (window - gram + 2))
    return decide_windows(docs, kind, judge, verdict, finish, "kept string, n_words bigint, n_removed bigint",
                          across_documents=True)


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, removed words and a digest of the words that are left."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
