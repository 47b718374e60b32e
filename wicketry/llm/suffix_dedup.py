"""Removes long byte strings that occur anywhere else, by suffix arrays.

The stretches of text that may repeat are sharded so that all occurrences of a
string lie in one shard (see ``shared_windows``).  A shard's suffixes are sorted
by the difference-cover algorithm: the suffixes at two of every three positions
are named by their sorted triples, sorted by recursion on the names, and the
rest is merged in.  Strings that occur twice then stand side by side, so
comparing neighbouring prefixes finds them all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.shared_windows import WindowKind, decide_windows
from wicketry.llm.tables import read_table

LENGTH = 400
_GRAM = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (integers from 1 on) in the order of the suffixes there."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # One more sample at the end where needed, so that every other suffix has a sampled one next to it.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    width = int(padded.max()) + 1
    pairs = padded[:-1] * width + padded[1:]
    if width * width * max(width, n + 3) >= 1 << 63:
        # Ranks keep the order and leave room for the third part of a key.
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * width + padded[np.minimum(sample + 2, n + 2)]
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = 1 + np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
    sampled = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    by_one = lambda at: padded[at] * (n + 2) + rank[at + 1]
    by_two = lambda at: pairs[at] * (n + 2) + rank[at + 2]
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    before = (np.searchsorted(by_one(sampled[sampled % 3 == 1]), by_one(rest))
              + np.searchsorted(by_two(sampled[sampled % 3 == 2]), by_two(rest)))
    out = np.empty(n, np.int64)
    is_rest = np.zeros(n, bool)
    is_rest[before + np.arange(len(rest))] = True
    out[is_rest], out[~is_rest] = rest, sampled
    return out


def _words_at(raw: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    n = len(raw) - 7
    words = np.empty(max(n, 0), np.uint64)
    for shift in range(min(8, max(n, 0))):
        words[shift::8] = np.frombuffer(raw, "<u8", (n - shift + 7) // 8, shift)
    return words


def _read(text: str | None):
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = _words_at(raw)
    n = len(raw) - _GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64), None
    grams = np.zeros(n, np.uint64)
    for at in range(0, _GRAM, 8):
        grams ^= words[at:at + n]
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    return grams, lambda a, b: raw[a:b]


def repeated_windows(contents: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each of the distinct ``contents``: which of its windows occur twice in them all."""
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    joined = b"\0".join(contents) + b"\0" * 9
    text = np.frombuffer(joined, np.uint8)[:sizes.sum() + len(sizes)].astype(np.int64) + 2
    text[starts + sizes] = 1
    is_window = np.zeros(len(text) + 1, np.int64)
    np.add.at(is_window, starts, 1)
    np.add.at(is_window, starts + np.maximum(sizes - length + 1, 0), -1)
    is_window = np.cumsum(is_window)[:-1] > 0
    order = suffix_array(text)
    order = order[is_window[order]]
    words = _words_at(joined)
    left, right = order[:-1], order[1:]
    same = np.arange(len(left))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[left[same] + at] == words[right[same] + at]]
    twice = np.zeros(len(text), bool)
    twice[left[same]] = twice[right[same]] = True
    return [twice[a:a + max(n - length + 1, 0)] for a, n in zip(starts.tolist(), sizes.tolist())]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns for each row of ``docs`` (``doc_id, text``): ``doc_id, kept`` (the
    remaining bytes), ``n_bytes, n_removed`` and ``n_spans``, the removed runs.
    Overlapping strings and repeats within a document count; strings never cross
    documents.  A null text is empty.  Repeated rows are documents of their own,
    so both lose what they share.  Rows with a null ``doc_id`` stay whole and
    are not compared.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")

    def judge(contents: list[bytes], copies: np.ndarray, least_doc: np.ndarray) -> list[bytes]:
        found = repeated_windows(contents, length)
        # A stretch that occurs as a whole twice is its own neighbour.
        return [b"" if n == 1 and not w.any() else np.packbits(w | (n > 1)).tobytes() for w, n in zip(found, copies)]

    def verdict(copies: np.ndarray) -> bytes:
        return np.packbits(copies > 1).tobytes() if (copies > 1).any() else b""

    def finish(text: str | None, doc: int, stretches: list[tuple[int, bytes]]) -> tuple[bytes, int, int, int]:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if not stretches:
            return raw, len(raw), 0, 0
        windows = np.zeros(len(raw) + 8, bool)
        # Bits beyond a stretch's last window are zero.
        for first, verdict in stretches:
            bits = np.unpackbits(np.frombuffer(verdict, np.uint8)).view(bool)[:len(windows) - first]
            windows[first:first + len(bits)] |= bits
        starts = np.flatnonzero(windows)
        change = np.zeros(len(raw) + 1, np.int64)
        change[starts] += 1
        change[starts + length] -= 1
        gone = np.cumsum(change)[:-1] > 0
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), spans

    kind = WindowKind(length, _GRAM, _read, lambda content: (content[i:i + length] for i in range(len(content) - length + 1)),
                      2 / (length - _GRAM))
    return decide_windows(docs, kind, judge, verdict, finish, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint",
                          across_documents=False)


def repeated_string_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is left."""
    cleaned = remove_repeated_strings(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
