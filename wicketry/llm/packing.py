"""Packs tokenised documents into sequences of a fixed capacity.

A sequence holds at most two pieces longer than a third of the capacity, so
those are matched first: each takes the largest partner that still fits.  The
smaller pieces then fill the gaps, longest first, each into the tightest gap.

Only the lengths matter for this, and there are no more of them than the
capacity, so the plan is made from a histogram: its size depends on the
capacity, never on the number of documents.  The pieces then find their places
by their rank among those of equal length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketry.llm.shared_windows import staged
from wicketry.llm.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 1
# Pieces per block when equal lengths are ranked.
_BLOCK = 100_000
_CACHED_WORDS = 400_000


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The word vocabulary's file in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Token ids by a vocabulary that never joins words across white space.

    ``ids`` maps a word to its ids as little-endian unsigned 32-bit integers;
    each word is worked out once and kept, and the map starts anew when full.
    Words of plain Latin letters, digits and marks go straight to the merge
    model, which is several times faster; all others take the whole tokenizer.
    """

    # Unchanged by composition, lower-cased letter by letter, free of control strings.
    _PLAIN = re.compile(r"[!-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")
    # The vocabulary's own way to split a lower-cased word.
    _SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00DF-\u00FF]+|[0-9]|[^a-z0-9\u00DF-\u00FF]+")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write each byte as a visible character.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}
        self.ids = _Learned(self._encode)

    def _encode(self, word: str) -> bytes:
        if self._PLAIN.fullmatch(word):
            pieces = self._SPLIT.findall(word.lower())
            ids = [t.id for p in pieces
                   for t in self.model.tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def trim(self) -> None:
        """Start the map anew when it is full."""
        if len(self.ids) > _CACHED_WORDS:
            self.ids.clear()

    def encode(self, text: str) -> bytes:
        self.trim()
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self.ids.__getitem__, words))


class _Learned(dict):
    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.learn(word)
        return found


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by an end-of-text id, into pieces of up to ``capacity``.

    Columns: ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids``.  ``vocabulary`` is the text of a tokenizer file.  A null text is
    an empty one and gives one piece with the closing id only.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(vocabulary)
        end = array("I", [END_OF_TEXT]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part),
                                 np.frombuffer(part, np.int32) if with_ids else None))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame if with_ids else frame.drop(columns="ids")

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, schema + ", ids array<int>" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as rows ``(length, ranks, per_sequence, first_sequence, offset)``.

    A row places that many further pieces of its length, ``per_sequence`` side
    by side from ``offset`` in each sequence from ``first_sequence`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    third = capacity // 3
    large = sorted(n for n in left if n > third)
    groups: list[tuple[int, int, list[tuple[int, int]]]] = []  # gap, sequences, (length, per sequence)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[fits - 1] if fits > 0 else None
        if partner is None:
            groups.append((capacity - longest, left[longest], [(longest, 1)]))
            left[longest] = 0
        elif partner == longest:
            groups.append((capacity - 2 * longest, left[longest] // 2, [(longest, 2)]))
            left[longest] %= 2
        else:
            n = min(left[longest], left[partner])
            groups.append((capacity - longest - partner, n, [(longest, 1), (partner, 1)]))
            left[longest] -= n
            left[partner] -= n
        large = [n for n in large if left[n]]
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for gap, n, held in groups:
        gaps.setdefault(gap, []).append((n, held))
    order = sorted(gaps)

    def put(gap: int, n: int, held: list[tuple[int, int]]) -> None:
        if gap not in gaps:
            gaps[gap] = []
            bisect.insort(order, gap)
        gaps[gap].append((n, held))

    for small in sorted((n for n in left if n <= third), reverse=True):
        count = left[small]
        while count:
            at = bisect.bisect_left(order, small)
            if at == len(order):
                put(capacity, -(-count // (capacity // small)), [])
                continue
            gap = order[at]
            n, held = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                order.pop(at)
            each = gap // small
            full = min(n, count // each)
            if full:
                put(gap - each * small, full, [*held, (small, each)])
                count -= full * each
            if full < n and count and count < each:
                put(gap - count * small, 1, [*held, (small, count)])
                full, count = full + 1, 0
            if full < n:
                put(gap, n - full, held)
    plan, sequence = [], 0
    for gap in order:
        for n, held in gaps[gap]:
            offset = 0
            for length, each in held:
                plan.append((length, n * each, each, sequence, offset))
                offset += length * each
            sequence += n
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, wide: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` (``doc_id, piece, length``, further columns kept) with ``sequence_id`` and ``offset``.

    Lengths run from 1 to ``capacity``.  Ties in length are placed by
    ``doc_id`` and ``piece``; repeated rows are pieces of their own.  No group is gathered:
    equal lengths are ranked within blocks of bounded size, then shifted by the
    sizes of the blocks before.  The columns named in ``wide`` take no part in
    the ranking: they meet their places afterwards, spread evenly by row.
    """
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    blocks = 1 + pieces.count() // _BLOCK
    blocked = pieces.drop(*wide).withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = blocked.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    # At most one row per length, whatever the number of pieces.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity), key=lambda row: row[0]), np.int64).reshape(-1, 5)
    ends = np.cumsum(plan[:, 1])
    before = {int(n): int(e) for n, e in zip(*[x[::-1] for x in (plan[:, 0], ends - plan[:, 1])])}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = length.map(before).to_numpy(np.int64) + rank.to_numpy(np.int64)
        row = np.searchsorted(ends, at, side="right")
        size, n, each, first, offset = plan[row].T
        nth = at - (ends[row] - n)
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * size})

    in_block = Window.partitionBy("length", "_block").orderBy("doc_id", "piece", "_row")
    ranked = (blocked.withColumn("_rank", F.row_number().over(in_block) - 1)
              .join(shifts, ["length", "_block"]).withColumn("_place", place("length", F.col("_rank") + F.col("_shift"))))
    kept = [c for c in pieces.columns if c not in ("_row", "sequence_id", "offset")]
    placed = ranked.select("_row", *(c for c in kept if c not in wide), "_place.sequence_id", "_place.offset")
    if wide:
        placed = pieces.select("_row", *wide).join(placed.hint("shuffle_hash"), "_row")
    return placed.select(*kept, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` with the word vocabulary of ``tokenizer_dir`` (default: TOKENIZER_DIR) and pack them."""
    pieces = tokenised_pieces(docs, read_vocabulary(tokenizer_dir), with_ids=with_ids)
    return pack(pieces, wide=("ids",) if with_ids else ())


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per piece of a document: its tokens' checksum, its sequence and its place there."""
    return pack_documents(read_table(spark, source_dir, "documents"))
