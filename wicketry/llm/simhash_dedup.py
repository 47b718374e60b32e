"""Near-duplicate documents by SimHash with deletion-variant signatures.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes
of its word shingles.  To find all fingerprints that differ in at most three
bits, each is cut into two halves: one half then differs in at most one bit.
Every half is indexed once as it is and once for each bit left out (a
wildcard), so such a pair meets under an equal key, and is verified there.
Documents are then grouped by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.components import connected_components
from wicketry.llm.tables import read_table
from wicketry.session import cut_lineage

SEED = 42
_HALF = 32
# Fingerprints expanded at once; each gives 66 rows, so this bounds a task's memory.
_VARIANT_ROWS = 2_000
# Fingerprints held for one key before it is split further.
KEY_LIMIT = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())),
                         np.uint64, len(words) - k + 1)
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fp`` (signed 64-bit) of every row of ``docs``."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), of(F.col("text")).alias("fp"))


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each half as it is (wildcard 32) and with each of its bits left out."""
    for batch in batches:
        fps = batch["fp"].to_numpy().astype(np.int64)
        for start in range(0, len(fps), _VARIANT_ROWS):
            part = fps[start:start + _VARIANT_ROWS]
            bits = part.view(np.uint64)
            keys = []
            for half in (0, 1):
                value = (bits >> np.uint64(_HALF * half)) & np.uint64(0xFFFFFFFF)
                for wild in range(_HALF + 1):
                    rest = value if wild == _HALF else value & ~np.uint64(1 << wild)
                    keys.append(rest << np.uint64(7) | np.uint64(half << 6 | wild))
            yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "fp": np.tile(part, len(keys))})


def _near(fps: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect exactly the fingerprints connected within ``max_bits``.

    Breadth first: a fingerprint is compared only with those not reached yet,
    so a dense group costs little more than its size.
    """
    edges, rest, reached = [], fps, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        close = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
        if close.any():
            edges.append((np.full(int(close.sum()), one), rest[close]))
            reached.extend(rest[close])
            rest = rest[~close]
    return edges


def _link_sorted(max_bits: int, limit: int):
    """Link the rows ``key, part, fp`` of a partition sorted by key and part.

    Output rows are links (``kind`` 0: a, b), or for keys beyond ``limit``
    fingerprints (``kind`` 1: a is the key, b the fingerprint) left to a finer
    split.
    """
    def link(key: int, fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        wild = key & 63
        if wild < _HALF:
            # Equal halves meet under the key without a wildcard.
            side = (fps.view(np.uint64) >> np.uint64(_HALF * (key >> 6 & 1) + wild)) & np.uint64(1)
            if side.min() == side.max():
                return []
        return _near(fps, max_bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = lambda kind, a, b: pd.DataFrame({"kind": np.int64(kind), "a": a, "b": b})
        held: list[np.ndarray] = []
        last, spilled = None, False

        def close() -> list[tuple[np.ndarray, np.ndarray]]:
            fps = np.concatenate(held) if held else np.empty(0, np.int64)
            return link(last[0], fps) if len(fps) > 1 else []

        for batch in batches:
            keys, parts, fps = (batch[c].to_numpy() for c in ("key", "part", "fp"))
            new = np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1
            bounds = np.concatenate([[0], new, [len(keys)]])
            edges = []
            # Runs of one row need no work unless they touch the batch's ends.
            sizes = np.diff(bounds)
            for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0) | (np.arange(len(sizes)) == len(sizes) - 1)):
                a, b = bounds[i], bounds[i + 1]
                now = (int(keys[a]), int(parts[a]))
                if now != last:
                    edges += close()
                    held, last, spilled = [], now, False
                held.append(fps[a:b])
                if spilled or sum(map(len, held)) > limit:
                    spilled = True
                    yield frame(1, np.full(sum(map(len, held)), now[0]), np.concatenate(held))
                    held = []
            if edges:
                yield frame(0, np.concatenate([e[0] for e in edges]), np.concatenate([e[1] for e in edges]))
        for a, b in close() if last else []:
            yield frame(0, a, b)

    return run


def near_links(distinct: DataFrame, max_bits: int = 3, key_limit: int = KEY_LIMIT) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that differ in up to ``max_bits`` (at most 3).

    Not every close pair is listed, but whatever is connected by close pairs is
    connected by the links.  A key with more than ``key_limit`` fingerprints is
    split by the four bytes of the other half, of which one must be equal too.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one wildcard find up to 3 differing bits")

    def linked(rows: DataFrame, limit: int) -> DataFrame:
        dealt = rows.repartition("key", "part").sortWithinPartitions("key", "part")
        return cut_lineage(dealt.mapInPandas(_link_sorted(max_bits, limit), "kind bigint, a bigint, b bigint"))

    variants = distinct.select("fp").mapInPandas(_variants, "key bigint, fp bigint")
    found = linked(variants.select("key", F.lit(0).cast("bigint").alias("part"), "fp"), key_limit)
    links, hot = found.where("kind = 0"), found.where("kind = 1")
    if not hot.isEmpty():
        other = F.when(F.col("a").bitwiseAND(F.lit(64)) == 0, F.shiftrightunsigned("b", 32)).otherwise(F.col("b"))
        cut = F.explode(F.array(*[F.shiftright(other, 8 * i).bitwiseAND(F.lit(255)) + 256 * i + 1 for i in range(4)]))
        finer = hot.select(F.col("a").alias("key"), cut.alias("part"), F.col("b").alias("fp"))
        links = links.union(linked(finer, 2**62).where("kind = 0"))
    return links.select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprints of ``docs`` with their ``component`` and its smallest ``doc_id``."""
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(near_links(distinct, max_bits))
    member = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    named = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(member.join(named, "component").select("fp", "component", "component_id"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` per row of ``docs``; the smallest ``doc_id`` names the component.

    A null or empty text has fingerprint 0 and links like any other.  Repeated
    rows fall into one component.  A null ``doc_id`` gets a component too but
    never names one unless all of its documents are null.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fp", "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns unchanged.

    The smallest ``doc_id`` stays, one without an id only where the whole group
    has none.  Of rows that repeat both id and text, one stays.
    """
    named = _grouped(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # The id is hashed so that a null one joins too.
    kept = named.groupBy("component", F.xxhash64("doc_id").alias("id_key")).agg(F.min("text_key").alias("text_key"))
    keyed = docs.select(F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"),
                        F.struct(*docs.columns).alias("row"))
    keys = ["id_key", "text_key"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
