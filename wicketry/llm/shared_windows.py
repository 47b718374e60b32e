"""Brings every repeated window of a corpus together without moving all text.

A window is a fixed number of units (words or bytes) of one document.  Each
window has an anchor: the smallest hash among the short runs of units in it.
Equal windows have equal anchors, and neighbouring windows mostly share theirs,
so a document has far fewer anchors than windows.

1. The anchors of all documents are dealt into buckets as packed arrays, and
   each bucket tells which of them occur again.
2. Only stretches around such anchors are cut out.  Identical stretches are
   kept once for each block of documents, so large groups of copies stay small.
3. The stretches are dealt into shards by anchor.  All occurrences of a window
   lie in one shard, where an index decides about it.  Where too much text has
   anchors of one lane, as around a very common passage, its windows are dealt
   out one by one instead, by a digest of the whole window.
4. The decisions go back to the documents.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.session import scratch_path

_ANCHORS_A_BUCKET = 1_000_000
_BYTES_A_BLOCK = 12_000_000
_BYTES_A_SHARD = 1_500_000
_BYTES_A_LANE = 200_000
_PLACE = np.uint64((1 << 20) - 1)
_RUN_WINDOWS = 1 << 16


@dataclass(frozen=True)
class WindowKind:
    """How a text is read in units and grams.

    ``read`` returns the hashes of all runs of ``gram`` units and a function
    that gives the bytes of the units from one position to another.
    ``windows`` gives the bytes of each window of a stretch.
    """
    window: int
    gram: int
    read: Callable[[str | None], tuple[np.ndarray, Callable[[int, int], bytes]]]
    windows: Callable[[bytes], Iterable[bytes]]
    anchors_a_byte: float


def anchor_runs(grams: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``span`` grams: first window, last window and hash of each run."""
    firsts, lasts, anchors = [], [], []
    for start in range(0, len(grams) - span + 1, _RUN_WINDOWS):
        part = grams[start:start + _RUN_WINDOWS + span - 1]
        least = part & ~_PLACE | np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        place = (least & _PLACE).astype(np.int64)
        new = np.flatnonzero(place[1:] != place[:-1]) + 1
        first = np.concatenate([[0], new])
        firsts.append(first + start)
        lasts.append(np.concatenate([new, [len(place)]]) - 1 + start)
        anchors.append(part[place[first]])
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(anchors)


def _short(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 further bits; a chance match only costs a stretch that turns out to be unique."""
    return anchors % np.uint64(buckets) << np.uint64(32) | anchors >> np.uint64(32)


def _pack_by(group: np.ndarray, groups: int, **columns: np.ndarray) -> pd.DataFrame:
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    some = np.flatnonzero(np.diff(bounds))
    return pd.DataFrame({"dealt": some} | {
        name: [values[order[bounds[g]:bounds[g + 1]]].tobytes() for g in some] for name, values in columns.items()})


def _unpack(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decide_windows(docs: DataFrame, kind: WindowKind,
                   judge: Callable[[list[bytes], np.ndarray, np.ndarray], list[bytes]],
                   verdict: Callable[[np.ndarray], bytes],
                   finish: Callable[[str | None, int, list[tuple[int, bytes]]], tuple], schema: str,
                   across_documents: bool) -> DataFrame:
    """Judge all windows of ``docs`` (``doc_id, text``) that may occur again.

    ``judge`` gets the distinct stretches of a shard, how many times each occurs
    and the least ``doc_id`` that holds it, and returns a verdict for each.
    ``verdict`` gives the same for one stretch from what is known of each of its
    windows: the least ``doc_id`` with ``across_documents``, else the number of copies.
    ``finish`` gets a text, its ``doc_id`` and its stretches as (first window,
    verdict), and returns the columns of ``schema``; it is called for every row.
    With ``across_documents``, repeats within one document alone do not count.
    Rows with a null ``doc_id`` are finished without stretches.
    """
    span = kind.window - kind.gram + 1
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + int(size * kind.anchors_a_byte / _ANCHORS_A_BUCKET)
    blocks = 1 + size // _BYTES_A_BLOCK // 2 * 2  # odd, so that regular ids spread
    # Anchors fall into lanes and lanes into shards; a lane and a digest name a stretch.
    lanes = 1 + size // _BYTES_A_LANE

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def flush() -> pd.DataFrame:
            anchors, owners = (np.concatenate(x) for x in zip(*held))
            return _pack_by((anchors % np.uint64(buckets)).astype(np.int64), buckets,
                            anchors=(anchors >> np.uint64(32)).astype(np.uint32), docs=owners)

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                anchors = anchor_runs(kind.read(text)[0], span)[2]
                if across_documents:
                    anchors = np.unique(anchors)
                held.append((anchors, np.full(len(anchors), doc, np.int64)))
                count += len(anchors)
                if count > 2_000_000:
                    yield flush()
                    held, count = [], 0
        if count:
            yield flush()

    def again(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        anchors, owners = _unpack(rows["anchors"], "<u4"), _unpack(rows["docs"], "<i8")
        order = np.argsort(anchors, kind="stable")
        anchors, owners = anchors[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.diff(np.append(starts, len(anchors)))
        wanted = np.repeat(sizes > 1, sizes)
        return _pack_by(owners[wanted] % blocks, blocks, docs=owners[wanted],
                        anchors=np.uint64(key[0]) << np.uint64(32) | anchors[wanted].astype(np.uint64))

    def cut(key: tuple[int], texts: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        owners, wanted = _unpack(hits["docs"], "<i8"), _unpack(hits["anchors"], "<u8")
        order = np.argsort(owners, kind="stable")
        owners, wanted = owners[order], wanted[order]
        ids = texts["doc_id"].to_numpy(np.int64)
        low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right")
        held: dict[tuple[int, int], tuple[bytes, array, array]] = {}
        for i in np.flatnonzero(high > low).tolist():
            grams, part = kind.read(texts["text"].iat[i])
            first, last, anchors = anchor_runs(grams, span)
            known = np.isin(_short(anchors, buckets), wanted[low[i]:high[i]])
            for lane, a, b in zip((anchors[known] % np.uint64(lanes)).tolist(), first[known].tolist(), last[known].tolist()):
                content = part(a, b + kind.window)
                name = (lane, xxhash.xxh64_intdigest(content) - 2**63)
                if (row := held.get(name)) is None:
                    row = held[name] = (content, array("q"), array("i"))
                row[1].append(int(ids[i]))
                row[2].append(a)
        return pd.DataFrame(
            [(key[0], *name, content, len(owner), min(owner), owner.tobytes(), first.tobytes())
             for name, (content, owner, first) in held.items()],
            columns=["block", "lane", "digest", "content", "copies", "least_doc", "docs", "firsts"])

    def judged(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        one = rows.groupby(["lane", "digest"], as_index=False).agg(
            {"content": "first", "copies": "sum", "least_doc": "min"})
        one["verdict"] = judge(one["content"].tolist(), one["copies"].to_numpy(), one["least_doc"].to_numpy())
        return one[["lane", "digest", "verdict"]]

    def gathered(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct names, where each given one is among them, and their combined values."""
        order = np.lexsort(names.T)
        ordered = names[order]
        new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
        at = np.empty(len(names), np.int64)
        at[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        return ordered[starts], at, (np.minimum if across_documents else np.add).reduceat(values[order], starts)

    def named(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests of all windows, their values as far as ``rows`` tell, and the number in each stretch."""
        digests = [b"".join(map(xxhash.xxh3_128_digest, kind.windows(content))) for content in rows["content"]]
        sizes = np.fromiter(map(len, digests), np.int64, len(digests)) // 16
        value = rows["least_doc" if across_documents else "copies"].to_numpy(np.int64)
        return _unpack(digests, "<u8").reshape(-1, 2), np.repeat(value, sizes), sizes

    def spread(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        names, _, values = gathered(*named(rows)[:2])
        return _pack_by((names[:, 0] % np.uint64(parts)).astype(np.int64), parts, names=names, values=values,
                        parts=np.full(len(names), key[0], np.int64))

    def elsewhere(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        names, values, owners = _unpack(rows["names"], "<u8").reshape(-1, 2), _unpack(rows["values"], "<i8"), _unpack(rows["parts"], "<i8")
        _, at, total = gathered(names, values)
        more = total[at] != values
        others = total[at] if across_documents else total[at] - values
        return _pack_by(owners[more], parts, names=names[more], values=others[more])

    def summed(key: tuple[int], rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        names, values, sizes = named(rows)
        _, at, total = gathered(np.concatenate([names, _unpack(others["names"], "<u8").reshape(-1, 2)]),
                                np.concatenate([values, _unpack(others["values"], "<i8")]))
        ends = np.cumsum(sizes)
        found = total[at[:len(names)]]
        return rows[["lane", "digest"]].assign(verdict=[verdict(found[b - n:b]) for b, n in zip(ends.tolist(), sizes.tolist())])

    def finished(key: tuple[int], texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        of: dict[int, list[tuple[int, bytes]]] = {}
        for owners, firsts, verdict in zip(found["docs"], found["firsts"], found["verdict"]):
            for doc, first in zip(np.frombuffer(owners, "<i8").tolist(), np.frombuffer(firsts, "<i4").tolist()):
                of.setdefault(doc, []).append((first, verdict))
        rows = [(doc, known, *finish(text, doc, of.get(doc, []) if known else []))
                for doc, known, text in zip(texts["doc_id"].tolist(), texts["known"].tolist(), texts["text"])]
        return pd.DataFrame(rows, columns=["doc_id", "known", *(c.split()[0] for c in schema.split(", "))])

    block = F.pmod("doc_id", F.lit(blocks)).cast("int").alias("block")
    by_block = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"),
                           F.col("doc_id").isNotNull().alias("known"), "text").select(block, "doc_id", "known", "text")
    known = by_block.where("known")
    dealt = known.select("doc_id", "text").mapInPandas(deal, "dealt int, anchors binary, docs binary")
    hits = dealt.groupBy("dealt").applyInPandas(again, "dealt int, docs binary, anchors binary")
    stretches = staged(known.groupBy("block").cogroup(hits.groupBy("dealt")).applyInPandas(
        cut, "block int, lane bigint, digest bigint, content binary, copies bigint, least_doc bigint, "
             "docs binary, firsts binary"), "stretches")
    sizes = staged(stretches.groupBy("lane").agg(F.sum(F.octet_length("content")).alias("size")), "lanes")
    is_crowded = F.col("size") > _BYTES_A_SHARD
    calm_size, crowded_size = sizes.agg(F.sum(F.when(~is_crowded, F.col("size"))), F.sum(F.when(is_crowded, F.col("size")))).first()
    shards = 1 + (calm_size or 0) // _BYTES_A_SHARD
    calm = stretches
    if crowded_size:
        # At most one lane for each shard's worth of text.
        crowded = F.broadcast(sizes.where(is_crowded).select("lane"))
        calm = stretches.join(crowded, "lane", "left_anti")
    verdicts = (calm.select(F.pmod("lane", F.lit(shards)).alias("shard"), "lane", "digest", "content", "copies", "least_doc")
                .groupBy("shard").applyInPandas(judged, "lane bigint, digest bigint, verdict binary"))
    if crowded_size:
        parts = 1 + crowded_size // _BYTES_A_SHARD
        single = staged(stretches.join(crowded, "lane", "left_semi").groupBy("lane", "digest").agg(
            F.first("content").alias("content"), F.sum("copies").alias("copies"), F.min("least_doc").alias("least_doc"))
            .withColumn("part", F.pmod("digest", F.lit(parts))), "crowded").groupBy("part")
        others = (single.applyInPandas(spread, "dealt bigint, names binary, values binary, parts binary")
                  .groupBy("dealt").applyInPandas(elsewhere, "dealt bigint, names binary, values binary"))
        verdicts = verdicts.union(single.cogroup(others.groupBy("dealt")).applyInPandas(
            summed, "lane bigint, digest bigint, verdict binary"))
    decided = (stretches.select("block", "lane", "digest", "docs", "firsts").join(verdicts, ["lane", "digest"])
               .where(F.octet_length("verdict") > 0).select("block", "docs", "firsts", "verdict"))
    done = by_block.groupBy("block").cogroup(decided.groupBy("block")).applyInPandas(
        finished, f"doc_id bigint, known boolean, {schema}")
    return done.select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), *(c.split()[0] for c in schema.split(", ")))
