"""Remove passages that an earlier document already has, found by fixed-block anchors.

A passage is a window of ``window`` consecutive words.  A word goes when a
window that covers it also occurs in a document with a smaller id.

Blocks of ``(window + 1) // 2`` words that do not overlap are the anchors:
however a window lies in its document, it holds a whole anchor.  Every rolling
block of every document probes the anchors.  A hit can only extend to a
repeated window around the block, so only windows around hits are compared
exactly, by 96-bit hashes.

Documents are dealt into shards by hash.  Shards and hash buckets exchange
sorted distinct hashes, packed, so a passage that very many documents share
counts once for each shard.  The shuffled documents are reused by all three
passes over the texts.

Defined results: a null text has no words; fewer words than a window are all
kept.  A document with a null id loses what any document with an id has, and
removes nothing elsewhere.  Rows with equal ids do not remove each other's
words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.llm.blocks import differences, pack, slices, unpack
from cartolog.llm.words import Words, split_words, window_hashes, window_starts

#: Bytes of text in a shard.
SHARD_BYTES = 12 << 20
#: Bytes of text whose hashes fill a bucket.  Larger buckets mean fewer pairs of a shard and a bucket.
BUCKET_BYTES = 24 << 20
#: Bits of a block's hash beside its bucket; a chance hit only costs an exact comparison.
_BLOCK_BITS = 28
_NO_ID = np.iinfo(np.int64).max


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _anchor_bits(words: Words, hashes: np.ndarray, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each rolling block inside a row: (bucket and short hash in one number, position)."""
    rolling = window_hashes(hashes, block)
    at = np.flatnonzero(window_starts(words.row, block))
    rolling = rolling[at]
    return (_bucket(rolling, buckets) << np.uint64(_BLOCK_BITS)) | (rolling & np.uint64((1 << _BLOCK_BITS) - 1)), at


def _probes(block: int, buckets: int):
    """Per bucket, the distinct rolling blocks of a shard: whether any is an anchor, and whether any recurs."""

    def run(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys, at = _anchor_bits(words, words.hashes(), block, buckets)
        row_start = np.repeat(words.row[:-1], words.counts)
        anchor = (at - row_start[at]) % block == 0
        keys = np.sort((keys << np.uint64(1)) | anchor.astype(np.uint64))
        last = np.flatnonzero(np.append((keys[1:] >> np.uint64(1)) != (keys[:-1] >> np.uint64(1)), True)) if len(keys) else np.zeros(0, int)
        recurs = np.diff(last, prepend=-1) > 1
        keys = keys[last]
        flags = (keys & np.uint64(1)).astype(np.uint8) | (recurs.astype(np.uint8) << 1)
        keys >>= np.uint64(1)
        return _by_bucket(table["shard"][0].as_py(), keys >> np.uint64(_BLOCK_BITS), buckets, (keys & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.uint32), flags)

    return run


def _by_bucket(shard: int, bucket: np.ndarray, buckets: int, ordered: np.ndarray, *more: np.ndarray) -> pa.Table:
    """A row (bucket, shard, block) for each bucket with entries; entries are sorted by bucket and hash."""
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    blocks = [pack(differences(ordered[cuts[q] : cuts[q + 1]]), *(m[cuts[q] : cuts[q + 1]] for m in more)) for q in used]
    return pa.table({"bucket": pa.array(used, pa.int32()), "shard": pa.array([shard] * len(used), pa.int32()), "block": pa.array(blocks, pa.binary())})


def _hits(table: pa.Table) -> pa.Table:
    """Back to each shard: its blocks in this bucket that are an anchor somewhere and occur twice."""
    shards, parts, flags = table["shard"].to_pylist(), [], []
    for b in table["block"].to_pylist():
        steps, flag = unpack(b, np.uint32, np.uint8)
        parts.append(np.cumsum(steps, dtype=np.uint32))
        flags.append(flag)
    keys = np.sort((np.concatenate(parts).astype(np.uint64) << np.uint64(2)) | np.concatenate(flags))
    start = np.flatnonzero(np.concatenate([[True], (keys[1:] >> np.uint64(2)) != (keys[:-1] >> np.uint64(2))]))
    flag = np.bitwise_or.reduceat(keys & np.uint64(3), start)
    repeated = (np.diff(np.append(start, len(keys))) > 1) | (flag >= 2)
    hit = (keys[start[repeated & (flag % 2 == 1)]] >> np.uint64(2)).astype(np.uint32)
    bucket = np.uint64(table["bucket"][0].as_py()) << np.uint64(_BLOCK_BITS)
    every, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    found = np.append(hit, 0)[np.searchsorted(hit, every)] == every if len(hit) else np.zeros(len(every), bool)
    return _by_shard(shards, owner[found], every[found].astype(np.uint64) | bucket)


def _by_shard(shards: list[int], owner: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """A row (shard, block) for each shard with hashes; ``owner`` ascends and numbers the shards."""
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    blocks = [pack(part) for part in np.split(hashes, start[1:])] if len(start) else []
    return pa.table({"shard": pa.array([shards[i] for i in owner[start]], pa.int32()), "block": pa.array(blocks, pa.binary())})


def _received(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(unpack(b, np.uint64)[0] for b in table["block"].to_pylist())])


def _ids(table: pa.Table) -> np.ndarray:
    return np.asarray(table["id"].combine_chunks().fill_null(_NO_ID), np.int64)


def _windows(window: int, block: int, buckets: int):
    """Per bucket, the distinct windows around a shard's hits, each with its smallest id."""

    def run(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _by_bucket(0, np.zeros(0, np.uint64), buckets, np.zeros(0, np.uint64))
        words = split_words(table["text"])
        hashes = words.hashes()
        keys, at = _anchor_bits(words, hashes, block, buckets)
        found = np.zeros(len(hashes) + 1, dtype=np.int32)
        found[at[np.isin(keys, _received(hits))] + 1] = 1
        found = np.cumsum(found)
        inside = window_starts(words.row, window)
        n, span = len(inside), window - block + 1
        at = np.flatnonzero(inside & (found[span : span + n] > found[:n]))
        first, second = window_hashes(hashes, window)[at], window_hashes(hashes, window, seed=1)[at].astype(np.uint32)
        ids = np.repeat(_ids(table), words.counts)[at]
        order = np.lexsort((second, first))
        first, second, ids = first[order], second[order], ids[order]
        start = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])) if len(first) else order
        ids = np.minimum.reduceat(ids, start) if len(start) else ids
        return _by_bucket(table["shard"][0].as_py(), _bucket(first[start], buckets), buckets, first[start], second[start], ids)

    return run


def _later(table: pa.Table) -> pa.Table:
    """Back to each shard: its windows in this bucket that have a smaller id in another shard."""
    shards, first, second, ids = table["shard"].to_pylist(), [], [], []
    for b in table["block"].to_pylist():
        steps, other, smallest = unpack(b, np.uint64, np.uint32, np.int64)
        first.append(np.cumsum(steps, dtype=np.uint64))
        second.append(other)
        ids.append(smallest)
    owner = np.repeat(np.arange(len(shards)), [len(f) for f in first])
    first, second, ids = np.concatenate(first), np.concatenate(second), np.concatenate(ids)
    order = np.lexsort((second, first))
    first, second, ids, owner = first[order], second[order], ids[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    smallest = np.repeat(np.minimum.reduceat(ids, start), np.diff(np.append(start, len(ids))))
    later = ids > smallest
    first, owner = first[later], owner[later]
    order = np.argsort(owner, kind="stable")
    return _by_shard(shards, owner[order], first[order])


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    texts = []
    for a, b in slices(np.diff(np.append(words.start, len(words.data))[words.row])):
        lo, hi = words.row[a], words.row[b]
        kept = lo + np.flatnonzero(keep[lo:hi])
        row = np.searchsorted(kept, words.row[a : b + 1])
        size = words.end[kept] - words.start[kept] + 1
        ends = np.cumsum(size)
        index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[kept] - (ends - size), size)
        data = words.data[np.minimum(index, len(words.data) - 1)] if len(index) else np.zeros(0, np.uint8)
        data[ends - 1] = 32
        # The space after a row's last word goes.
        last = row[1:][row[1:] > row[:-1]] - 1
        data = np.delete(data, ends[last] - 1)
        size[last] -= 1
        offsets = np.concatenate([[0], np.cumsum(size)])[row]
        texts.append(pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)))
    return pa.chunked_array(texts, pa.large_string())


def _remove(window: int):
    def run(table: pa.Table, later: pa.Table) -> pa.Table:
        words, ids = split_words(table["text"]), _ids(table)
        at = np.flatnonzero(window_starts(words.row, window))
        hashes = window_hashes(words.hashes(), window)[at]
        own = np.repeat(ids, words.counts)[at]
        gone = np.isin(hashes, _received(later))
        order = np.argsort(hashes)
        ordered = hashes[order]
        start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
        if len(start):
            gone[order] |= own[order] > np.repeat(np.minimum.reduceat(own[order], start), np.diff(np.append(start, len(order))))
        cover = np.zeros(len(words.start) + window + 1, dtype=np.int32)
        cover[at[gone]] += 1
        cover[at[gone] + window] -= 1
        keep = np.cumsum(cover)[: len(words.start)] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.row]
        return pa.table({
            "id": table["id"],
            "n_words": words.counts.astype(np.int64),
            "n_removed": words.counts - np.diff(kept),
            "text": _joined(words, keep).cast(pa.string()),
        })

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_words, n_removed, text), the text being the
    kept words joined by one space."""
    spark = docs.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards, buckets = (max(least, math.ceil(size / part)) for part in (SHARD_BYTES, BUCKET_BYTES))
    block = (window + 1) // 2
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(shards)).cast("int").alias("shard"),
    )
    packed = "bucket int, shard int, block binary"
    probes = rows.groupBy("shard").applyInArrow(_probes(block, buckets), packed)
    hits = probes.groupBy("bucket").applyInArrow(_hits, "shard int, block binary")
    windows = rows.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(_windows(window, block, buckets), packed)
    later = windows.groupBy("bucket").applyInArrow(_later, "shard int, block binary")
    out = rows.groupBy("shard").cogroup(later.groupBy("shard")).applyInArrow(_remove(window), "id long, n_words long, n_removed long, text string")
    return out.withColumnRenamed("id", id_col)
