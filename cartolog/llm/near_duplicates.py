"""Exact similarity join of documents on word shingles, with PartEnum signatures.

Two documents link when the Jaccard similarity of their sets of distinct
``size``-word shingles is at least ``percent`` / 100.  A linked pair differs
in few shingles for its size.  So the shingle domain is partitioned by hash,
each part again into three, and every two of the three are summarised as one
signature: a pair that links must agree on at least one signature.

1. Each task sends its signatures, packed, to hash buckets; documents with a
   common signature are chained to one of them (never all pairs), and the
   connected components of these chains are the candidate groups.
2. Groups are compared exactly, from their texts, in blocks of bounded size.
   Only a spanning forest of the links leaves a block.
3. The connected components of the links are the duplicate groups.

Documents with equal sets count as one throughout, so any number of copies
costs no comparisons.

Defined results: a null text, or one without words, has no shingles and links
with nothing; a text with fewer than ``size`` words has its whole word
sequence as its one shingle.  A document with a null id takes part, but
never names a group that has another id.  Rows that repeat an id are
documents of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.llm.blocks import differences, pack, release_memory, slices, unpack
from cartolog.llm.columns import unused
from cartolog.llm.key_filter import mark_possible
from cartolog.llm.words import column_bytes, mix, split_words, window_hashes, window_starts
from cartolog.operators.graph import connected_components
from cartolog.operators.joins import skew_split_join
from cartolog.session import stored

#: Parts beyond those that the differences of a linked pair can spoil, as a factor.
SPARE = 1.2
#: Shingles and documents of a block of texts that is compared at once.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 2_000

#: Hash buckets of signatures at least, so that small and large inputs chain a document equally often.
LEAST_BUCKETS = 64
#: Bytes of text whose signatures fill a bucket, which one task holds; they take about as many bytes packed.
BUCKET_BYTES = 32 << 20
#: Bytes of packed signatures that are chained at a time.
CHAIN_BYTES = 6 << 20
#: Bytes of text that are signed at a time.
SIGN_BYTES = 4 << 20

_SIGNATURE_BITS = 40
_ROW_BITS = 22


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and the rows' offsets into them."""
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    windows = window_hashes(hashes, size)[window_starts(words.row, size)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    number = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(number)])
    out = np.empty(offsets[-1], dtype=np.uint64)
    whole = np.zeros(len(out), dtype=bool)
    whole[offsets[short]] = True
    out[~whole] = windows
    for i in short:
        out[offsets[i]] = window_hashes(hashes[words.row[i] : words.row[i + 1]], int(counts[i]), seed=1)[0]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        out[a:b].sort()
    first = np.ones(len(out), dtype=bool)
    first[1:] = out[1:] != out[:-1]
    first[offsets[:-1][number > 0]] = True
    return out[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def signatures(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of the sets as (signature, 2 * row + band), the band being 0 or 1.

    Sizes fall into steps that grow by the factor 1 / similarity, so linked
    sets are at most one step apart; each set signs for its own step and for
    the one below.  For a step, at most ``most`` shingles differ in a linked
    pair, so all but ``most // 2`` parts differ in one shingle at most, which
    lies in one third of the part: the other two thirds agree.

    Signatures over few shingles say little.  Of a set's parts, ``sure`` at
    least agree so with any linked set, so its ``sure - 1`` poorest parts can
    all be spoiled, and it only signs for what is as large as the next one.
    Of two linked sets, the choosier one's sure part is signed by both.

    Empty thirds are alike in all sets, so few sets may sign for them.  Where
    no shingle can differ, linked sets are equal and need no signature.
    Elsewhere a set signs for empty thirds only if ``most`` differences can
    spoil every signature that it has over shingles.
    """
    similarity, counts = percent / 100, np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.floor(np.log(np.maximum(counts, 1)) / -math.log(similarity) + 1e-9).astype(np.int64) if percent < 100 else counts
    values = mix(sets.copy())
    low, high = (values & np.uint64(0xFFFFFFFF)).astype(np.float64), (values >> np.uint64(32)).astype(np.float64)
    place, third = (sets >> np.uint64(34)).astype(np.int64), ((sets & np.uint64(0xFFFFFF)) * np.uint64(3) >> np.uint64(24)).astype(np.int64)
    found, owner = [], []
    for below, band in enumerate((step, step - 1) if percent < 100 else (step,)):
        largest = similarity ** -(band + 1.0) + similarity ** -(band + 2.0) if percent < 100 else 2.0 * counts
        most = np.floor(largest * (1 - similarity) / (1 + similarity) + 1e-6).astype(np.int64)
        parts = np.maximum(np.ceil((most // 2 + 1) * SPARE), 1).astype(np.int64)
        parts[(band < 0) | (counts == 0) | (most == 0)] = 0
        start = np.concatenate([[0], np.cumsum(parts)])
        slot = (start[row] + (place * parts[row] >> 30)) * 3 + third
        if not start[-1]:
            continue
        signs = parts[row] > 0
        slot = slot[signs]
        total = 3 * start[-1]
        sums = np.bincount(slot, high[signs], total).astype(np.uint64) << np.uint64(32)
        sums = (sums + np.bincount(slot, low[signs], total).astype(np.uint64)).reshape(-1, 3)
        sizes = np.bincount(slot, minlength=total).reshape(-1, 3)
        doc = np.repeat(np.arange(len(counts)), parts)
        part = np.arange(start[-1]) - start[doc]
        pair_sizes = sizes.sum(1, keepdims=True) - sizes
        pair_sums = sums.sum(1, keepdims=True) - sums
        smallest = pair_sizes.min(1)
        sure = parts - most // 2
        ordered = smallest[np.lexsort((smallest, doc))]
        signed = parts > 0
        least = np.zeros(len(counts), dtype=np.int64)
        least[signed] = ordered[(start[:-1] + sure - 1)[signed]]
        # One difference spoils a part with shingles in one third only, two spoil any part.
        to_spoil = np.bincount(doc, np.minimum((sizes > 0).sum(1), 2), len(counts))
        least[to_spoil > most] = np.maximum(least[to_spoil > most], 1)
        for left_out in range(3):
            keep = pair_sizes[:, left_out] >= least[doc]
            tag = ((band[doc[keep]] << 34) + (part[keep] << 2) + left_out).astype(np.uint64)
            found.append(mix(pair_sums[keep, left_out] + mix(tag)))
            owner.append(2 * doc[keep] + below)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owner)


def _sign(size: int, percent: int, buckets: int):
    """Rows (bucket, base, block): signatures by bucket, and each slice's documents under a negative one of their own."""

    def run(batches):
        task, n_slice = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, prints, texts = batch.column(0), batch.column(1), batch.column(2)
            known = np.asarray(ids.is_valid())
            ids, prints = np.asarray(ids.fill_null(0), np.int64), np.asarray(prints, np.int64)
            for a, b in slices(np.diff(column_bytes(texts)[1]), SIGN_BYTES):
                sets, offsets = shingle_sets(texts.slice(a, b - a), size)
                counts = np.diff(offsets)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
                digest = mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
                number = (task << 20) | n_slice
                base = number << _ROW_BITS
                n_slice += 1
                _, first, group = np.unique(digest, return_index=True, return_inverse=True)
                lead = first[group]
                rows = [(-1 - number, base, pack(ids[a:b], known[a:b].astype(np.uint8), prints[a:b], digest, counts, lead))]
                own = lead == np.arange(b - a)
                keep = np.repeat(own, counts)
                signs, doc = signatures(sets[keep], np.concatenate([[0], np.cumsum(np.where(own, counts, 0))]), percent)
                order = np.argsort(signs)
                signs, doc = signs[order], doc[order]
                bucket = (signs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                tail = signs & np.uint64((1 << _SIGNATURE_BITS) - 1)
                for q in np.flatnonzero(np.diff(cuts)):
                    part, owners = tail[cuts[q] : cuts[q + 1]], doc[cuts[q] : cuts[q + 1]]
                    order = np.argsort(part, kind="stable")
                    rows.append((int(q), base, pack(differences(part[order]), owners[order].astype(np.uint32))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["bucket", "base", "block"])
        release_memory()

    return run


def _documents(batches):
    for batch in batches:
        for base, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids, known, prints, digest, counts, lead = unpack(block, np.int64, np.uint8, np.int64, np.int64, np.int64, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=known == 0), pa.array(prints), pa.array(digest), pa.array(counts), pa.array(base + 2 * lead)],
                ["id", "print", "digest", "n_shingles", "lead"],
            )


def _hub_links(table: pa.Table, low: np.uint64, high: np.uint64) -> np.ndarray:
    """(document, smallest document with the same signature), for signatures from ``low`` to below ``high``."""
    parts, refs = [], []
    for base, block in zip(table["base"].to_pylist(), table["block"], strict=True):
        steps, doc = unpack(block.as_py(), np.uint64, np.uint32)
        part = np.cumsum(steps, dtype=np.uint64)
        a, b = np.searchsorted(part, np.array([low, high]))
        parts.append(part[a:b].copy())
        refs.append(doc[a:b].astype(np.int64) + base)
    parts = np.concatenate(parts)
    refs = np.concatenate(refs)
    if not len(parts):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(parts)
    parts = parts[order]
    refs = refs[order]
    del order
    start = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
    hub = np.repeat(np.minimum.reduceat(refs, start), np.diff(np.append(start, len(refs))))
    link = hub != refs
    return np.unique(np.stack([refs[link], hub[link]], 1), axis=0) if link.any() else np.zeros((0, 2), np.int64)


def _chain(table: pa.Table) -> pa.Table:
    """Of one bucket: each document with the smallest one that has the same signature.

    Blocks of documents pass as they are, so that signatures are moved once and never stored.
    """
    if table["bucket"][0].as_py() < 0:
        return pa.table({"src": table["base"], "dst": pa.nulls(len(table), pa.int64()), "block": table["block"]})
    pieces = math.ceil(table["block"].nbytes / CHAIN_BYTES)
    bounds = [np.uint64((i << _SIGNATURE_BITS) // pieces) for i in range(pieces + 1)]
    edges = np.unique(np.concatenate([_hub_links(table, low, high) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]), axis=0)
    release_memory()
    return pa.table({"src": edges[:, 0], "dst": edges[:, 1], "block": pa.nulls(len(edges), pa.binary())})


def linked_forest(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between the sets, as two arrays of rows."""
    counts, n = np.diff(offsets), len(offsets) - 1
    values, at = np.unique(sets, return_inverse=True)
    often = np.bincount(at) > 1
    column = np.cumsum(often) - 1
    keep = often[at]
    row, at = np.repeat(np.arange(n), counts)[keep], column[at[keep]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    del values, often, column, keep, order
    common = np.zeros((n, n), dtype=np.float32)
    width = max(64, min(8192, (4 << 20) // max(n, 1)))
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, [low, low + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[row[a:b], at[a:b] - low] = 1
        # Each pair once, and a few rows at a time, so that no second square is held.
        for first in range(0, n, 256):
            common[first : first + 256, first:] += part[first : first + 256] @ part[first:].T
    links = np.zeros((n, n), dtype=bool)
    for first in range(0, n, 256):
        rows = slice(first, first + 256)
        links[rows, first:] = common[rows, first:].astype(np.int64) * (100 + percent) >= percent * (counts[rows, None] + counts[None, first:])
    del common
    links |= links.T
    links[counts == 0] = False
    left, right, seen = [], [], np.zeros(n, dtype=bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root] = True
        queue = [root]
        while queue:
            i = queue.pop()
            new = np.flatnonzero(links[i] & ~seen)
            seen[new] = True
            left += [i] * len(new)
            right += new.tolist()
            queue += new.tolist()
    return np.array(left, np.int64), np.array(right, np.int64)


def _compare(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        digest = np.asarray(table["digest"].combine_chunks(), np.int64)
        _, first = np.unique(digest, return_index=True)
        sets, offsets = shingle_sets(table["text"].combine_chunks().take(pa.array(first)), size)
        left, right = linked_forest(sets, offsets, percent)
        large = len(sets) > BLOCK_SHINGLES // 10 or len(first) > BLOCK_DOCUMENTS // 4
        del sets, offsets
        if large:
            release_memory()
        return pa.table({"src": digest[first[left]], "dst": digest[first[right]]})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_shingles, component_id, row_key, stays).

    ``component_id`` is the smallest id among all documents that links reach,
    the document itself included.  ``row_key`` is the hash of id and text, and
    ``stays`` is true for one document of each group.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, math.ceil(text_bytes / BUCKET_BYTES))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(id_col).cast("long"), text_col).alias("print"), F.col(text_col).alias("text"))
    signed = rows.mapInArrow(_sign(size, percent, buckets), "bucket long, base long, block binary")
    chained = stored(signed.groupBy("bucket").applyInArrow(_chain, "src long, dst long, block binary"), "chains")
    documents = chained.where("block IS NOT NULL").select("src", "block").mapInArrow(
        _documents, "id long, print long, digest long, n_shingles long, lead long"
    )
    chains = chained.where("block IS NULL").select("src", "dst")
    # Each band of sizes has chains of its own, so a document is in two groups at most.
    groups = connected_components(chains).select(F.col("vertex").bitwiseAND(-2).alias("lead"), F.col("component").alias("grp"))

    # One row per distinct set in a candidate group, with one document that has it.
    sets = stored(
        documents.where("n_shingles > 0").join(groups, "lead")
        .groupBy("digest", "grp").agg(F.max("n_shingles").alias("n"), F.min("print").alias("print")),
        "sets",
    )
    blocks = sets.groupBy("grp").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int").alias("blocks"),
        F.count(F.lit(1)).alias("members"),
    ).where("members > 1")
    members = stored(skew_split_join(sets, blocks, "grp").select(
        "print", "digest", "grp",
        F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("own"), "blocks",
    ), "members")
    # Every two blocks of a group meet in one comparison.
    meet = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "own").alias("a"), F.greatest(b, "own").alias("b"))))
    candidates = mark_possible(rows.select("print", "text"), members, "print", "candidate").where("candidate")
    texts = candidates.join(members, "print").select("grp", "digest", "text", meet.alias("pair"))
    links = texts.groupBy("grp", "pair").applyInArrow(_compare(size, percent), "src long, dst long")
    components = stored(connected_components(links).select(F.col("vertex").alias("digest"), "component"), "components")

    labelled = stored(skew_split_join(documents, components, "digest", "left").select(
        "id", "print", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "digest")).alias("component")
    ), "labels")
    # The smallest id of each group; documents without an id come last.
    names = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "print")).alias("name"))
    return skew_split_join(labelled, names, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("name.id", "id").alias("component_id"),
        F.col("print").alias("row_key"), F.coalesce(F.col("name.print") == F.col("print"), F.lit(True)).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group, that with the smallest id stays."""
    key, flag = unused(docs, "row_key"), unused(docs, "moves")
    found = near_duplicates(docs, size, percent, id_col, text_col).select(F.col("row_key").alias(key), "stays")
    # Documents that go or are repeated are few: only what may be one of them is moved.
    few = stored(found.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.bool_or("stays").alias("stays")).where("n > 1 OR NOT stays"), "copies")
    keyed = mark_possible(docs.withColumn(key, F.xxhash64(F.col(id_col).cast("long"), text_col)), few, key, flag)
    moved = keyed.where(flag).join(few.where("NOT stays").select(key), key, "left_anti").dropDuplicates([key])
    return keyed.where(~F.col(flag)).unionByName(moved).select(docs.columns)
