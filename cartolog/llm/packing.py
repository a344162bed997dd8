"""Pack documents into training sequences of a fixed length, by length patterns.

How documents fill sequences depends only on their lengths.  The histogram of
lengths is small whatever the corpus, so the plan is made from it alone:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often each is used to the histogram, by non-negative least squares;
3. round down, and pack what remains best-fit, longest first;
4. number the documents of each length, and look their places up in the plan.

A document is its token ids and one separator.  Documents longer than a
sequence are cut from their end into full sequences; only the first piece may
be shorter.

Defined results: a null text is packed as an empty one, which is a separator
alone.  Rows that repeat an id are packed each on their own.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartolog.llm.blocks import release_memory, slices
from cartolog.llm.tokens import ByteTokenizer
from cartolog.llm.words import column_bytes
from cartolog.session import stored

SEPARATOR = 0
#: Patterns of three lengths enumerated for each longest length.
TRIPLES = 12
_STEPS = 400


@dataclass
class PackingPlan:
    """For the documents of one length, numbered from 0: slot i takes those from
    ``number[i]`` on, one into each sequence from ``sequence[i]`` on, at ``offset[i]``."""

    length: np.ndarray
    number: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents, given their lengths and numbers."""
        key = (self.length.astype(np.int64) << 40) + self.number
        at = np.searchsorted(key, (length.astype(np.int64) << 40) + number, "right") - 1
        return self.sequence[at] + number - self.number[at], self.offset[at]


def _patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to three lengths (0 for none) that occur and add up to the capacity."""
    there = np.flatnonzero(counts)
    found = [[(capacity, 0, 0)]] if counts[capacity] else []
    pairs = there[(there <= capacity // 2) & (counts[capacity - there] > 0)]
    found.append(np.stack([capacity - pairs, pairs, 0 * pairs], 1))
    for longest in there:
        rest = capacity - longest
        second = there[(there <= min(longest, rest - 1)) & (there * 2 >= rest)]
        second = second[counts[rest - second] > 0]
        if len(second):
            second = second[np.unique(np.linspace(0, len(second) - 1, TRIPLES).astype(int))]
            found.append(np.stack([0 * second + longest, second, rest - second], 1))
    return np.concatenate(found).astype(np.int64)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by projected gradient: uses of each pattern."""
    used = patterns > 0
    load = np.bincount(patterns[used], minlength=len(counts)).max(initial=1)
    uses, target = np.zeros(len(patterns)), counts.astype(float)
    for _ in range(_STEPS):
        total = np.bincount(patterns.reshape(-1), np.repeat(uses, 3), len(counts))
        missing = target - total
        missing[0] = 0
        uses = np.maximum(0, uses + missing[patterns].sum(1) / (3 * load))
    return uses


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan for ``counts[length]`` documents of each length up to ``capacity``."""
    left = counts.astype(np.int64).copy()
    groups = []  # (sequences, lengths)
    patterns = _patterns(left, capacity)
    uses = np.floor(_fit(patterns, left) + 1e-9).astype(np.int64)
    for i in np.argsort(-uses, kind="stable"):
        lengths = patterns[i][patterns[i] > 0]
        kinds, need = np.unique(lengths, return_counts=True)
        n = int(min(uses[i], (left[kinds] // need).min()))
        if n:
            left[kinds] -= n * need
            groups.append((n, lengths.tolist()))
    # Best fit over groups of equal sequences: space -> [(sequences, lengths)].
    spaces: dict[int, list] = {}
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            space = min((s for s in spaces if s >= length), default=None)
            if space is None:
                each = min(capacity // length, todo)
                n = todo // each
                spaces.setdefault(capacity - each * length, []).append((n, [length] * each))
                todo -= n * each
                continue
            n, lengths = spaces[space].pop()
            if not spaces[space]:
                del spaces[space]
            each = min(space // length, todo)
            take = min(n, todo // each)
            if take < n:
                spaces.setdefault(space, []).append((n - take, lengths))
            spaces.setdefault(space - each * length, []).append((take, lengths + [length] * each))
            todo -= take * each
    groups += [g for found in spaces.values() for g in found]

    number, slots, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for n, lengths in groups:
        offset = 0
        for length in lengths:
            slots.append((length, number[length], sequence, offset))
            number[length] += n
            offset += length
        sequence += n
    columns = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T
    return PackingPlan(*columns, sequences=sequence)


def _pieces(folder: str, capacity: int):
    """One row per piece; ``number`` counts pieces of equal length within the task."""

    def run(batches):
        tokenizer, seen, task = ByteTokenizer(folder), np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for a, b in slices(np.diff(column_bytes(batch.column(1))[1])):
                ids, offsets = tokenizer.encode(batch.column(1).slice(a, b - a))
                rows = []
                for doc_id, lo, hi in zip(batch.column(0).slice(a, b - a).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    tokens = np.append(ids[lo:hi], np.uint32(SEPARATOR)).astype("<u4")
                    start, end, piece = 0, (len(tokens) - 1) % capacity + 1, 0
                    while start < len(tokens):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end]), task, int(seen[end - start])))
                        seen[end - start] += 1
                        start, end, piece = end, end + capacity, piece + 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", "piece", "start", "length", "ids_crc32", "task", "number"])
        tokenizer = None
        release_memory()

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document and its place:
    (id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(tokenizer_dir, capacity), "id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    ), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.value.place(np.asarray(length), np.asarray(number))
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset"])

    before = per_task.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    return pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("number") + F.col("before"))).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
