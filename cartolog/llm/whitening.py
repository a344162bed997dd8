"""Whiten vectors: uncorrelated components of equal variance, from exact sums.

Components are fixed-point integers, ``floor(scale * c) + shift``.  Sums of
their products come from bits: each task takes rows in blocks, subtracts every
dimension's least value in the block, and packs each bit of each dimension over
all rows into machine words.  The bits that two such planes share, counted and
weighted by both places, add up to the exact sum of products.  All tasks' sums
are added as integers, centred as integers, and only then divided, so the
covariance is the same however the rows are dealt out.

The driver holds a few matrices with a row and a column for each dimension,
whatever the number of vectors.

Defined results: vectors that are null, empty, or hold null, infinite or
undefined components are dropped, as are those whose number of components is
not the most common one.  Repeated rows count each.  A component without
variance has a null whitened value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose bits are packed together.
BLOCK_ROWS = 1 << 16
_HALF = 1 << 32


@dataclass(frozen=True)
class Whitening:
    """What was learned: exact sums, and components (columns) by falling variance."""

    size: int
    scale: int
    shift: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False)) & (F.size(vector) > 0)


def fixed_point(vectors: pa.Array, size: int, scale: int, shift: int) -> np.ndarray:
    """A row of integers for each vector."""
    flat = np.asarray(vectors.flatten(), np.float64)
    return (np.floor(scale * flat).astype(np.int64) + shift).reshape(-1, size)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all columns, as Python integers, by counting common bits."""
    least = rows.min(axis=0)
    raised = (rows - least).astype(np.uint64)
    bits = [max(1, int(top).bit_length()) for top in raised.max(axis=0)]
    planes = np.zeros((sum(bits), -(-len(rows) // 64) * 8), np.uint8)
    places = np.concatenate([np.arange(b) for b in bits])
    columns = np.repeat(np.arange(len(bits)), bits)
    for plane, place, column in zip(planes, places, columns, strict=True):
        packed = np.packbits((raised[:, column] >> np.uint64(place)).astype(np.uint8) & 1)
        plane[: len(packed)] = packed
    words = planes.view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        common[i, i:] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    common = np.triu(common) + np.triu(common, 1).T
    weights = np.array([1 << int(p) for p in places], object)
    starts = np.cumsum([0, *bits[:-1]])
    raised_products = np.add.reduceat(np.add.reduceat(common * weights * weights[:, None], starts, axis=0), starts, axis=1)
    # (a + s)(b + t) = ab + at + sb + st, summed over the rows.
    low, sums = least.astype(object), np.add.reduceat(np.diag(common) * weights, starts)
    return raised_products + np.outer(sums, low) + np.outer(low, sums) + len(rows) * np.outer(low, low)


def _sum_products(size: int, scale: int, shift: int):
    """One task's sums: a row (i, j, high, low) for each pair of columns; column ``size`` is always one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, n = np.zeros((size + 1, size + 1), object), [], 0

        def add() -> None:
            nonlocal total, held, n
            block = np.concatenate(held)
            total = total + cross_products(np.column_stack([block, np.ones(len(block), np.int64)]))
            held, n = [], 0

        for batch in batches:
            if len(batch):
                held.append(fixed_point(batch["vector"], size, scale, shift))
                n += len(batch)
                if n >= BLOCK_ROWS:
                    add()
        if n:
            add()
        if total[size, size]:
            i, j = np.triu_indices(size + 1)
            high, low = zip(*(divmod(int(v), _HALF) for v in total[i, j]), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["i", "j", "high", "low"])

    return run


def _vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    return rows.where(_usable(F.col(vector_col))).withColumn(vector_col, F.col(vector_col).cast("array<double>"))


def fit(rows: DataFrame, vector_col: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> Whitening | None:
    """Learn from all vectors; None if there are none."""
    vectors = _vectors(rows, vector_col).select(F.col(vector_col).alias("vector"))
    common = vectors.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return None
    size = common["size"]
    parts = vectors.where(F.size("vector") == size).mapInArrow(_sum_products(size, scale, shift), "i int, j int, high long, low long")
    products = np.zeros((size + 1, size + 1), object)
    for r in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = r["high"] * _HALF + r["low"]
    n, sums = products[size, size], products[size, :size]
    centred = n * products[:size, :size] - np.outer(sums, sums)
    covariance = (centred / n**2).astype(np.float64)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    trace = np.trace(covariance)
    # Rounding leaves tiny values where there is no variance.
    variances = np.where(variances > size * np.finfo(float).eps * max(variances[0], 0), variances, 0.0)
    return Whitening(size, scale, shift, n, sums.tolist(), components, variances, variances / trace if trace else variances)


def _transform(model: Whitening, kept: int, id_col: str):
    spread = np.sqrt(model.variances[:kept])
    axes = model.components[:, :kept] / np.where(spread > 0, spread, np.nan)
    # Products wrap at 64 bits, and so do their sums, which leaves differences right.
    sums = np.array([s & (1 << 64) - 1 for s in model.sums], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.n * fixed_point(batch["vector"], model.size, model.scale, model.shift) - sums
            exact, about = (away * away).sum(axis=1), (away.astype(np.float64) ** 2).sum(axis=1)
            too_large = (exact < 0) | (about > 2.0**63 * (1 + 1e-6))
            whitened = (away / model.n) @ axes
            flat = pa.array(whitened.ravel(), mask=np.isnan(whitened.ravel()))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * kept, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(exact, mask=too_large), lists], [id_col, "deviation", "whitened"])

    return run


def whiten(rows: DataFrame, model: Whitening, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: (id, deviation, whitened).

    ``whitened`` holds the first ``components`` values, or all if there are
    fewer.  ``deviation`` is the sum of (n x - S)^2 over the dimensions, an
    exact measure of the distance from the mean; null beyond 64 bits.
    """
    vectors = _vectors(rows, vector_col).where(F.size(vector_col) == model.size).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(_transform(model, min(components, model.size), id_col), f"`{id_col}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry of the rows' covariance less the identity; components without variance are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, n = 0.0, 0
        for batch in batches:
            if len(batch):
                values = np.asarray(batch[column].flatten().fill_null(0.0)).reshape(len(batch), -1)
                values = np.column_stack([values, np.ones(len(values))])
                products, n = products + values.T @ values, n + len(batch)
        if n:
            i, j = np.triu_indices(len(products))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(products[i, j])], ["i", "j", "product"])

    found = whitened.select(column).mapInArrow(run, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    if not found:
        return 0.0
    size = max(r["j"] for r in found)
    products = np.zeros((size + 1, size + 1))
    for r in found:
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = r["product"]
    mean = products[size, :size] / products[size, size]
    covariance = products[:size, :size] / products[size, size] - np.outer(mean, mean)
    varied = np.diag(covariance) > 0
    return float(np.abs(covariance - np.diag(varied.astype(float))).max())
