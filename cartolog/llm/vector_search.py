"""Nearest neighbours with randomly rotated one-bit codes.

Every vector, less the centre of all, is rotated at random and kept as one bit
per dimension with two correction scalars: its length, and how well the bits
point in its direction.  A query is rotated alike and cut into bit planes, so
its inner product with a code is a weighted sum of bit counts.  From these its
distance is estimated with an error bound.  Only vectors whose lower bound
reaches a query's nearest so far are reranked, with exact distances in double
precision.

Vectors and queries are dealt into blocks, and each block of vectors meets each
block of queries in one task.

Defined results: vectors that are null, of zero length, or hold null, infinite
or undefined components take no part, nor do those whose number of components
is not the most common one.  Equal distances go to the smaller id.  Repeated
rows count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartolog.session import stored

#: Bytes of a block of vectors or queries, in double precision.
BLOCK_BYTES = 32 << 20
#: Bits that each component of a rotated query is rounded to.
PLANES = 6
#: Standard deviations of the estimate that the error bound allows for.
DEVIATIONS = 4.0


def _usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, zeros behind the last bit."""
    packed = np.packbits(bits, axis=-1)
    wide = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    wide[..., : packed.shape[-1]] = packed
    return wide.view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits of each rotated vector, its length, and the cosine between it and its bits."""
    turned = vectors @ turn
    length = np.sqrt((vectors**2).sum(1))
    cosine = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1]) / np.where(length > 0, length, 1)
    return _words(turned > 0), length, np.where(length > 0, cosine, 1)


def bit_products(codes: np.ndarray, ones: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, float]:
    """Inner products of a rotated query with codes read as +1 and -1, and the most they can be off.

    ``codes`` has a row for each 64-bit word, ``ones`` the number of set bits of each code.
    """
    low = query.min()
    step = (query.max() - low) / (2**PLANES - 1) or 1.0
    levels = np.rint((query - low) / step).astype(np.int64)
    planes = _words((levels >> np.arange(PLANES)[:, None]) & 1)
    total = np.zeros(codes.shape[1], np.int64)
    for place, plane in enumerate(planes):
        for word, mask in zip(codes, plane, strict=True):
            total += np.bitwise_count(word & mask).astype(np.int64) << place
    rounded = low + step * levels
    return 2 * (low * ones + step * total) - rounded.sum(), np.abs(query - rounded).sum()


def _distinct(ids: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The first of each set of equal rows, in the order of their ids."""
    rows = np.column_stack([ids.view(np.float64), data + 0.0])
    _, first = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True)
    return first[np.argsort(ids[first], kind="stable")]


def _search(size: int, k: int, centre: np.ndarray):
    turn = rotation(size)

    def rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.asarray(table["id"].combine_chunks(), np.int64)
        data = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(-1, size)
        keep = _distinct(ids, data)
        return ids[keep], data[keep]

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out_q, out_v, out_d = [], [], []
        if vectors.num_rows and queries.num_rows:
            ids, data = rows(vectors)
            codes, length, cosine = encode(data - centre, turn)
            codes, ones = np.ascontiguousarray(codes.T), np.bitwise_count(codes).sum(1, dtype=np.int64)
            scale = length / cosine / np.sqrt(size)
            # The part of a vector that its bits miss is a random direction to the query.
            slack = DEVIATIONS * length * np.sqrt(np.maximum(1 - cosine**2, 0)) / cosine / np.sqrt(max(size - 1, 1))
            for query, point in zip(*rows(queries), strict=True):
                part = point - centre
                reach = np.sqrt((part**2).sum())
                products, off = bit_products(codes, ones, part @ turn)
                estimate = length**2 + reach**2 - 2 * products * scale
                bound = estimate - 2 * (slack * reach + off * scale)
                limit, other = np.inf, ids != query
                # The best estimates first set how near a vector must come to matter.
                near = np.argpartition(estimate, min(4 * k, len(ids) - 1))[: 4 * k + 1]
                near = near[other[near]]
                exact = np.sort(np.sqrt(((data[near] - point) ** 2).sum(1)))
                if len(exact) >= k:
                    limit = exact[k - 1] ** 2 * (1 + 1e-9)
                chosen = np.flatnonzero((bound <= limit) & other)
                distance = np.sqrt(((data[chosen] - point) ** 2).sum(1))
                best = np.lexsort((ids[chosen], distance))[:k]
                out_q.append(np.full(len(best), query))
                out_v.append(ids[chosen[best]])
                out_d.append(distance[best])
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, t), *x]), pa.from_numpy_dtype(t)) for n, x, t in (("query_id", out_q, np.int64), ("id", out_v, np.int64), ("score", out_d, np.float64))})

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row that fits ``is_query``, the ``k``
    nearest other rows by Euclidean distance, nearest first."""
    spark = vectors.sparkSession
    # Single precision stays as it is: half the bytes to shuffle, and exact once widened.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"), is_query.alias("query")
    )
    kinds = usable.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("queries")).orderBy(F.desc("n"), "size").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if kinds is None or not kinds["queries"]:
        return empty
    size = kinds["size"]
    rows = stored(usable.where(F.size("vector") == size), "vectors")
    centre = np.array(rows.select(*(F.avg(F.col("vector")[i]) for i in range(size))).first())
    vector_blocks, query_blocks = (-(-kinds[n] * size * 8 // BLOCK_BYTES) for n in ("n", "queries"))
    vector_blocks = max(vector_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def block(n):
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.select("id", "vector", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    right = rows.where("query").select("id", "vector", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInArrow(_search(size, k, centre), "query_id long, id long, score double")
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
