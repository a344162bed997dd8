"""Tell cheaply which rows may have a key of another table, before any row is moved.

The keys set bits of one bitmap, which is broadcast.  A row whose bit is not
set surely has none of the keys; what is left can be joined exactly.  The
bitmap has a largest size: with very many keys more rows are left to the join,
but none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.llm.columns import unused

#: Bits for each key, and bits at most (16 MB).
KEY_BITS, MOST_BITS = 16, 1 << 27


def mark_possible(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with the boolean column ``flag``, false where ``keys`` surely lacks the row's ``key``.

    Both tables have the column ``key``, a 64-bit hash.
    """
    bits = min(MOST_BITS, max(1, keys.count()) * KEY_BITS)
    slot = F.pmod(F.col(key), F.lit(bits))
    chunk, bitmap = unused(df, "chunk"), unused(df, "bitmap")
    chunks = keys.groupBy(F.bitmap_bucket_number(slot).alias(chunk)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bitmap))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col(bitmap), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn(chunk, F.bitmap_bucket_number(slot)).join(F.broadcast(chunks), chunk, "left")
    return marked.withColumn(flag, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).select(*df.columns, flag)
