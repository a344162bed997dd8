"""Joins that stay balanced when one key holds a large share of the rows.

``skew_split_join`` joins the rows of heavy keys against a broadcast of the
small side's matching rows and all other rows with an ordinary join.  A key is
heavy when it holds more than 1/``MAX_HEAVY`` of all rows, so fewer than
``MAX_HEAVY`` keys can be, at any table size.  Without a heavy key the join is
the ordinary one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.session import stored

MAX_HEAVY = 1000


def hot_keys(df: DataFrame, key: str, max_heavy: int = MAX_HEAVY) -> list:
    """The keys, NULL included, that hold more than 1/``max_heavy`` of the rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return [r[key] for r in counts.where(F.col("_n") * max_heavy > total).collect()]


def skew_split_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    max_heavy: int = MAX_HEAVY,
    store_large: bool = False,
) -> DataFrame:
    """``large.join(small, key, how)`` for ``how`` in inner / left.

    ``small`` must have at most one row per key, which bounds the broadcast
    to ``max_heavy`` rows.  ``large`` is read several times; when it is
    expensive to compute, ``store_large`` writes it once to the shared folder
    and reads it back.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    if store_large:
        large = stored(large, "join")
    heavy = hot_keys(large, key, max_heavy)
    hot = [k for k in heavy if k is not None]
    if not heavy:
        return large.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    rest = large.where(~is_hot)
    # Many rows without a key would all meet in one task, though none can match.
    joined = (rest.where(F.col(key).isNotNull()) if None in heavy else rest).join(small, key, how)
    if hot:
        joined = joined.unionByName(large.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how))
    if None in heavy and how == "left":
        joined = joined.unionByName(large.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined
