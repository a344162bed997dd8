"""The skew-split join equals the plain join, with and without hot keys."""

from pyspark.sql import functions as F

from cartolog.operators.joins import hot_keys, skew_split_join


def test_skew_split_join_equals_plain_join(spark):
    # Made-up rows: key 7 holds a third of the large side; key 8 has no match; NULL keys included.
    large = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("long").alias("k"),
        F.col("id").alias("v"),
    ).unionByName(spark.createDataFrame([(8, -1)], "k long, v long"))
    small = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert hot_keys(large, "k", max_heavy=6) == [7]
    assert None in hot_keys(large, "k", max_heavy=1000)
    for how, max_heavy in (("inner", 6), ("left", 6), ("inner", 1000), ("left", 1000), ("left", 1)):
        got = skew_split_join(large, small, "k", how, max_heavy=max_heavy)
        want = large.join(small, "k", how)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
