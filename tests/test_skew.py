"""One account owning a third of all rows: bucketed numbering and sessions
equal a direct, unbucketed computation."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartolog.operators import changesets as cs

SCHEMA = "id bigint, closed_at timestamp, created_by string, uid bigint, host string"


def _clean(spark):
    # Made-up changesets: uid 77 owns a third of them, with bursts, ties and gaps.
    rng = random.Random(1)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(1, 6001):
        uid = 77 if i % 3 == 0 else rng.randrange(1, 40)
        minutes = rng.choice([rng.randrange(0, 600000), (i // 50) * 37, 1000])  # spread, bursts, exact ties
        closed = None if i % 97 == 0 else start + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 30]))
        rows.append((i, closed, "josm", uid, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_sequence_equals_direct_window(spark):
    clean = _clean(spark)
    got = cs.user_sequence(clean)
    w = Window.partitionBy("uid").orderBy(F.col("closed_at").asc_nulls_last(), "id")
    want = clean.where("uid > 0").select("id", "uid", F.row_number().over(w).cast("long").alias("cs_number_per_user"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequence_with_many_open_buckets(spark, monkeypatch):
    monkeypatch.setattr(cs, "OPEN_BUCKET_IDS", 7)
    test_sequence_equals_direct_window(spark)
