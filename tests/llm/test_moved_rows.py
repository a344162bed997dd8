import os

import pyarrow as pa
from pyspark.sql import functions as F

from cartolog.llm.key_filter import mark_possible
from cartolog.llm.near_duplicates import drop_near_duplicates
from cartolog.session import small_batches, stored


def _shuffle_bytes(spark):
    """Bytes of shuffle files that the session's own block managers hold."""
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    return sum(os.path.getsize(os.path.join(d, f)) for top in folders for d, _, names in os.walk(top) for f in names if f.startswith("shuffle_"))


def test_stored_tables_leave_no_shuffle_files(spark):
    before = _shuffle_bytes(spark)
    assert stored(spark.range(300_000).repartition(4, "id")).count() == 300_000
    assert _shuffle_bytes(spark) < before + 500_000


def test_no_key_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    marked = mark_possible(rows, rows.where("id % 10 = 0").select("key"), "key", "flag")
    assert marked.columns == ["id", "key", "flag"]
    found = {r["id"] for r in marked.where("flag").collect()}
    assert marked.count() == 20_000
    assert found >= set(range(0, 20_000, 10))
    assert len(found) < 2_000 + 18_000 * 0.1
    assert mark_possible(rows, rows.where("id < 0").select("key"), "key", "flag").where("flag").isEmpty()


def test_workers_get_long_texts_in_small_batches(spark):
    small_batches(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 2_000, 1, 1).select(F.repeat(F.lit("long text "), 1_000).alias("text"))
    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 6 << 20


def test_repeated_rows_count_once_and_others_stay(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (1, words), (2, words + " more"), (3, None), (3, None), (4, None), (5, "alone"), (6, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, words), (3, None), (4, None), (5, "alone"), (6, "")], key=str)
