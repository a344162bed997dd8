"""Streaming jobs: a run stopped after part of the feed and restarted from its
checkpoint ends in the same state as one run over the whole feed."""

from pathlib import Path

from pyspark.sql import functions as F

from cartolog.streaming import feed as sf


def _deliver(spark, sf001, folder, seqs):
    feed = spark.read.parquet(f"{sf001}/changeset_feed.parquet").where(F.col("seq").isin(seqs))
    feed.coalesce(1).write.mode("errorifexists").parquet(folder)


def test_upsert_restart(spark, sf001, scratch):
    seqs = sorted(r[0] for r in spark.read.parquet(f"{sf001}/changeset_feed.parquet").select("seq").distinct().collect())
    third = len(seqs) // 3
    parts = [seqs[:third], seqs[third: 2 * third], seqs[2 * third:]]
    src = f"{scratch}/feed"
    _deliver(spark, sf001, f"{src}/part0", parts[0])
    _deliver(spark, sf001, f"{src}/part1", parts[1])
    paths = sf.StreamPaths(f"{scratch}/upsert")
    sf.run_all(sf.start_changeset_upsert(spark, f"{src}/*", paths, max_files_per_trigger=1))
    first_upto = sf.compact_changeset_state(spark, paths)
    assert first_upto >= 1
    assert sf.obsolete_log_batches(spark, paths) == [f"{paths.output}/batch_id={b}" for b in range(first_upto + 1)]
    _deliver(spark, sf001, f"{src}/part2", parts[2])
    sf.run_all(sf.start_changeset_upsert(spark, f"{src}/*", paths, max_files_per_trigger=1))
    # A third start with nothing new must change nothing.
    sf.run_all(sf.start_changeset_upsert(spark, f"{src}/*", paths))
    before_second = sorted(tuple(r) for r in sf.changeset_state(spark, paths).select("id", "last_seq").collect())
    assert sf.compact_changeset_state(spark, paths) > first_upto
    assert sorted(tuple(r) for r in sf.changeset_state(spark, paths).select("id", "last_seq").collect()) == before_second
    once = sf.StreamPaths(f"{scratch}/once")
    sf.run_all(sf.start_changeset_upsert(spark, f"{sf001}/changeset_fee[d].parquet", once))

    def rows(df):
        return sorted(
            tuple(r) for r in df.select(*[c for c in df.columns if c != "tags"], F.to_json(F.array_sort(F.map_entries("tags")))).collect()
        )

    assert rows(sf.changeset_state(spark, paths)) == rows(sf.changeset_state(spark, once))
    counts_a = sorted(map(tuple, sf.monthly_editor_counts(sf.changeset_state(spark, paths)).collect()))
    counts_b = sorted(map(tuple, sf.monthly_editor_counts(sf.changeset_state(spark, once)).collect()))
    assert counts_a == counts_b
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined == spark.read.parquet(once.quarantine).count()


def test_dedup_restart(spark, sf001, scratch):
    seqs = sorted(r[0] for r in spark.read.parquet(f"{sf001}/changeset_feed.parquet").select("seq").distinct().collect())
    half = len(seqs) // 2
    src = f"{scratch}/feed"
    _deliver(spark, sf001, f"{src}/a", seqs[:half])
    paths = sf.StreamPaths(f"{scratch}/dedup")
    sf.run_all([sf.start_dedup_elements(spark, f"{src}/*", paths)])
    _deliver(spark, sf001, f"{src}/b", seqs[half:])
    sf.run_all([sf.start_dedup_elements(spark, f"{src}/*", paths)])
    got = sf.distinct_elements(spark, paths)
    feed = spark.read.parquet(f"{sf001}/changeset_feed.parquet")
    assert got.count() == feed.select("element").distinct().count()
    assert got.agg(F.sum("copies")).first()[0] == feed.count()


def test_counts_follow_every_delivery_and_survive_a_replay(spark, scratch):
    def element(i, month, editor):
        return (f'<changeset id="{i}" created_at="2024-{month:02}-01T00:00:00Z" closed_at="2024-{month:02}-01T01:00:00Z" num_changes="1">'
                f'<tag k="created_by" v="{editor}"/></changeset>')

    # Made-up deliveries: the second moves one changeset to another month and one to another editor.
    deliveries = [[element(1, 1, "iD 2"), element(2, 1, "iD 2"), element(3, 1, "JOSM/1")], [element(1, 2, "iD 2"), element(2, 1, "JOSM/1"), element(3, 1, "JOSM/1")]]
    expected = [[(1, "JOSM", 1), (1, "iD", 2)], [(1, "JOSM", 2), (2, "iD", 1)]]
    paths, checkpoint = sf.StreamPaths(f"{scratch}/live"), Path(scratch) / "live/checkpoints/upsert"

    def run():
        sf.run_all(sf.start_changeset_upsert(spark, f"{scratch}/feed/*", paths, counts=True))
        return sorted((r.cs_month.month, r.created_by, r.cs_count) for r in sf.live_monthly_counts(spark, paths).collect())

    for n, elements in enumerate(deliveries):
        rows = [(n, i, text) for i, text in enumerate(elements)]
        spark.createDataFrame(rows, sf.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{n}")
        assert run() == expected[n]
    # Without its last commit the batch runs again.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    sf.compact_changeset_state(spark, paths)
    assert run() == expected[1]
    assert spark.read.parquet(paths.counts).where("batch_id = 1").select("attempt").distinct().count() == 2


def test_feed_without_elements(spark, scratch):
    spark.createDataFrame([], sf.FEED_SCHEMA).write.parquet(f"{scratch}/feed/a")
    paths = sf.StreamPaths(f"{scratch}/upsert")
    sf.run_all(sf.start_changeset_upsert(spark, f"{scratch}/feed/*", paths))
    assert sf.changeset_state(spark, paths).count() == 0
    assert sf.monthly_editor_counts(sf.changeset_state(spark, paths)).count() == 0
