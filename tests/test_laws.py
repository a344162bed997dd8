"""Laws the reports must satisfy on the real tables, and invariance to partitioning."""

from pyspark.sql import functions as F

from cartolog.operators import approx as ax
from cartolog.operators import changesets as cs
from cartolog.operators import reports as rp
from cartolog.plans.inputs import Inputs


def test_report_sums(spark, sf001):
    i = Inputs(spark, sf001)
    n_clean = i.clean.count()
    me = rp.monthly_editors(i.clean, i.firsts).agg(F.sum("cs_count"), F.sum("cs_count_first_cs")).first()
    assert me[0] == n_clean
    assert me[1] == i.firsts.where(F.col("first_cs_id").isNotNull()).count()
    assert rp.monthly_hosts(i.clean).agg(F.sum("cs_count")).first()[0] == n_clean
    assert rp.host_editor_matrix(i.clean).agg(F.sum("changesets")).first()[0] == n_clean


def test_clean_is_idempotent(spark, sf001):
    i = Inputs(spark, sf001)
    once = i.clean
    again = cs.clean_changesets(once.select(*cs.CLEAN_COLUMNS))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_sequence_has_no_gaps(spark, sf001):
    seq = cs.user_sequence(Inputs(spark, sf001).clean)
    per = seq.groupBy("uid").agg(F.count(F.lit(1)).alias("n"), F.max("cs_number_per_user").alias("m"), F.count_distinct("cs_number_per_user").alias("d"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0
    # The bot account's run is long and complete.
    assert per.where(F.col("uid") == 77).first()["n"] > 100


def test_stratified_sample(spark, sf001):
    i = Inputs(spark, sf001)
    s1 = ax.stratified_changeset_sample(i.clean, seed=5)
    s2 = ax.stratified_changeset_sample(i.clean, seed=5)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    strata = i.clean.groupBy(rp.editor_label(F.col("created_by")).alias("created_by")).count()
    got = s1.groupBy("created_by").agg(F.count(F.lit(1)).alias("k"))
    joined = strata.join(got, "created_by", "left").fillna(0, ["k"]).collect()
    for r in joined:
        n, k = r["count"], r["k"]
        assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_approx_quantile_ranks(spark, sf001):
    i = Inputs(spark, sf001)
    facts = rp.latest_columns(i.normalized, ["created_by", "num_changes"])
    got = {r["created_by"]: r for r in ax.approx_edits_quantiles_by_editor(facts).collect()}
    values = (
        facts.where(F.col("num_changes") > 0)
        .groupBy(rp.editor_label(F.col("created_by")).alias("created_by"))
        .agg(F.sort_array(F.collect_list("num_changes")).alias("v"))
        .collect()
    )
    for r in values:
        v, n = r["v"], len(r["v"])
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-p * n // 1)
            x = got[r["created_by"]][col]
            ranks = [j + 1 for j, y in enumerate(v) if y == x]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
