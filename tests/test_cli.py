"""The command-line runner lists jobs and writes a job's result."""

import glob

from cartolog.__main__ import jobs, main


def test_cli_runs_a_job(spark, data_root, scratch):
    assert "monthly_editors" in jobs() and len(jobs()) > 70
    assert main(["run", "monthly_hosts", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/mh", "--format", "csv"]) == 0
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/mh/part-*.csv"))
    assert text.startswith("cs_month;host;cs_count\n")
    assert main(["run", "user_first_changeset", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/uf"]) == 0
    assert spark.read.parquet(f"{scratch}/uf").count() > 0
