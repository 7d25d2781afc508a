"""The command line lists the jobs and runs one."""

from __future__ import annotations

from millrace import cli


def test_runs_a_job_to_a_folder(spark, sf0001, scratch):
    cli.main(["run", "customer_count", sf0001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").first().n > 0
