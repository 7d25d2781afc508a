"""Text files and tables after odd or interrupted writes."""

from __future__ import annotations

from millrace.operators.catalog import rename_column
from millrace.operators.merge import upsert_latest
from millrace.session import job_database
from millrace.sources.sinks import read_alphabetic, read_tsv_pairs, write_alphabetic, write_tsv


def test_carriage_return_in_a_name_survives(spark, scratch):
    rows = [("Oak,\rAda", 2), ("Elm", 1)]
    counts = spark.createDataFrame(rows, "actor string, n long")
    write_tsv(counts, ["actor", "n"], f"{scratch}/tsv")
    assert sorted(map(tuple, read_tsv_pairs(spark, f"{scratch}/tsv", "actor", "n").collect())) == sorted(rows)
    write_alphabetic(counts, "actor", ["n"], f"{scratch}/letters")
    assert {r.actor for r in read_alphabetic(spark, f"{scratch}/letters", "actor", "n").collect()} == dict(rows).keys()


def test_empty_alphabetic_output_reads_back(spark, scratch):
    write_alphabetic(spark.createDataFrame([], "actor string, n long"), "actor", ["n"], f"{scratch}/none")
    found = read_alphabetic(spark, f"{scratch}/none", "actor", "n")
    assert found.columns == ["bucket", "actor", "n"] and found.count() == 0


def test_interrupted_exchange_loses_nothing(spark):
    database = job_database(spark, "swap")
    members = spark.createDataFrame([(1, 1, "gold")], "id long, line long, level string")
    # The state after the old table was dropped and before the new one took its name.
    members.write.saveAsTable(f"{database}.members__merging")
    upsert_latest(spark, f"{database}.members", members.selectExpr("id + 1 AS id", "line", "level"), "id", "line")
    assert spark.table(f"{database}.members").count() == 2
    members.withColumnRenamed("level", "status").write.saveAsTable(f"{database}.old__renamed")
    rename_column(spark, f"{database}.old", "level", "status")
    assert "status" in spark.table(f"{database}.old").columns
