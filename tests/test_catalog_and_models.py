"""Catalog workflows (load, rename, describe, drop) and the learned models."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.plans import credits, loyalty, ratings


def test_rename_and_describe_run_twice(spark, sf0001):
    for _ in range(2):
        rows = loyalty.loyalty_rename_and_read(spark, sf0001).collect()
        assert len(rows) == loyalty.loyalty(spark, sf0001).count()
    described = [tuple(r) for r in loyalty.describe_loyalty_table(spark, sf0001).collect()]
    assert described == [
        (1, "cust_id", "bigint"), (2, "fname", "string"), (3, "lname", "string"),
        (4, "email", "string"), (5, "status", "string"), (6, "phone", "map<string,string>"),
        (7, "order_ids", "array<bigint>"),
        (8, "order_value", "struct<min:int,max:int,avg:int,total:int>")]
    with pytest.raises(AnalysisException):
        spark.table("millrace_store.loyalty_program").count()


def test_drop_and_list_tables(spark, sf0001):
    names = [r.table_name for r in loyalty.drop_and_list_tables(spark, sf0001).collect()]
    assert names == ["orders_corrected", "ratings"]


def test_ratings_load_counts(spark, sf0001):
    rows = ratings.ratings_load(spark, sf0001).orderBy("batch").collect()
    lines = ratings.rating_lines(spark, sf0001)
    assert rows[0].rows_after == lines.filter(F.col("source_file") == "ratings_2012.txt").count()
    assert rows[1].rows_after == lines.count()


def test_merge_latest_is_idempotent(spark, sf0001):
    from millrace.session import job_database
    table = f"{job_database(spark, 'merge_test')}.members"
    first = sorted(map(str, loyalty.loyalty_merge_latest(spark, sf0001, table).collect()))
    again = sorted(map(str, loyalty.loyalty_merge_latest(spark, sf0001, table).collect()))
    assert first == again
    assert len(first) == loyalty.loyalty(spark, sf0001).filter(
        F.col("cust_id").isNotNull()).select("cust_id").distinct().count()


def test_strict_records_fail_without_output(spark, sf0001, scratch):
    target = f"{scratch}/strict"
    with pytest.raises(Exception, match="malformed credit line"):
        credits.write_strict_records(spark, sf0001, target)
    import os
    assert not os.path.exists(target) or not any(
        f.startswith("part-") for f in os.listdir(target))


def test_plain_write_to_existing_folder_fails(spark, sf0001, scratch):
    back = credits.tsv_overwrite_roundtrip(spark, sf0001, out_dir=f"{scratch}/out")
    want = credits.actor_counts(credits.well_formed_credits(credits.credit_lines(spark, sf0001)))
    assert sorted(back.collect()) == sorted(want.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_check_equals_a_plain_count(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = {r.order_item_id: r for r in spark.read.parquet(f"{data_dir}/store_order_items.parquet").collect()}
    values = defaultdict(Decimal)
    for r in lines.values():
        amount = Decimal(repr(float(np.float32(r.order_item_subtotal))) if r.order_item_subtotal is not None else "0")
        values[r.order_item_order_id] += amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = []
    for r in loyalty.loyalty(spark, data_dir).collect():
        own = [int(values[i]) for i in {i for i in r.order_ids or [] if i is not None} if i in values]
        new = (min(own), max(own), sum(own) // len(own), sum(own)) if own else (None,) * 4
        stored = tuple(r.order_value) if r.order_value is not None else (None,) * 4
        expected.append((r.line_id, r.cust_id, len(own), *new, stored == new))
    found = [tuple(r) for r in loyalty.loyalty_order_value_check(spark, data_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r[-1] for r in found} == {True, False}
