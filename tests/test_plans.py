"""Physical-plan properties: JVM-only work, no pair explosions, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from millrace.plans import credits, graph, loyalty, ratings, retail, text, weblog

LAZY_JOBS = [
    (retail, "customer_search"), (retail, "customer_count"), (retail, "household_count"),
    (retail, "top_state"), (retail, "cheapest_products"), (retail, "top_products"),
    (retail, "orders_on_day"), (retail, "revenue_on_day"), (retail, "daily_completed_revenue"),
    (retail, "top_products_per_state"), (retail, "order_lines_per_status"),
    (retail, "customer_completed_revenue"), (retail, "monthly_revenue_growth"),
    (retail, "late_order_dates"), (graph, "actor_costar_counts"),
    (credits, "credit_title_variants"), (ratings, "customer_rating_activity"),
    (credits, "cast_lists_compact"), (credits, "movie_cast_size"),
    (credits, "actor_average_weight"), (credits, "credit_line_validation"),
    (ratings, "ratings_table"), (ratings, "product_rating_summary"),
    (loyalty, "loyalty_order_statuses"), (loyalty, "loyalty_home_phone"),
    (weblog, "access_traffic_per_day"), (weblog, "access_product_views"),
    (weblog, "access_sessions"), (weblog, "approx_daily_visitors"),
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_python_and_no_cartesian(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_top_k_without_full_sort(spark, sf001):
    plan = physical_plan(retail.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical_plan(retail.orders_on_day(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,1400284800000)" in plan
    assert "LessThanOrEqual(order_date,1400371199999)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical_plan(retail.top_products(spark, sf001))
    assert "ReadSchema: struct<order_item_id:bigint,order_item_product_id:bigint>" in plan
    assert "order_item_subtotal" not in plan
    assert "product_image" not in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    lines = text.prose(spark, sf001)
    plan = physical_plan(text.initial_counts(lines))
    assert plan.count("HashAggregate") >= 2


def test_prepared_tables_join_without_exchange(spark, sf001):
    from millrace.plans import warehouse
    from millrace.session import job_database
    database = warehouse.prepare_order_tables(spark, sf001, job_database(spark, "prepared"),
                                              buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = warehouse.daily_completed_revenue_prepared(spark, database)
        plan = physical_plan(result)
        rows = sorted(map(tuple, result.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1
    assert rows == sorted(map(tuple, retail.daily_completed_revenue(spark, sf001).collect()))


def test_broadcast_only_after_the_size_check(spark):
    from millrace.operators.rows import broadcast_if_small
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        checked = big.join(broadcast_if_small(small, max_bytes=1 << 20), "k")
        refused = big.join(broadcast_if_small(small, max_bytes=5), "k")
        assert "BroadcastHashJoin" in physical_plan(checked)
        assert "BroadcastHashJoin" not in physical_plan(refused)
        assert checked.count() == refused.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
