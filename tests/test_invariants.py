"""Relations that must hold between jobs, and results that must not depend on settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import credits, retail, text, weblog


def total(df, col="n"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_year_and_actor_totals_agree(spark, sf001):
    per_year = total(credits.credits_per_year(spark, sf001))
    per_actor = total(credits.credits_per_actor(spark, sf001))
    reasons = credits.credit_line_validation(spark, sf001)
    bad_years = reasons.filter(F.col("reason") == "bad_year").count()
    assert per_year + bad_years == per_actor


def test_ranking_is_a_permutation_of_the_counts(spark, sf001):
    ranked = [r.n for r in credits.actor_ranking(spark, sf001).collect()]
    counts = sorted((r.n for r in credits.credits_per_actor(spark, sf001).collect()),
                    reverse=True)
    assert ranked == counts


def test_words_and_initials_agree(spark, sf001):
    assert total(text.initial_word_counts(spark, sf001)) == total(text.word_counts(spark, sf001))


def test_state_counts_agree(spark, sf001):
    states = retail.state_customer_counts(spark, sf001).collect()
    assert tuple(states[0]) == tuple(retail.top_state(spark, sf001).first())
    assert sum(r.n for r in states) == retail.customer_count(spark, sf001).first().n


def test_day_revenue_agrees_with_daily_revenue(spark, sf001):
    day = retail.revenue_on_day(spark, sf001).first().revenue
    daily = retail.daily_completed_revenue(spark, sf001).filter(
        F.col("day") == F.lit(dt.date(2014, 5, 17))).first()
    assert daily is not None and abs(daily.revenue - day) < 1e-6


def test_missing_orders_agree_with_orphans(spark, sf001):
    per_status = retail.order_lines_per_status(spark, sf001)
    missing = per_status.filter(F.col("order_status") == "MISSING_ORDER").first()
    assert missing.n_orders == 0
    assert missing.n_lines == retail.orphan_order_lines(spark, sf001).count()


def test_log_lines_are_parsed_or_quarantined(spark, sf001):
    parsed = weblog.access_log_table(spark, sf001).filter(F.col("ip_address").isNotNull()).count()
    bad = weblog.access_log_quarantine(spark, sf001).count()
    assert parsed + bad == weblog.access_log_lines(spark, sf001).count()
    assert total(weblog.access_status_counts(spark, sf001)) == parsed


SETTING_SENSITIVE = [
    (retail, "daily_completed_revenue"), (retail, "orders_corrected"),
    (retail, "completed_orders_by_month"), (retail, "revenue_formatted"),
    (weblog, "access_traffic_per_day"), (credits, "cast_lists_compact"),
]


@pytest.mark.parametrize("module,name", SETTING_SENSITIVE,
                         ids=[n for _, n in SETTING_SENSITIVE])
def test_results_do_not_depend_on_settings(spark, sf0001, module, name):
    def run():
        return sorted(map(repr, getattr(module, name)(spark, sf0001).collect()))

    baseline = run()
    keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.ansi.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert run() == baseline
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
