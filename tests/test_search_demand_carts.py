"""The word index, the demand forecast, and carts left behind, on small tables and streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import oracle
from millrace.plans import demand, search
from millrace.streaming import carts
from tables import write_table

DAY = 86_400_000
LINES = "line_id bigint, source_file string, value string"
REQUESTS = "request_id bigint, visitor_id bigint, requested_ms bigint, path string"


def lines_of(df) -> set:
    return {tuple(row) for row in df.collect()}


def test_index_search_finds_lines_with_all_words(spark):
    rows = [(1, "a", "The art of art"), (2, "a", "A part of THE whole"), (70_000, "a", "art, the: again"),
            (3, "b", "the art"), (4, "b", ""), (5, "b", "café - é")]
    blocks = search.word_blocks(spark.createDataFrame(rows, LINES))
    assert lines_of(search.lines_with_all(blocks, "The", "art")) == {("a", 1), ("a", 70_000), ("b", 3)}
    assert lines_of(search.lines_with_all(blocks, "art", "ART")) == lines_of(search.lines_with_all(blocks, "art"))
    assert lines_of(search.lines_with_all(blocks, "caf")) == {("b", 5)}
    assert lines_of(search.lines_with_all(blocks, "absent", "art")) == set()


def test_index_of_lines_far_apart_is_one_row_per_word_and_file(spark, scratch):
    ids = [9 * search.BLOCK_LINES, 3, 2 * search.BLOCK_LINES, search.BLOCK_LINES + 1, 1]
    write_table(spark, scratch, "prose_lines", [(i, "a", "word Word") for i in ids], LINES)
    rows = search.word_line_index(spark, scratch).collect()
    assert [tuple(row) for row in rows] == [("word", "a", len(ids), sorted(ids))]


def test_index_of_no_lines(spark, scratch):
    write_table(spark, scratch, "prose_lines", [], LINES)
    assert search.word_line_index(spark, scratch).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_last_month(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.product_id, r.month): r.forecast_units
           for r in demand.demand_forecast(spark, data_dir, f"{scratch}/out").collect()}
    months = [dt.date(2014, m, 1) for m in (10, 11, 12)]
    _, rows = oracle.duckdb_rows(data_dir, """
        SELECT i.p, CAST(date_trunc('month', make_timestamp(o.order_date * 1000)) AS DATE), sum(i.q)
        FROM (SELECT DISTINCT order_item_id, order_item_order_id AS o, order_item_product_id AS p,
                     order_item_quantity AS q FROM store_order_items) i
        JOIN (SELECT DISTINCT order_id, order_date FROM store_orders) o ON i.o = o.order_id GROUP BY 1, 2""")
    units = {(p, m): n for p, m, n in rows}
    products = [p for p, in oracle.duckdb_rows(data_dir, "SELECT product_id FROM store_products")[1]]
    assert sorted(got) == sorted((p, m) for p in products for m in months)
    assert all(value >= 0 for value in got.values())

    def rmse(predict) -> float:
        return (sum((predict(p, m) - units.get((p, m), 0)) ** 2 for p, m in got) / len(got)) ** 0.5

    model, baseline = rmse(lambda p, m: got[p, m]), rmse(lambda p, m: units.get((p, dt.date(2014, 9, 1)), 0))
    assert model <= 0.9 * baseline
    errors = spark.read.parquet(f"{scratch}/out/errors").first()
    assert errors.model_rmse == pytest.approx(model) and errors.baseline_rmse == pytest.approx(baseline)


def shop(spark, folder, orders, items):
    write_table(spark, folder, "store_orders", orders, "order_id bigint, order_date bigint")
    write_table(spark, folder, "store_order_items", items, "order_item_id bigint, order_item_order_id bigint, "
                                                           "order_item_product_id bigint, order_item_quantity int")
    write_table(spark, folder, "store_products", [(1,), (2,)], "product_id bigint")


def millis(year, month, day=1) -> int:
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_forecast_ignores_later_orders_and_copies(spark, scratch):
    early = [(i, millis(2014, i)) for i in range(1, 10)]
    lines = [(i, i, 1, 4) for i in range(1, 10)]
    shop(spark, f"{scratch}/early", early, lines)
    # Copies of an order and a line, an order without a date, and sales from October on.
    shop(spark, f"{scratch}/late", [*early, early[0], (20, None), (21, demand_start()), (22, millis(2014, 12, 31))],
         [*lines, lines[0], (20, 20, 1, 5), (21, 21, 1, 500), (22, 22, 2, 500)])
    first, second = (sorted(tuple(r) for r in demand.demand_forecast(spark, f"{scratch}/{side}").collect())
                     for side in ("early", "late"))
    assert first == second
    assert [round(units, 9) for _, _, units in first] == [4.0] * 3 + [0.0] * 3


def demand_start() -> int:
    return millis(demand.FIRST_MONTH.year, demand.FIRST_MONTH.month)


def test_forecast_without_any_orders(spark, scratch):
    shop(spark, scratch, [], [])
    assert {r.forecast_units for r in demand.demand_forecast(spark, scratch).collect()} == {0.0}


def test_forecast_follows_a_fast_change(spark):
    # Demand that doubled for good five months ago: recent months must weigh more.
    units = [(p, age, 20 if age < 5 else 10) for p in (1, 2) for age in range(36)]
    known = spark.createDataFrame(units, "product_id bigint, age int, units bigint")
    products = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    assert all(r.forecast_units > 17 for r in demand.forecast_units(known, products).collect())
