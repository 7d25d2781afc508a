"""The nested loyalty parser against a plain-Python parser, over every line of two table sets."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.plans import loyalty
from millrace.sources.delimited import parse_loyalty as loyalty_parser

INT = re.compile(r"[+-]?[0-9]+")


def strict(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_line(value):
    fields = value.split("|")

    def field(i):
        v = fields[i] if i < len(fields) else None
        return None if v == "\\N" else v

    phone_text, orders_text, value_text = field(5), field(6), field(7)
    phone = None
    if phone_text is not None:
        phone = {}
        if phone_text != "":
            for item in phone_text.split(","):
                key, sep, rest = item.partition(":")
                if key not in phone:
                    phone[key] = rest if sep else None
    orders = None
    if orders_text is not None:
        orders = [] if orders_text == "" else [strict(x, 64) for x in orders_text.split(",")]
    order_value = None
    if value_text is not None:
        items = value_text.split(",")
        order_value = tuple(strict(items[i], 32) if i < len(items) else None for i in range(4))
    return (strict(field(0), 64), field(1), field(2), field(3), field(4), phone, orders,
            order_value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loyalty_parse_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    parsed = loyalty.loyalty(spark, data_dir).collect()
    raw = dict(spark.read.parquet(os.path.join(data_dir, "loyalty_lines.parquet"))
               .select("line_id", "value").collect())
    assert len(parsed) == len(raw)
    for row in parsed:
        got = (row.cust_id, row.fname, row.lname, row.email, row.level,
               dict(row.phone) if row.phone is not None else None,
               list(row.order_ids) if row.order_ids is not None else None,
               tuple(row.order_value) if row.order_value is not None else None)
        assert got == parse_line(raw[row.line_id]), raw[row.line_id]


# Random export lines built from the separators and awkward values (made up for the test).
_ITEM = st.sampled_from(["", "1", "-2", "x", "\\N", "HOME", "home", "555-0100", "2147483648",
                         "9223372036854775808", "a:b", ":", "K:", ":v", "É"])
_LINE = st.lists(st.one_of(_ITEM, st.sampled_from(["|", ",", ":"])), max_size=25).map("".join)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(_LINE, min_size=1, max_size=80))
def test_loyalty_parse_random_lines(spark, values):
    lines = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    for row in loyalty_parser(lines).collect():
        got = (row.cust_id, row.fname, row.lname, row.email, row.level,
               dict(row.phone) if row.phone is not None else None,
               list(row.order_ids) if row.order_ids is not None else None,
               tuple(row.order_value) if row.order_value is not None else None)
        assert got == parse_line(values[row.line_id]), repr(values[row.line_id])


_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def parse_rating_line(value):
    import datetime as dt
    fields = value.split("\t")

    def field(i):
        v = fields[i] if i < len(fields) else None
        return None if v == "\\N" else v

    posted = None
    text = field(0)
    if text is not None and _TIME.fullmatch(text):
        try:
            posted = dt.datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]),
                                 int(text[11:13]), int(text[14:16]), int(text[17:19]))
        except ValueError:
            posted = None
    parsed = (posted, strict(field(1), 64), strict(field(2), 64), strict(field(3), 8), field(4))
    n = len(fields)
    failure = None
    for i, name in enumerate(("posted", "cust_id", "prod_id", "rating")):
        raw = fields[i] if i < n else None
        if n <= i or (raw != "\\N" and parsed[i] is None):
            failure = name
            break
    if failure is None and n != 5:
        failure = "message"
    return parsed, failure


# Random rating lines from real-looking and broken fields (made up for the test).
_FIELD = st.sampled_from(["2012-02-29 10:00:00", "2013-02-29 10:00:00", "2012-13-01 00:00:00",
                          "2012-01-01 24:00:00", "2012-01-01 23:59:60", "2012-1-01 00:00:00",
                          "soon", "\\N", "", "1", "300", "-128", "127", "p7", "Great, \"ok\""])
_RATING_LINE = st.lists(_FIELD, min_size=1, max_size=7).map("\t".join)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(_RATING_LINE, min_size=1, max_size=80))
def test_rating_parse_random_lines(spark, values):
    from pyspark.sql import functions as F
    from millrace.sources.delimited import parse_ratings, rating_failure
    lines = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    parsed = {r.line_id: tuple(r)[1:] for r in parse_ratings(lines).collect()}
    failed = {r.line_id: r.f for r in lines.select(
        "line_id", rating_failure(F.col("value")).alias("f")).collect()}
    for line_id, value in enumerate(values):
        want, failure = parse_rating_line(value)
        assert parsed[line_id] == want, repr(value)
        assert failed[line_id] == failure, repr(value)
