"""Property checks: the column expressions agree with plain-Python definitions on random text."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from millrace.functions.parse import strict_integer
from millrace.functions.text import letter_bucket, tab_fields, words

# Text made of the characters that matter to the parsers, plus any other
# printable character (no lone surrogates, which UTF-8 cannot carry).
PIECES = st.sampled_from(["\t", " ", "\r", "a", "Z", "_", "9", "-", "+", "'", "É", "ü", "\\N",
                          "0", "12", "2147483648", "x"])
LINE = st.lists(st.one_of(PIECES, st.characters(blacklist_categories=("Cs",))),
                max_size=12).map("".join)

INT = re.compile(r"[+-]?[0-9]+")


def py_fields(line):
    return re.sub(r"\t+\Z", "", line).split("\t")


def py_strict_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def py_bucket(key):
    if key and "a" <= key[0] <= "z":
        return ord(key[0]) - 96
    if key and "A" <= key[0] <= "Z":
        return ord(key[0]) - 64
    return 0


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(LINE, min_size=1, max_size=60))
def test_expressions_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    rows = df.select(
        "i", tab_fields(F.col("v")).alias("fields"), words(F.col("v")).alias("words"),
        letter_bucket(F.col("v")).alias("bucket"),
        strict_integer(F.col("v")).alias("number")).orderBy("i").collect()
    for line, row in zip(lines, rows):
        assert list(row.fields) == py_fields(line), repr(line)
        assert list(row.words) == re.findall(r"[A-Za-z0-9_]+", line), repr(line)
        assert row.bucket == py_bucket(line), repr(line)
        assert row.number == py_strict_int(line), repr(line)
