"""Hand-made rows with the awkward cases: empty lines, accents, quotes, bad fields.

All names, phones, addresses and log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tables import write_table
from millrace.functions.text import letter_bucket
from millrace.operators.lists import joined_lists
from millrace.plans import credits, retail, text
from millrace.sources.delimited import parse_loyalty, parse_ratings, rating_failure
from millrace.sources.records import credit_line_reason, credit_records, well_formed_credits
from millrace.sources.sinks import read_alphabetic, write_alphabetic
from millrace.sources.weblog import parse_access_log


def lines_df(spark, values, with_id=True):
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, value string")


# ------------------------------------------------------------------- text --

PROSE = ["The tide, the TIDE!", "", "  don't _mix 42nd well-worn", "Élan über café"]


def test_initial_counts(spark):
    counts = dict(text.initial_counts(lines_df(spark, PROSE)).collect())
    assert counts == {"4": 1, "_": 1, "b": 1, "c": 1, "d": 1, "l": 1, "t": 5, "w": 2}


def test_word_occurrences_ascii_lowercase(spark):
    counts = dict(text.word_occurrences(lines_df(spark, PROSE)).collect())
    assert counts["the"] == 2 and counts["tide"] == 2
    assert counts["don"] == 1 and counts["t"] == 1 and counts["ber"] == 1
    assert sum(counts.values()) == 13


# ---------------------------------------------------------------- credits --

CREDITS = [
    "Oak, Ada\tRed Sky\t2001",
    "Oak, Ada\tRed Sky\t2001",
    "Oak, Ada\tLow Tide\t2003",
    "de Lune, Bo\tRed Sky\t1999",
    "Étoile, Cy\tLow Tide\t2003\t\t",
    "\"Dee\tLow Tide\t2003",
    "\tLow Tide\t2003",
    "Short, Ed\tRed Sky\t",
    "Long, Flo\tRed Sky\t2001\tx",
    "",
]


def test_credits_per_year(spark):
    counts = sorted(credits.year_counts(lines_df(spark, CREDITS)).collect())
    assert [tuple(r) for r in counts] == [(1999, 1), (2001, 2), (2003, 4)]


def test_actor_ranking_order(spark):
    counts = credits.actor_counts(well_formed_credits(lines_df(spark, CREDITS)))
    ranked = counts.select("n", "actor").orderBy(F.desc("n"), F.asc("actor")).collect()
    assert [tuple(r) for r in ranked] == [
        (3, "Oak, Ada"), (1, ""), (1, '"Dee'), (1, "de Lune, Bo"), (1, "Étoile, Cy")]


def test_cast_lists_keep_duplicates_and_empty_names(spark):
    records = well_formed_credits(lines_df(spark, CREDITS))
    lists = dict(joined_lists(records, "movie", "actor", "actors").collect())
    assert lists["Low Tide"] == '; "Dee; Oak, Ada; Étoile, Cy; '
    assert lists["Red Sky"] == "Oak, Ada; Oak, Ada; de Lune, Bo; "


def test_cast_lists_compact_unchecked(spark):
    records = credit_records(lines_df(spark, CREDITS), "keep").filter(F.col("movie").isNotNull())
    lists = dict(joined_lists(records, "movie", "actor", "actors", sep=";",
                              trailing=False).collect())
    assert lists["Red Sky"] == "Long, Flo;Oak, Ada;Oak, Ada;Short, Ed;de Lune, Bo"


def test_keep_mode_pads_with_null(spark):
    rows = credit_records(lines_df(spark, ["", "solo", "a\tb\tc\td"]), "keep",
                          keep=("line_id",)).orderBy("line_id").collect()
    assert [tuple(r)[1:] for r in rows] == [("", None, None), ("solo", None, None),
                                           ("a", "b", "c")]


def test_validation_reasons(spark):
    values = ["a\tb\t2001", "a\tb\t 2001", "a\tb\t+12", "a\tb\t99999999999", "a\tb",
              "a\tb\t\\N", "a\tb\tx\t\t"]
    df = lines_df(spark, values).select("line_id", credit_line_reason(F.col("value")).alias("r"))
    reasons = [r.r for r in df.orderBy("line_id").collect()]
    assert reasons == [None, "bad_year", None, "bad_year", "field_count", "bad_year",
                       "bad_year"]


def test_letter_buckets_round_trip(spark, scratch):
    counts = credits.actor_counts(well_formed_credits(lines_df(spark, CREDITS)))
    write_alphabetic(counts, "actor", ["n"], scratch)
    back = read_alphabetic(spark, scratch, "actor", "n")
    buckets = {}
    for row in back.collect():
        buckets.setdefault(row.bucket, set()).add(row.actor)
    assert buckets == {0: {"", '"Dee', "Étoile, Cy"}, 4: {"de Lune, Bo"}, 15: {"Oak, Ada"}}


def test_letter_bucket_only_ascii(spark):
    df = spark.createDataFrame([("a",), ("Z",), ("é",), ("K",), ("",), ("9",)], "k string")
    assert [r[0] for r in df.select(letter_bucket(F.col("k"))).collect()] == [1, 26, 0, 0, 0, 0]


def test_alphabetic_file_lines_sorted(spark, scratch):
    df = spark.createDataFrame([(f"b{i:03d}", i) for i in range(200, 0, -1)], "actor string, n long")
    write_alphabetic(df, "actor", ["n"], scratch)
    lines = spark.read.text(f"{scratch}/bucket=2").select("value")
    files = sorted({r[0] for r in spark.read.text(f"{scratch}/bucket=2")
                    .select(F.input_file_name()).collect()})
    ordered = []
    for f in files:
        ordered += [r.value.split("\t")[0] for r in spark.read.text(f).collect()]
    assert ordered == sorted(ordered) and len(ordered) == lines.count() == 200


# ---------------------------------------------------------------- ratings --

RATINGS = [
    '2012-03-04 05:06:07\t1\t10\t5\tGreat, "really"',
    "2012-03-05 00:00:00\t2\t11\t300\t",
    "soon\t3\t12\t1\t\\N",
    "2013-01-02 03:04:05\t4",
    "2013-02-30 01:00:00\t5\tp7\t2\tok\textra",
]


def test_parse_ratings(spark):
    rows = parse_ratings(lines_df(spark, RATINGS)).orderBy("line_id").collect()
    assert tuple(rows[0])[1:] == (dt.datetime(2012, 3, 4, 5, 6, 7), 1, 10, 5, 'Great, "really"')
    assert tuple(rows[1])[1:] == (dt.datetime(2012, 3, 5), 2, 11, None, "")
    assert tuple(rows[2])[1:] == (None, 3, 12, 1, None)
    assert tuple(rows[3])[1:] == (dt.datetime(2013, 1, 2, 3, 4, 5), 4, None, None, None)
    assert tuple(rows[4])[1:] == (None, 5, None, 2, "ok")


def test_rating_failures(spark):
    df = lines_df(spark, RATINGS).select(rating_failure(F.col("value")).alias("f"))
    assert [r.f for r in df.collect()] == [None, "rating", "posted", "prod_id", "posted"]


def test_posted_does_not_depend_on_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = parse_ratings(lines_df(spark, ["2013-03-10 02:30:00\t1\t1\t1\tx"])).first()
        assert row.posted == dt.datetime(2013, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


# ---------------------------------------------------------------- loyalty --

LOYALTY = [
    "1|Ada|Oak|ada@example.com|GOLD|HOME:555-0100,WORK:555-0101|11,12,13|5,30,15,45",
    "2|Bo|Lune|bo@example.com|SILVER|home:555-0102|21|7,7,7,7",
    "3|Cy|Ash|\\N|SILVER|||1,2",
    "4|Dee|Elm|dee@example.com|GOLD|HOME:555-0103,HOME:555-0104|41,x,43|1,3,2,6",
]


def test_parse_loyalty(spark):
    rows = parse_loyalty(lines_df(spark, LOYALTY)).orderBy("line_id").collect()
    home = [r.phone.get("HOME") if r.phone is not None else None for r in rows]
    third = [r.order_ids[2] if len(r.order_ids) > 2 else None for r in rows]
    total = [r.order_value.total for r in rows]
    assert home == ["555-0100", None, None, "555-0103"]
    assert third == [13, None, None, 43]
    assert total == [45, 7, None, 6]
    assert rows[2].email is None and rows[2].phone == {} and rows[2].order_ids == []
    assert rows[3].order_ids == [41, None, 43]


def test_loyalty_lookups_by_number_or_text(spark, scratch):
    write_table(spark, scratch, "loyalty_lines", list(enumerate(LOYALTY, 1)),
                "line_id bigint, value string")
    from millrace.plans import loyalty
    by_text = loyalty.loyalty_home_phone(spark, scratch, "4").collect()
    by_number = loyalty.loyalty_home_phone(spark, scratch, 4).collect()
    assert by_text == by_number and by_text[0].home_phone == "555-0103"


# ------------------------------------------------------------- access log --

LOG = [
    '192.0.2.1 - - [05/Jan/2024:10:00:00 -0800] "GET /a HTTP/1.1" 200 512',
    '192.0.2.2 - kim [05/Jan/2024:10:00:01 +0000] "GET /b HTTP/1.1" 304 - "-" "probe/1.0"',
    "junk",
    "",
    '192.0.2.3 - - [05/Jan/2024:10:00:01 +0000] "GET /c HTTP/1.1" 200 12 "-"',
]


def test_parse_access_log(spark):
    rows = parse_access_log(lines_df(spark, LOG)).orderBy("line_id").collect()
    assert tuple(rows[0])[1:] == ("192.0.2.1", "05/Jan/2024:10:00:00 -0800", "GET /a HTTP/1.1",
                                 "200", "512")
    assert tuple(rows[1])[1:] == ("192.0.2.2", "05/Jan/2024:10:00:01 +0000", "GET /b HTTP/1.1",
                                 "304", "-")
    assert all(v is None for r in rows[2:] for v in tuple(r)[1:])


# ----------------------------------------------------------------- retail --


def _store(spark, folder, orders, items):
    write_table(spark, folder, "store_orders", orders,
                "order_id bigint, order_date bigint, order_customer_id bigint, "
                "order_status string")
    write_table(spark, folder, "store_order_items", items,
                "order_item_id bigint, order_item_order_id bigint, "
                "order_item_product_id bigint, order_item_quantity int, "
                "order_item_subtotal float, order_item_product_price float")


def test_semi_join_does_not_multiply(spark, scratch):
    day = 1400284800000  # 2014-05-17 00:00:00 UTC
    orders = [(1, day, 7, "COMPLETE"), (1, day, 7, "COMPLETE"), (2, day, 8, "PENDING"),
              (3, day + 3600_000, 9, "complete")]
    items = [(10, 1, 5, 1, 10.10, 10.10), (11, 1, 6, 1, 0.20, 0.20), (11, 1, 6, 1, 0.20, 0.20),
             (12, 2, 5, 1, 5.00, 5.00), (13, 3, 5, 1, 1.00, 1.00)]
    _store(spark, scratch, orders, items)
    assert retail.revenue_formatted(spark, scratch).first()[0] == "$10.30"
    assert retail.revenue_on_day(spark, scratch).first()[0] == 10.30
    assert retail.orders_on_day(spark, scratch).first()[0] == 1


def test_day_without_orders(spark, scratch):
    _store(spark, scratch, [(1, 0, 1, "COMPLETE")], [(1, 1, 1, 1, 1.0, 1.0)])
    assert retail.orders_on_day(spark, scratch).first()[0] == 0
    assert retail.revenue_on_day(spark, scratch).first()[0] is None
    assert retail.revenue_formatted(spark, scratch).first()[0] is None


def test_households_with_and_without_city(spark, scratch):
    rows = [(1, "A", "L", "x", "x", "1 Elm St", "Springs", "CA", "90001"),
            (2, "B", "L", "x", "x", "1 Elm St", "springs", "CA", "90001"),
            (3, "C", "L", "x", "x", None, "Springs", "CA", "90001")]
    write_table(spark, scratch, "store_customers", rows,
                ", ".join(f"{c} string" if c != "customer_id" else "customer_id bigint"
                          for c in retail.CUSTOMER_COLUMNS))
    assert tuple(retail.household_count(spark, scratch).first()) == (1, 2)


# ------------------------------------------------------------- text files --

def test_gzip_logs_read_in_place(spark, scratch):
    import gzip
    import os
    os.makedirs(f"{scratch}/logs", exist_ok=True)
    with gzip.open(f"{scratch}/logs/access_log.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(LOG[:3]) + "\n")
    from millrace.sources.weblog import read_access_log_files
    rows = read_access_log_files(spark, f"{scratch}/logs").collect()
    assert len(rows) == 3
    assert sorted(r.ip_address for r in rows if r.ip_address) == ["192.0.2.1", "192.0.2.2"]
    assert all(r.source_file.endswith("access_log.gz") for r in rows)


def test_credit_files_read_recursively(spark, scratch):
    import os
    os.makedirs(f"{scratch}/credits/batch_1/extra", exist_ok=True)
    with open(f"{scratch}/credits/batch_1/a.tsv", "w", encoding="utf-8") as f:
        f.write("\n".join(CREDITS[:5]) + "\n")
    with open(f"{scratch}/credits/batch_1/extra/b.tsv", "w", encoding="utf-8") as f:
        f.write("\n".join(CREDITS[5:]) + "\n")
    back = credits.actor_counts_by_letter(spark, None, out_dir=f"{scratch}/out",
                                          source_dir=f"{scratch}/credits")
    got = {(r.bucket, r.actor, r.n) for r in back.collect()}
    assert got == {(15, "Oak, Ada", 3), (0, "", 1), (0, '"Dee', 1), (4, "de Lune, Bo", 1),
                   (0, "Étoile, Cy", 1)}
    again = credits.actor_counts_by_letter(spark, None, out_dir=f"{scratch}/out",
                                           source_dir=f"{scratch}/credits")
    assert {(r.bucket, r.actor, r.n) for r in again.collect()} == got


def test_external_log_table_sees_added_files_after_refresh(spark, scratch):
    import gzip
    import os
    from millrace.operators.catalog import drop_table, refresh, register_external_text
    folder = f"{scratch}/weblogs"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/access_log.1.gz", "wt", encoding="utf-8") as f:
        f.write(LOG[0] + "\n")
    register_external_text(spark, "default.weblog_raw", folder)
    assert spark.table("default.weblog_raw").count() == 1
    with gzip.open(f"{folder}/access_log.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(LOG[1:3]) + "\n")
    refresh(spark, "default.weblog_raw")
    parsed = parse_access_log(spark.table("default.weblog_raw"), keep=())
    assert parsed.count() == 3 and parsed.filter("ip_address is not null").count() == 2
    drop_table(spark, "default.weblog_raw")
    assert os.path.exists(f"{folder}/access_log.gz")


def test_register_access_log_over_gzip_files(spark, scratch):
    import gzip
    import os
    from millrace.plans import weblog
    folder = f"{scratch}/served"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/access_log.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(LOG) + "\n")
    view = weblog.register_access_log(spark, folder, name="access_log_test")
    rows = spark.sql("SELECT ip_address, response FROM access_log_test "
                     "WHERE ip_address IS NOT NULL ORDER BY ip_address").collect()
    assert [tuple(r) for r in rows] == [("192.0.2.1", "200"), ("192.0.2.2", "304")]
    assert view.count() == len(LOG)


def test_generic_tab_records_from_files(spark, scratch):
    import os
    from millrace.sources.records import read_records
    os.makedirs(f"{scratch}/staged/deeper", exist_ok=True)
    with open(f"{scratch}/staged/a.tsv", "w", encoding="utf-8") as f:
        f.write("Oak, Ada\t3\n\t1\t\nbad\n")
    with open(f"{scratch}/staged/deeper/b.tsv", "w", encoding="utf-8") as f:
        f.write("de Lune, Bo\t2\n")
    rows = read_records(spark, f"{scratch}/staged", ("actor", "n"), recursive=True).collect()
    assert sorted(tuple(r) for r in rows) == [("", "1"), ("Oak, Ada", "3"), ("de Lune, Bo", "2")]


def test_schema_driven_delimited_parse(spark):
    from pyspark.sql import types as T
    from millrace.sources.delimited import parse_delimited
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("tags", T.ArrayType(T.IntegerType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("score", T.DoubleType()), T.StructField("note", T.StringType())])
    lines = lines_df(spark, ["7;1/2/x;a=1/b;2.5;hi", "\\N;;;oops", "8"])
    rows = parse_delimited(lines, schema, ";", "/", "=", keep=("line_id",)) \
        .orderBy("line_id").collect()
    assert tuple(rows[0])[1:] == (7, [1, 2, None], {"a": "1", "b": None}, 2.5, "hi")
    assert tuple(rows[1])[1:] == (None, [], {}, None, None)
    assert tuple(rows[2])[1:] == (8, None, None, None, None)
