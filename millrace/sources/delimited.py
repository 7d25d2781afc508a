"""Typed tables from delimited text lines: flat (ratings) and nested (loyalty).

Bad or missing fields become NULL without failing the job. ``\\N`` is the
NULL marker. Parsing works on any string column, so the same code serves
batch tables, files and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.parse import null_marker, strict_integer

# ---------------------------------------------------------------- ratings --

RATING_FIELDS = ("posted", "cust_id", "prod_id", "rating", "message")

RATINGS_SCHEMA = T.StructType([
    T.StructField("posted", T.TimestampNTZType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("rating", T.ByteType()),
    T.StructField("message", T.StringType()),
])

DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_datetime_ntz(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, as TIMESTAMP_NTZ, else NULL.

    Built from its parts, so no time zone (and no daylight-saving gap) is involved.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    valid = text.rlike(DATETIME_TEXT) & (part(18, 2) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))


def rating_raw_fields(value: Column) -> Column:
    """The tab-separated fields of a rating line (every tab splits)."""
    return F.split(value, "\t")


def _rating_values(fields: Column) -> list[Column]:
    return [typed_field(null_marker(F.get(fields, i)), f.dataType)
            for i, f in enumerate(RATINGS_SCHEMA.fields)]


def parse_rating_fields(fields: Column) -> list[Column]:
    """Typed ``posted, cust_id, prod_id, rating, message`` from the raw field array."""
    return [value.alias(name) for value, name in zip(_rating_values(fields), RATING_FIELDS)]


def parse_ratings(lines: DataFrame, value_col: str = "value",
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One typed rating row per line; fields after the fifth are dropped."""
    fields = rating_raw_fields(F.col(value_col))
    staged = lines.select(*keep, fields.alias("_f"))
    return staged.select(*keep, *parse_rating_fields(F.col("_f")))


def rating_failure(value: Column) -> Column:
    """First field of a rating line that fails to parse, or NULL for a good line.

    A field fails when it is missing, or when it is present, not ``\\N`` and
    still parses to NULL. ``message`` fails only when missing, or when the
    line has more than five fields.
    """
    fields = rating_raw_fields(value)
    n = F.size(fields)
    parsed = _rating_values(fields)

    def fails(i: int) -> Column:
        raw = F.get(fields, i)
        return (n <= i) | ((raw != F.lit("\\N")) & parsed[i].isNull())

    out = F.when(fails(0), F.lit("posted"))
    for i, name in list(enumerate(RATING_FIELDS))[1:4]:
        out = out.when(fails(i), F.lit(name))
    return out.when((n < 5) | (n > 5), F.lit("message"))


# ---------------------------------------------------------------- loyalty --

LOYALTY_FIELDS = ("cust_id", "fname", "lname", "email", "level",
                  "phone", "order_ids", "order_value")

ORDER_VALUE_TYPE = "struct<min:int,max:int,avg:int,total:int>"

LOYALTY_SCHEMA = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("fname", T.StringType()),
    T.StructField("lname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("phone", T.MapType(T.StringType(), T.StringType())),
    T.StructField("order_ids", T.ArrayType(T.LongType())),
    T.StructField("order_value", T.StructType([
        T.StructField(name, T.IntegerType()) for name in ("min", "max", "avg", "total")])),
])


def parse_string_map(text: Column, item_sep: str = ",", key_sep: str = ":") -> Column:
    """``k:v,k:v`` to a map. Key is the text before the first ``key_sep``; value the
    rest, NULL when there is none. The first value of a repeated key wins; keys
    are case-sensitive; empty text gives an empty map, NULL text a NULL map."""
    items = F.split(text, _regex_literal(item_sep))
    entries = F.transform(items, lambda item: F.struct(
        F.substring_index(item, key_sep, 1).alias("key"),
        F.when(F.instr(item, key_sep) > 0,
               F.substr(item, F.instr(item, key_sep) + 1)).alias("value")))
    keys = F.transform(entries, lambda e: e["key"])
    first_only = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    empty = F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>"))
    return F.when(text == "", empty).otherwise(F.map_from_entries(first_only))


def parse_integer_array(text: Column, item_sep: str = ",", type_name: str = "bigint") -> Column:
    """``1,2,3`` to an array, order kept; a non-integer item becomes NULL; empty text
    gives an empty array."""
    items = F.split(text, _regex_literal(item_sep))
    parsed = F.transform(items, lambda item: strict_integer(item, type_name))
    return F.when(text == "", F.array().cast(f"array<{type_name}>")).otherwise(parsed)


def parse_integer_struct(text: Column, names: tuple[str, ...], item_sep: str = ",",
                         type_name: str = "int") -> Column:
    """Items fill the struct fields in order; missing or non-integer items are NULL."""
    items = F.split(text, _regex_literal(item_sep))
    value = F.struct(*[strict_integer(F.get(items, i), type_name).alias(name)
                       for i, name in enumerate(names)])
    return F.when(text.isNotNull(), value)


def _regex_literal(sep: str) -> str:
    """``split`` takes a regular expression; escape a literal separator."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


# ---------------------------------------------------- schema-driven parsing --

_INTEGER_TYPES = {T.ByteType: "tinyint", T.ShortType: "smallint", T.IntegerType: "int",
                  T.LongType: "bigint"}


def typed_field(text: Column, data_type: T.DataType, item_sep: str = ",",
                key_sep: str = ":") -> Column:
    """Parse one text field (already ``\\N``-mapped) into ``data_type``; bad input is NULL.

    Integers must be a sign and digits that fit the type; timestamps are
    ``yyyy-MM-dd HH:mm:ss`` without zone; maps, arrays and structs split their
    items on ``item_sep`` (and map keys on ``key_sep``).
    """
    kind = type(data_type)
    if kind is T.StringType:
        return text
    if kind in _INTEGER_TYPES:
        return strict_integer(text, _INTEGER_TYPES[kind])
    if kind is T.TimestampNTZType:
        return parse_datetime_ntz(text)
    if kind in (T.DoubleType, T.FloatType):
        return text.try_cast(data_type.simpleString())
    if kind is T.MapType and isinstance(data_type.keyType, T.StringType) \
            and isinstance(data_type.valueType, T.StringType):
        return parse_string_map(text, item_sep, key_sep)
    if kind is T.ArrayType and type(data_type.elementType) in _INTEGER_TYPES:
        return parse_integer_array(text, item_sep, _INTEGER_TYPES[type(data_type.elementType)])
    if kind is T.StructType and all(type(f.dataType) in _INTEGER_TYPES for f in data_type.fields):
        names = tuple(f.name for f in data_type.fields)
        return parse_integer_struct(text, names, item_sep).cast(data_type.simpleString())
    raise NotImplementedError(f"no text parser for {data_type.simpleString()}")


def parse_delimited(lines: DataFrame, schema: T.StructType, field_sep: str,
                    item_sep: str = ",", key_sep: str = ":", value_col: str = "value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of ``schema`` from delimited lines, generated from the schema.

    Fields are taken in order; missing ones and ``\\N`` are NULL, extra ones
    are dropped. Collections use ``item_sep`` and ``key_sep``.
    """
    fields = F.split(F.col(value_col), _regex_literal(field_sep))
    staged = lines.select(*keep, fields.alias("_f"))
    return staged.select(*keep, *[
        typed_field(null_marker(F.get(F.col("_f"), i)), f.dataType, item_sep, key_sep)
        .alias(f.name) for i, f in enumerate(schema.fields)])


def parse_loyalty(lines: DataFrame, value_col: str = "value",
                  keep: tuple[str, ...] = ("line_id",), field_sep: str = "|") -> DataFrame:
    """Loyalty export lines to the nested eight-column layout (plus ``keep`` columns)."""
    return parse_delimited(lines, LOYALTY_SCHEMA, field_sep, ",", ":", value_col, keep)
