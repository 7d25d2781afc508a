"""Tab-separated credit records (``actor<TAB>movie<TAB>year``) read from raw lines.

No CSV reader is used: it would treat a leading quote as an opening quote,
turn empty fields into NULL and, with ``DROPMALFORMED``, give counts that
depend on column pruning. Lines are split with :func:`tab_fields` instead,
and a field-count policy decides what happens to malformed lines:

- ``drop``: only lines with exactly three fields are kept;
- ``keep``: every line is kept, missing fields are NULL, extra fields ignored;
- ``fail``: any line without exactly three fields aborts the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import strict_integer
from millrace.functions.text import tab_fields
from millrace.sources.text import read_lines

CREDIT_COLUMNS = ("actor", "movie", "year")


def _fields_as_columns(fields: Column, names=CREDIT_COLUMNS) -> list[Column]:
    return [F.get(fields, i).alias(name) for i, name in enumerate(names)]


def split_records(lines: DataFrame, columns: tuple[str, ...], on_malformed: str = "drop",
                  value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split tab-separated lines (trailing tabs removed) into text ``columns``.

    ``on_malformed`` decides what happens to a line whose field count is not
    ``len(columns)``; ``keep`` names input columns (such as ``line_id``)
    carried through.
    """
    expected = len(columns)
    fields = tab_fields(F.col(value_col))
    carried = [F.col(c) for c in keep]
    if on_malformed == "drop":
        staged = lines.select(*carried, fields.alias("_fields"))
        return (staged.filter(F.size("_fields") == expected)
                .select(*keep, *_fields_as_columns(F.col("_fields"), columns)))
    if on_malformed == "keep":
        return lines.select(*carried, *_fields_as_columns(fields, columns))
    if on_malformed == "fail":
        has_id = "line_id" in lines.columns
        extra = [F.col("line_id").alias("_line_id")] if has_id else []
        staged = lines.select(*carried, *extra, F.col(value_col), fields.alias("_fields"))
        bad = F.size("_fields") != expected
        where = (F.concat(F.lit("line "), F.col("_line_id").cast("string"), F.lit(": "))
                 if has_id else F.lit(""))
        message = F.concat(
            F.lit(f"malformed credit line (expected {expected} tab-separated fields), "),
            where, F.col(value_col))
        # A filter is never pruned away, so every line is checked even when
        # the caller only counts rows.
        checked = staged.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
        return checked.select(*keep, *_fields_as_columns(F.col("_fields"), columns))
    raise ValueError(f"on_malformed must be drop, keep or fail, not {on_malformed!r}")


def credit_records(lines: DataFrame, on_malformed: str = "drop",
                   value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split credit lines into ``actor, movie, year`` text columns."""
    return split_records(lines, CREDIT_COLUMNS, on_malformed, value_col, keep)


def read_records(spark: SparkSession, paths, columns: tuple[str, ...],
                 on_malformed: str = "drop", recursive: bool = False) -> DataFrame:
    """Tab-separated text files (no header, no quoting) as text ``columns``."""
    return split_records(read_lines(spark, paths, recursive), columns, on_malformed)


def credit_line_reason(value: Column) -> Column:
    """Why the per-year count cannot use a line: ``field_count``, ``bad_year`` or NULL."""
    fields = tab_fields(value)
    return (F.when(F.size(fields) != 3, F.lit("field_count"))
            .when(strict_integer(F.get(fields, 2)).isNull(), F.lit("bad_year")))


def well_formed_credits(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with exactly three fields; the year stays unchecked text."""
    return credit_records(lines, "drop", keep=keep)


def dated_credits(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed lines whose year is a valid 32-bit integer, with ``year`` as INT."""
    credits = well_formed_credits(lines, keep=keep)
    return (credits.withColumn("year", strict_integer(F.col("year")))
            .filter(F.col("year").isNotNull()))
