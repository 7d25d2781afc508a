"""Python results per text, computed in Arrow batches.

Texts travel as UTF-8 bytes, which most operators can search and split without
decoding them. Splitting bytes on white space (``bytes.split()``) breaks at
space, tab, newline, vertical tab, form feed and carriage return only, which is
the word rule :data:`WORD` states as a pattern for SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Results are handed on in pieces, so that a task never holds those of a large batch.
ROWS_AT_ONCE = 1000

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(),
               "binary": pa.binary(), "boolean": pa.bool_()}


def utf8(text: str) -> Column:
    """The column's UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def annotate(df: DataFrame, keep: list[str], payload: Column, fields: dict[str, str],
             make: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """The columns in ``keep`` and the ``fields`` that a function of the payload returns.

    ``payload`` is a binary column. ``make`` runs once per task and returns that
    function, so tables and automata are built or opened once. Other columns of ``df``,
    whatever their names, are not read. ``fields`` maps names to the types in
    :data:`ARROW_TYPES`. One row comes out for each row of ``df``.
    """
    types = [ARROW_TYPES[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = make()
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches
                      for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = [describe(value.as_py()) for value in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                [*keep, *fields])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    schema = ", ".join([*kept, *(f"`{name}` {kind}" for name, kind in fields.items())])
    return df.select(*keep, payload.alias("payload")).mapInArrow(run, schema)
