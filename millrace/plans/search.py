"""A search index of the prose files: in which files and lines each word stands.

The index is a table of its own, so searches need not read the prose again. It holds a
word's lines in blocks of neighbouring line ids, so that no row grows with the files, and
it is sorted by word, so that a search reads only the parts that can hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.operators.catalog import save_table
from millrace.session import materialise, store_database
from millrace.sources.tables import read_table

# Line ids that share a block.
BLOCK_LINES = 65_536


def word_blocks(lines: DataFrame) -> DataFrame:
    """``word, source_file, block, line_ids`` from ``line_id, source_file, value``.

    Words are lower-cased, and a line counts once for each of its words.
    """
    found = F.explode(F.array_distinct(F.transform(words(F.col("value")), F.lower)))
    block = F.floor(F.col("line_id") / BLOCK_LINES)
    return (lines.select(found.alias("word"), "source_file", block.alias("block"), "line_id")
            .groupBy("word", "source_file", "block").agg(F.array_sort(F.collect_list("line_id")).alias("line_ids")))


def store_word_index(lines: DataFrame, table: str) -> None:
    """Store the index of ``lines`` as ``table``, replacing an earlier one."""
    key = ["word", "source_file", "block"]
    blocks = materialise(word_blocks(lines), "word-blocks")
    save_table(blocks.repartitionByRange(*key).sortWithinPartitions(*key), table)


def lines_with_all(index: DataFrame, *wanted: str) -> DataFrame:
    """``source_file, line_id`` of the lines that contain every wanted word, case ignored."""
    terms = sorted({word.lower() for word in wanted})
    return (index.filter(F.col("word").isin(terms)).select("source_file", F.explode("line_ids").alias("line_id"))
            .groupBy("source_file", "line_id").agg(F.count("*").alias("n")).filter(F.col("n") == len(terms)).drop("n"))


def word_line_index(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Index the prose files and list, per word and file, the lines that contain the word.

    The index is stored as table ``word_lines``, which :func:`lines_with_all` searches.
    """
    name = table or f"{store_database(spark)}.word_lines"
    store_word_index(read_table(spark, data_dir, "prose_lines", ["line_id", "source_file", "value"]), name)
    blocks = F.array_sort(F.collect_list(F.struct("block", "line_ids")))
    return spark.table(name).groupBy("word", "source_file").agg(
        F.sum(F.size("line_ids")).alias("n_lines"), F.flatten(blocks["line_ids"]).alias("line_ids"))


WORD_LINE_INDEX_SQL = """
SELECT word, source_file, count(*) AS n_lines, list(line_id ORDER BY line_id) AS line_ids
FROM (SELECT DISTINCT line_id, source_file, lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) AS word
      FROM prose_lines)
GROUP BY 1, 2
"""
