"""Word statistics over prose text: counts per initial and per word.

Words are maximal runs of ASCII letters, digits and ``_`` (see
:mod:`millrace.functions.text`). Lines are exploded into words inside one
code-generated stage and counted with a partial aggregation before the
shuffle, so each task sends at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import initial, words
from millrace.operators.rows import top_k_per_group
from millrace.session import job_dir, materialise
from millrace.sources.sinks import read_alphabetic, read_tsv_pairs, write_alphabetic, write_tsv
from millrace.sources.tables import read_table
from millrace.sources.text import read_lines


def prose(spark: SparkSession, data_dir: str | None = None,
          source_dir: str | None = None) -> DataFrame:
    """Lines of prose: from text files under ``source_dir`` (recursively) or the line table."""
    if source_dir is not None:
        return read_lines(spark, source_dir, recursive=True)
    return read_table(spark, data_dir, "prose_lines", ["value"])


def initial_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``initial, n``: word occurrences per lower-cased first character."""
    initials = F.explode(F.transform(words(F.col(text_col)), initial))
    return lines.select(initials.alias("initial")).groupBy("initial").agg(F.count("*").alias("n"))


def word_occurrences(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, n``: occurrences of each lower-cased word."""
    lowered = F.explode(F.transform(words(F.col(text_col)), F.lower))
    return lines.select(lowered.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def initial_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source_dir: str | None = None) -> DataFrame:
    """Count words per initial, write ``initial<TAB>n`` lines sorted by initial
    (replacing earlier output), and return the counts read back from the files."""
    counts = initial_counts(prose(spark, data_dir, source_dir))
    path = out_dir or f"{job_dir(spark, 'initial_word_counts')}/out"
    write_tsv(counts, ["initial", "n"], path, mode="overwrite", sort_by=["initial"])
    return read_tsv_pairs(spark, path, "initial", "n")


INITIAL_WORD_COUNTS_SQL = """
SELECT lower(substr(w, 1, 1)) AS initial, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM prose_lines)
GROUP BY 1
"""


def word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                source_dir: str | None = None) -> DataFrame:
    """Count every word (case ignored), write ``word<TAB>n`` into 27 alphabetic
    folders, and return ``word, n`` read back from them."""
    counts = word_occurrences(prose(spark, data_dir, source_dir))
    path = out_dir or f"{job_dir(spark, 'word_counts')}/out"
    write_alphabetic(counts, "word", ["n"], path)
    return read_alphabetic(spark, path, "word", "n").select("word", "n")


WORD_COUNTS_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM prose_lines)
GROUP BY 1
"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others.

    A word weighs its occurrences in the file times the logarithm of how rare it is among
    files: ``n * ln(files / files with the word)``. Words found in every file are left out.
    Equal weights go by word; they are compared at nine decimals, because the same weight
    can come from different numbers.
    """
    lines = read_table(spark, data_dir, "prose_lines", ["source_file", "value"])
    n_all = lines.select("source_file").distinct().count()
    lowered = F.explode(F.transform(words(F.col("value")), F.lower))
    counts = materialise(lines.select("source_file", lowered.alias("word"))
                         .groupBy("source_file", "word").agg(F.count("*").alias("n")), "file-words")
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files")).filter(F.col("n_files") < n_all)
    weighed = counts.join(materialise(spread, "word-files"), "word").withColumn(
        "weight", F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_files")))
    best = top_k_per_group(weighed, ["source_file"], k, [F.desc(F.round("weight", 9)), F.asc("word")], "word_rank")
    return best.select("source_file", "word_rank", "word", "n", "n_files", "weight")


FILE_KEYWORDS_SQL = """
WITH w AS (SELECT source_file, lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) AS word FROM prose_lines),
     c AS (SELECT source_file, word, count(*) AS n FROM w GROUP BY 1, 2),
     f AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
                  (SELECT count(DISTINCT source_file) FROM prose_lines) AS n_all FROM c),
     s AS (SELECT *, n * ln(n_all / n_files) AS weight FROM f WHERE n_files < n_all)
SELECT source_file, CAST(word_rank AS INTEGER) AS word_rank, word, n, n_files, weight
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY round(weight, 9) DESC, word) AS word_rank FROM s)
WHERE word_rank <= 10
"""
