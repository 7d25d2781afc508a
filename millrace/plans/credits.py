"""Film-credit jobs over raw ``actor<TAB>movie<TAB>year`` lines.

A line is well-formed when splitting it on tabs, after removing trailing
tabs, gives exactly three fields. Only the per-year jobs parse the year,
so a bad year affects them alone. Text is compared exactly (case, spaces,
accents and quotes matter) and sorted in binary code-point order.

Actor and title keys are skewed (one actor holds a few percent of all
lines): every count here is partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import strict_integer_or_fail
from millrace.operators.catalog import save_table
from millrace.operators.lists import joined_lists
from millrace.operators.rows import top_k
from millrace.operators.sketch import heavy_hitters
from millrace.session import job_dir, materialise, run_dir, store_database
from millrace.sources.records import (
    credit_line_reason,
    credit_records,
    dated_credits,
    well_formed_credits,
)
from millrace.sources.sinks import (
    read_alphabetic,
    read_tsv_pairs,
    write_alphabetic,
    write_quarantine,
    write_tsv,
)
from millrace.sources.tables import read_table
from millrace.sources.text import read_lines

# Reference SQL helpers (DuckDB): the fields of a line after removing trailing tabs.
_FIELDS_SQL = "string_split(regexp_replace(value, '\\t+$', ''), chr(9))"
_WELL_FORMED_SQL = f"""
SELECT line_id, f[1] AS actor, f[2] AS movie, f[3] AS year
FROM (SELECT line_id, {_FIELDS_SQL} AS f FROM credit_lines) WHERE len(f) = 3
"""
_VALID_YEAR_SQL = ("CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') "
                   "THEN TRY_CAST(year AS INTEGER) END")


def credit_lines(spark: SparkSession, data_dir: str | None = None,
                 source_dir: str | None = None) -> DataFrame:
    """Raw credit lines: text files under ``source_dir`` (any depth) or the line table."""
    if source_dir is not None:
        files = read_lines(spark, source_dir, recursive=True)
        return files.select(F.lit(None).cast("bigint").alias("line_id"),
                            F.col("_metadata.file_path").alias("source_path"), "value")
    return read_table(spark, data_dir, "credit_lines", ["line_id", "source_path", "value"])


def actor_counts(credits: DataFrame) -> DataFrame:
    """``actor, n``: credit lines per exact actor text."""
    return credits.groupBy("actor").agg(F.count("*").alias("n"))


# ---------------------------------------------------------------- per year --

def year_counts(lines: DataFrame) -> DataFrame:
    """``year, n``: well-formed lines per valid year."""
    return dated_credits(lines).groupBy("year").agg(F.count("*").alias("n"))


def credits_per_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed credit lines per valid year.

    Well-formed lines whose year does not parse go to a quarantine folder
    with their id, path and text; the counts are written as ``year<TAB>n``
    lines sorted by year and returned as read back.
    """
    lines = credit_lines(spark, data_dir)
    base = out_dir or run_dir(spark, "credits_per_year")
    fields = well_formed_credits(lines, keep=("line_id", "source_path", "value"))
    bad_year = fields.filter(credit_line_reason(F.col("value")) == F.lit("bad_year"))
    write_quarantine(bad_year.select("line_id", "source_path", "value"), f"{base}/quarantine")
    write_tsv(year_counts(lines), ["year", "n"], f"{base}/out", sort_by=["year"])
    return read_tsv_pairs(spark, f"{base}/out", "year", "n", value_type="bigint").select(
        F.col("year").cast("int").alias("year"), "n")


CREDITS_PER_YEAR_SQL = f"""
SELECT y AS year, count(*) AS n
FROM (SELECT {_VALID_YEAR_SQL.replace('year', 'w.year')} AS y FROM ({_WELL_FORMED_SQL}) w)
WHERE y IS NOT NULL GROUP BY y
"""


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film titles per valid year."""
    credits = dated_credits(credit_lines(spark, data_dir))
    return credits.groupBy("year").agg(F.count_distinct("movie").alias("n_titles"))


TITLES_PER_YEAR_SQL = f"""
SELECT y AS year, count(DISTINCT movie) AS n_titles
FROM (SELECT {_VALID_YEAR_SQL.replace('year', 'w.year')} AS y, movie
      FROM ({_WELL_FORMED_SQL}) w)
WHERE y IS NOT NULL GROUP BY y
"""


def actor_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year, last year and number of dated credits per actor."""
    credits = dated_credits(credit_lines(spark, data_dir))
    return credits.groupBy("actor").agg(F.min("year").alias("first_year"),
                                        F.max("year").alias("last_year"),
                                        F.count("*").alias("n"))


ACTOR_CAREER_SPAN_SQL = f"""
SELECT actor, min(y) AS first_year, max(y) AS last_year, count(*) AS n
FROM (SELECT actor, {_VALID_YEAR_SQL.replace('year', 'w.year')} AS y
      FROM ({_WELL_FORMED_SQL}) w)
WHERE y IS NOT NULL GROUP BY actor
"""


def credit_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the per-year count cannot use, with ``field_count`` or ``bad_year``."""
    lines = credit_lines(spark, data_dir)
    reasoned = lines.withColumn("reason", credit_line_reason(F.col("value")))
    return reasoned.filter(F.col("reason").isNotNull())


CREDIT_LINE_VALIDATION_SQL = f"""
SELECT line_id, source_path, value,
       CASE WHEN len(f) <> 3 THEN 'field_count' ELSE 'bad_year' END AS reason
FROM (SELECT *, {_FIELDS_SQL} AS f FROM credit_lines)
WHERE len(f) <> 3 OR (CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+')
                           THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL
"""


# --------------------------------------------------------------- per actor --

def credits_per_actor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed lines per exact actor text, written as ``actor<TAB>n`` in binary
    actor order and returned as read back."""
    counts = actor_counts(well_formed_credits(credit_lines(spark, data_dir)))
    path = out_dir or f"{run_dir(spark, 'credits_per_actor')}/out"
    write_tsv(counts, ["actor", "n"], path, sort_by=["actor"])
    return read_tsv_pairs(spark, path, "actor", "n")


CREDITS_PER_ACTOR_SQL = f"SELECT actor, count(*) AS n FROM ({_WELL_FORMED_SQL}) GROUP BY actor"


def actor_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All actors by credit count, largest first (ties by actor), count column first.

    Two stages as two jobs: the per-actor counts are written first; the
    ranking reads them only after that write succeeded, sorts them globally
    (range partitioning, no single-reducer sort) and writes ``n<TAB>actor``.
    """
    base = out_dir or run_dir(spark, "actor_ranking")
    counts = actor_counts(well_formed_credits(credit_lines(spark, data_dir)))
    counts.write.parquet(f"{base}/counts")
    staged = spark.read.parquet(f"{base}/counts")
    ranked = staged.select("n", "actor").orderBy(F.desc("n"), F.asc("actor"))
    write_tsv(ranked, ["n", "actor"], f"{base}/out")
    return ranked


ACTOR_RANKING_SQL = f"""
SELECT count(*) AS n, actor FROM ({_WELL_FORMED_SQL}) GROUP BY actor ORDER BY n DESC, actor
"""


def actor_average_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight of the films in each actor's credits (exact title match).

    The weights table is a per-title reference table; it is joined by title
    and Spark broadcasts it while its size allows.
    """
    credits = well_formed_credits(credit_lines(spark, data_dir)).select("actor", "movie")
    weights = (read_table(spark, data_dir, "movie_weights", ["movie", "weight"])
               .filter(F.col("weight").isNotNull()))
    return (credits.join(weights, "movie")
            .groupBy("actor").agg(F.avg("weight").alias("avg_weight")))


ACTOR_AVERAGE_WEIGHT_SQL = f"""
SELECT c.actor, avg(w.weight) AS avg_weight
FROM ({_WELL_FORMED_SQL}) c JOIN movie_weights w ON c.movie = w.movie
WHERE w.weight IS NOT NULL GROUP BY c.actor
"""


def actor_counts_by_letter(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source_dir: str | None = None) -> DataFrame:
    """Per-actor counts exported into 27 alphabetic folders (``bucket=0..26``).

    Input is every credit file at any folder depth (``source_dir``) or the
    line table. Existing output is replaced. Returns ``bucket, actor, n``
    read back from the folders.
    """
    counts = actor_counts(well_formed_credits(credit_lines(spark, data_dir, source_dir)))
    path = out_dir or f"{job_dir(spark, 'actor_counts_by_letter')}/out"
    write_alphabetic(counts, "actor", ["n"], path)
    return read_alphabetic(spark, path, "actor", "n")


ACTOR_COUNTS_BY_LETTER_SQL = f"""
SELECT CAST(CASE WHEN ascii(actor) BETWEEN 65 AND 90 THEN ascii(actor) - 64
                 WHEN ascii(actor) BETWEEN 97 AND 122 THEN ascii(actor) - 96
                 ELSE 0 END AS INTEGER) AS bucket,
       actor, count(*) AS n
FROM ({_WELL_FORMED_SQL}) GROUP BY actor
"""


def approx_top_actors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most credited actors from a count with a fixed number of counters.

    Counts are within 0.1% of all lines, and every actor with at least 1% of them is found.
    """
    credits = well_formed_credits(credit_lines(spark, data_dir))
    return heavy_hitters(credits, "actor", k).orderBy(F.desc("n_est"), F.asc("actor"))


# ------------------------------------------------------------ per movie --

def cast_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per title, every credited actor in binary order, each followed by ``'; '``.

    Duplicate lines repeat the name; empty names are kept. The lists are
    written as ``movie<TAB>actors`` lines sorted by title, replacing earlier output.
    """
    credits = well_formed_credits(credit_lines(spark, data_dir))
    lists = joined_lists(credits, "movie", "actor", "actors", sep="; ", trailing=True)
    path = out_dir or f"{job_dir(spark, 'cast_lists')}/out"
    write_tsv(lists, ["movie", "actors"], path, mode="overwrite", sort_by=["movie"])
    return lists


CAST_LISTS_SQL = f"""
SELECT movie, array_to_string(list_sort(list(actor)), '; ') || '; ' AS actors
FROM ({_WELL_FORMED_SQL}) GROUP BY movie
"""


def cast_lists_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, actors joined by a bare ``;`` from every line, without a field-count
    check (fields past the third ignored, lines without a title left out)."""
    records = credit_records(credit_lines(spark, data_dir), "keep")
    titled = records.filter(F.col("movie").isNotNull())
    return joined_lists(titled, "movie", "actor", "actors", sep=";", trailing=False)


CAST_LISTS_COMPACT_SQL = f"""
SELECT f[2] AS movie, array_to_string(list_sort(list(f[1])), ';') AS actors
FROM (SELECT {_FIELDS_SQL} AS f FROM credit_lines) WHERE len(f) >= 2 GROUP BY f[2]
"""


def credit_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film titles written in more than one way that differ only in case or trailing
    spaces: one row per written variant with ``title`` (lower-cased, trailing spaces
    removed), ``movie`` (the variant as written) and its number of well-formed lines.
    A data-quality report to review before treating the variants as one title."""
    credits = well_formed_credits(credit_lines(spark, data_dir))
    per_variant = (credits.groupBy("movie").agg(F.count("*").alias("n_credits"))
                   .withColumn("title", F.lower(F.rtrim(F.col("movie")))))
    shared = (per_variant.groupBy("title").agg(F.count("*").alias("variants"))
              .filter(F.col("variants") > 1))
    return per_variant.join(shared, "title").select("title", "movie", "n_credits")


CREDIT_TITLE_VARIANTS_SQL = f"""
WITH v AS (SELECT movie, count(*) AS n_credits, lower(rtrim(movie)) AS title
           FROM ({_WELL_FORMED_SQL}) GROUP BY movie)
SELECT title, movie, n_credits FROM v
WHERE title IN (SELECT title FROM v GROUP BY title HAVING count(*) > 1)
"""


def movie_cast_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and distinct actors per title."""
    credits = well_formed_credits(credit_lines(spark, data_dir))
    return credits.groupBy("movie").agg(F.count("*").alias("n_credits"),
                                        F.count_distinct("actor").alias("n_actors"))


MOVIE_CAST_SIZE_SQL = f"""
SELECT movie, count(*) AS n_credits, count(DISTINCT actor) AS n_actors
FROM ({_WELL_FORMED_SQL}) GROUP BY movie
"""


# -------------------------------------------------------------- records --

def credit_records_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as ``line_id, actor, movie, year`` text; missing fields NULL."""
    return credit_records(credit_lines(spark, data_dir), "keep", keep=("line_id",))


CREDIT_RECORDS_KEEP_SQL = f"""
SELECT line_id, f[1] AS actor, f[2] AS movie, f[3] AS year
FROM (SELECT line_id, {_FIELDS_SQL} AS f FROM credit_lines)
"""


def credit_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as ``actor, movie, year``; evaluating it fails the job on the first
    line without exactly three fields (see :func:`write_strict_records`)."""
    return credit_records(credit_lines(spark, data_dir), "fail")


def write_strict_records(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the strictly checked records; a malformed line aborts the job and the
    commit protocol leaves no partial output."""
    credit_records_strict(spark, data_dir).write.mode("errorifexists").parquet(path)


# ------------------------------------------------------------ round trip --

def tsv_overwrite_roundtrip(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the per-year counts to a folder, show that a plain second write fails,
    overwrite the folder with the per-actor counts and read them back."""
    path = out_dir or f"{run_dir(spark, 'tsv_overwrite_roundtrip')}/out"
    lines = credit_lines(spark, data_dir)
    write_tsv(year_counts(lines), ["year", "n"], path)
    per_actor = actor_counts(well_formed_credits(lines))
    try:
        write_tsv(per_actor, ["actor", "n"], path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"a plain write to the existing folder {path} did not fail")
    write_tsv(per_actor, ["actor", "n"], path, mode="overwrite")
    return read_tsv_pairs(spark, path, "actor", "n")


# ------------------------------------------------------------ file by file --

def strict_credits(lines: DataFrame) -> DataFrame:
    """``source_path, line_id, actor, movie, year`` of well-formed lines, ``year`` as INT.

    The first line whose year is not a whole number fails the job and is named.
    """
    year = strict_integer_or_fail(F.col("year"), F.concat(
        F.lit("not a year in "), "source_path", F.lit(", line "), F.coalesce(F.col("line_id").cast("string"), F.lit("?")),
        F.lit(": "), "year"))
    return well_formed_credits(lines, keep=("source_path", "line_id")).withColumn("year", year)


def credit_file_load(spark: SparkSession, data_dir: str, table: str | None = None,
                     source_dir: str | None = None) -> DataFrame:
    """Load film credits file by file: one unparsable year keeps the whole file out.

    The credits of good files are stored in ``table`` with an integer year, replacing it.
    Returns one row per file with the number of its lines loaded, or the first bad line.
    """
    lines = credit_lines(spark, data_dir, source_dir)
    reason = credit_line_reason(F.col("value"))
    files = lines.select("source_path", "line_id", reason.alias("reason")).groupBy("source_path").agg(
        F.count_if(F.col("reason") == "bad_year").alias("n_bad"), F.count_if(F.col("reason").isNull()).alias("n_good"),
        F.min(F.when(F.col("reason") == "bad_year", F.col("line_id"))).alias("first_bad_line_id"))
    report = materialise(files, "credit-files")
    good = lines.join(report.filter("n_bad > 0").select("source_path"), "source_path", "left_anti")
    save_table(strict_credits(good), table or f"{store_database(spark)}.credits")
    loaded = F.col("n_bad") == 0
    return report.select("source_path", loaded.alias("loaded"),
                         F.when(loaded, F.col("n_good")).otherwise(0).alias("n_credits"), "first_bad_line_id")


CREDIT_FILE_LOAD_SQL = f"""
WITH l AS (SELECT source_path, line_id, {_FIELDS_SQL} AS f FROM credit_lines),
     y AS (SELECT source_path, line_id, len(f) = 3 AS well_formed,
                  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year FROM l),
     c AS (SELECT source_path, count(*) FILTER (well_formed) AS n,
                  min(line_id) FILTER (well_formed AND year IS NULL) AS bad FROM y GROUP BY 1)
SELECT source_path, bad IS NULL AS loaded, CASE WHEN bad IS NULL THEN n ELSE 0 END AS n_credits,
       bad AS first_bad_line_id FROM c
"""
