"""Keep or reject texts by a table of rules, evaluated in one Spark projection.

Each rule bounds one measure of a text. The table is compiled into SQL expressions;
no Python runs on the texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.texts import WORD
from millrace.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
BLANK = r"[\x20\x09-\x0D]+"

# Frequent function words by language.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that", "is", "for", "with", "was"],
    "fr": ["le", "la", "les", "des", "et", "est", "que", "une", "dans", "pour"],
    "de": ["der", "die", "das", "und", "ist", "von", "den", "mit", "nicht", "ein"],
    "es": ["el", "los", "las", "de", "y", "en", "un", "por", "con", "del"],
}
LATIN = r"[A-Za-z\u00C0-\u024F]"


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between the bounds; a missing bound is open.

    A text that a measure does not apply to has null there and passes.
    """

    measure: str
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("n_words", least=50),
    Rule("repeat_word_share", most=0.5),
    Rule("mean_word_length", least=2, most=12),
    Rule("symbol_share", most=0.1),
    Rule("stop_word_share", least=0.01),
    Rule("dup_line_share", most=0.4),
    Rule("ellipsis_line_share", most=0.3),
    Rule("bullet_line_share", most=0.9),
]


def _repeated_words(windows: Column) -> Column:
    """Number of words inside a window that occurs twice or more, from the windows' hashes.

    Hashes are sorted, so that equal windows stand side by side; only texts that repeat
    a window at all get that far.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(F.array(placed), lambda w: F.filter(w, lambda x, k: (
        (F.get(w, k - 1)["h"] == x["h"]) | (F.get(w, k + 1)["h"] == x["h"]))))[0]
    covered = F.flatten(F.transform(repeated, lambda x: F.sequence(x["i"], x["i"] + 2)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.size(F.array_distinct(covered)))


def measures(docs: DataFrame, doc_id: str, text: str, lang: str | None = None) -> DataFrame:
    """``doc_id`` and every measure that a rule can bound, one row per row of ``docs``.

    ``doc_id`` can be any column, a struct of the whole row too.

    Words end at white space. A null text has no words. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words inside
    three-word windows that the text has twice or more. Shares are 0 for a text
    without words or lines. ``stop_word_share`` ignores case and is null for languages
    that :data:`STOP_WORDS` lacks. Where ``lang`` names no column or is null, it applies
    to texts written mostly in Latin letters.
    """
    whole = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        (F.col(lang) if lang else F.lit(None)).cast("string").alias("lang"))
    latin = 2 * F.regexp_count("text", F.lit(LATIN)) >= F.regexp_count("text", F.lit(r"\p{L}"))
    listed = [word for words in STOP_WORDS.values() for word in words]
    split = whole.select(
        "id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.when(F.col("lang").isNull(), latin).otherwise(F.col("lang").isin(*STOP_WORDS)).alias("covered"))
    # Hashes of the words, then of each three in a row.
    hashed = split.withColumn("h", F.transform("words", lambda word: F.xxhash64(word)))
    rest = F.greatest(F.size("h") - 2, F.lit(0))
    windows = (hashed.withColumn("h", F.arrays_zip(
        F.slice("h", 1, rest), F.slice("h", 2, rest), F.slice("h", 3, rest)))
        .withColumn("h", F.transform("h", lambda window: F.xxhash64(window))))
    counted = windows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("h")).cast("long").alias("n_repeat_words"),
        "covered", F.size(F.filter("words", lambda word: F.lower(word).isin(*listed))).alias("stop_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("ellipsis"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•]\s"))).alias("bullets"))

    def share(part: str, of: str) -> Column:
        return F.when(F.col(of) > 0, F.col(part) / F.col(of)).otherwise(0.0)

    return counted.select(
        F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", F.when(F.col("covered"), share("stop_words", "n_words")).alias("stop_word_share"),
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("ellipsis", "n_lines").alias("ellipsis_line_share"),
        share("bullets", "n_lines").alias("bullet_line_share"))


def failed_rules(rules: list[Rule]) -> Column:
    """The measures whose rule a text fails, as an array compiled from the table."""
    def failed(rule: Rule) -> Column:
        value, tests = F.col(rule.measure), F.lit(False)
        if rule.least is not None:
            tests = tests | (value < rule.least)
        if rule.most is not None:
            tests = tests | (value > rule.most)
        return F.when(tests, rule.measure)
    return F.array_compact(F.array(*map(failed, rules)))


def keep_good(docs: DataFrame, text: str, lang: str | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"),
                       (F.col(lang) if lang else F.lit(None)).alias("lang"))
    good = F.size(failed_rules(rules)) == 0
    # A filter would be moved below the measures and compute them again for every rule.
    return measures(rows, "row", "text", "lang").select(F.inline(F.when(good, F.array("row"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document. The base check asks for 50 words, at most
    half of them in repeated windows; ``kept`` needs that and every other rule."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measures(docs, "doc_id", "text", "lang")
            .withColumn("failed_rules", failed_rules(RULES)).withColumn("base_failed", base)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
                    F.array_join("failed_rules", ",").alias("failed_rules")))
