"""Text expressions: words, initials, alphabetic buckets and tab-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; every other
# character (accented letters, apostrophes, hyphens, punctuation) separates words.
WORD_PATTERN = r"[A-Za-z0-9_]+"


def words(text: Column) -> Column:
    """Array of the words of a line, in order; empty runs are never produced."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def initial(word: Column) -> Column:
    """Lower-cased first character of a word (words are ASCII, so this is ASCII lower-casing)."""
    return F.lower(F.substring(word, 1, 1))


def letter_bucket(key: Column) -> Column:
    """1-26 for keys starting with an ASCII letter (either case), else 0.

    The empty key and keys starting with any other character, accented
    letters included, go to bucket 0.
    """
    code = F.ascii(F.substring(key, 1, 1))
    return (F.when(code.between(65, 90), code - 64)
            .when(code.between(97, 122), code - 96)
            .otherwise(F.lit(0))
            .cast("int"))


def strip_trailing_tabs(line: Column) -> Column:
    """Remove every tab at the very end of a line (``\\z``, not ``$``, so a final CR stays)."""
    return F.regexp_replace(line, r"\t+\z", "")


def tab_fields(line: Column) -> Column:
    """Tab-separated fields of a line after dropping trailing tabs.

    An empty line gives one empty field; inner empty fields are kept.
    """
    return F.split(strip_trailing_tabs(line), "\t")
