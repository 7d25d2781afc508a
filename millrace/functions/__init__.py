"""Column expressions built only from Spark's own functions (JVM-side, code-generated)."""
from millrace.functions.parse import (
    INTEGER_TEXT,
    null_marker,
    strict_integer,
    strict_integer_or_fail,
)
from millrace.functions.text import (
    WORD_PATTERN,
    initial,
    letter_bucket,
    strip_trailing_tabs,
    tab_fields,
    words,
)

__all__ = [
    "INTEGER_TEXT", "WORD_PATTERN", "initial",
    "letter_bucket",
    "null_marker", "strict_integer", "strict_integer_or_fail", "strip_trailing_tabs",
    "tab_fields",
    "words",
]
