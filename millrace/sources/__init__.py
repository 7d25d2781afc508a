"""Readers, parsers and writers for raw line tables, text files and catalog tables."""

from millrace.sources.delimited import (
    parse_delimited,
    parse_loyalty,
    parse_ratings,
    rating_failure,
)
from millrace.sources.records import (
    credit_line_reason,
    credit_records,
    dated_credits,
    read_records,
    split_records,
    well_formed_credits,
)
from millrace.sources.sinks import (
    read_alphabetic,
    read_tsv_pairs,
    write_alphabetic,
    write_formatted,
    write_quarantine,
    write_tsv,
)
from millrace.sources.tables import read_table, table_path
from millrace.sources.text import read_lines
from millrace.sources.weblog import matching_log_lines, parse_access_log, read_access_log_files

__all__ = [
    "credit_line_reason", "credit_records", "dated_credits", "matching_log_lines",
    "parse_access_log", "parse_delimited", "parse_loyalty", "parse_ratings", "rating_failure",
    "read_records", "split_records",
    "read_access_log_files", "read_alphabetic", "read_lines", "read_table",
    "read_tsv_pairs", "table_path", "well_formed_credits", "write_alphabetic",
    "write_formatted", "write_quarantine", "write_tsv",
]
