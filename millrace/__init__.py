"""millrace: batch and streaming jobs for text, film-credit, retail and web-log data on Spark.

Subpackages:

- ``functions``: column expressions (word splitting, strict number parsing,
  epoch conversion, money formatting, alphabetic buckets).
- ``sources``: readers and parsers for raw line tables and text files, and the
  text/table writers.
- ``operators``: reusable DataFrame operators (keyed de-duplication, top-k,
  cast lists, graph search, sketches, catalog changes).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
