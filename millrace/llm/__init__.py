"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator with a general interface and a function of
``(spark, data_dir)`` that applies it to a whole table.
"""
