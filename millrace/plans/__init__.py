"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

Modules: ``text`` (prose word counts), ``credits`` (film credits),
``graph`` (actor graph searches and co-star sketches), ``retail``
(customers, orders, revenue), ``ratings``, ``loyalty`` (nested export,
catalog workflows, upserts), ``weblog`` (access logs and sessions),
``models`` (learned models over ratings and orders) and ``warehouse``
(order tables prepared once, bucketed by order id).
"""
