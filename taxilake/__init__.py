"""Batch and streaming analytics for taxi-trip records on Spark.

The library lands raw files into a Bronze folder, cleans trips into a Silver
table partitioned by pickup zone, aggregates finance, operations and demand
KPIs into Gold CSV folders, and derives dashboard report tables from them.
Every operator is a DataFrame-to-DataFrame function; I/O happens only in
``taxilake.sources`` and the jobs in ``taxilake.plans``.
"""

__all__ = ["schemas"]
