"""ledgerline: retail sales pipeline operators on Spark DataFrames.

The library turns raw customer and order extracts into cleansed tables,
quarantines rejected rows with a reason, builds revenue marts and dashboard
reports, checks data quality, audits row counts, scores pipeline health,
raises incidents, applies role-aware masking, processes batches of API write
requests and evaluates sliding-window infrastructure alerts.

Operators are pure ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions. Only :mod:`ledgerline.sources.tables`, the streaming jobs
and the run plans write.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
