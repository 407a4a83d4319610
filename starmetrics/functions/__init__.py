"""Row-level expressions.

Helpers whose name ends in ``_sql`` return Spark SQL strings, so the same definition can be reused in
DataFrames, metric models and published views. The others return a ``Column``.
"""
