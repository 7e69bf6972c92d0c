"""End-to-end jobs over the service's tables.

Every public job function takes ``(spark, root)``, where ``root`` is the
folder holding the service's Parquet tables, and returns a DataFrame.  Many
jobs keep a DuckDB statement beside them (``*_SQL``) that states the same
result over the same tables registered as views; the test suite compares
the two.
"""
