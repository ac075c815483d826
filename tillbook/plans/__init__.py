"""Job definitions, one package per subject area.

In each package, ``jobs`` contains the ``(spark, data_dir)`` entry points that read the input tables, ``sql`` the
equivalent DuckDB queries used by the tests, and the other modules the DataFrame transformations.
"""
