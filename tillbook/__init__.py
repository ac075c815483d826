"""Retail business analytics as Spark jobs.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources``
readers and writers, ``plans`` batch analytics and ETL jobs, and ``streaming`` their streaming equivalents.
"""

__version__ = "0.1.0"
