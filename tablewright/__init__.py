"""Tablewright prepares large tables for analysis on Apache Spark.

``functions`` contains column expressions, ``operators`` the DataFrame operators built from them,
``sources`` the readers and table storage, and ``plans`` and ``streaming`` the jobs that apply them
to public-statistics extracts.
"""

__version__ = "0.1.0"
