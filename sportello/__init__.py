"""Sportello: a retail banking data warehouse built with PySpark.

Builders are functions that take DataFrames and return a DataFrame. Each has a corresponding job,
``run_<name>(spark, source)``, which reads the raw tables at ``source`` and returns the result.
"""

__version__ = "0.1.0"
