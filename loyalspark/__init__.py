"""Loyalty-programme analytics on Spark.

Every operator is a function from DataFrames to a DataFrame. Tables are read
once into a :class:`loyalspark.sources.model.Model`; views, measures, business
queries, analyses, ledger rules, data-quality checks, change-data ingestion and
text helpers are built on top of it with the DataFrame API, so Catalyst plans
the joins, shuffles and scans.
"""

from loyalspark.sources.model import Model, load_model

__all__ = ["Model", "load_model"]
