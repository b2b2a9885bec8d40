"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; the ``*_report``
functions read their tables from a folder and apply one operator to all of it.
"""
