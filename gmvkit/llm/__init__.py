"""Operators that prepare web pages and documents as language-model training data.

Nothing outside this subpackage imports it.  Every operator takes and returns
DataFrames; the ``*_job(spark, data_dir)`` functions apply it to the tables
``<data_dir>/documents.parquet`` or ``<data_dir>/pages.parquet``.
"""
