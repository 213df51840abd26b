"""End-to-end reports and jobs.

Each module offers pure ``DataFrame -> DataFrame`` functions, plus
``*_job(spark, data_dir)`` runners that read the tables from a folder of
Parquet files and return the result.  Where a result can be stated in SQL,
the module keeps that SQL as a constant beside the code; the tests run it
in DuckDB over the same files and compare.
"""
