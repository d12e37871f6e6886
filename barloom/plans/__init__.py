"""Batch jobs. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The files in ``sql`` are equivalent DuckDB queries used to cross-check many results.
"""
