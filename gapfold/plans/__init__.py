"""Predefined jobs for the phone-use tables.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that publish
output also take ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries for the corresponding
jobs, and the tests compare their results.
"""
