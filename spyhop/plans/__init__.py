"""Batch reports on the stored tables.

Each report is a DataFrame transformation paired with a job that takes `(spark, data_dir)` and reads its input
tables. The `sql` folder has DuckDB SQL reference implementations of most reports, which the tests compare against.
"""
