"""Predefined jobs over a dataset. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables use a new scratch folder, so the dataset itself is never modified.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL for independent verification.
"""
