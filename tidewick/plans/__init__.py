"""Reports and jobs over the input tables.

Every report is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs also write files, under
``output_dir`` or, by default, in a new directory in the shared workspace. Each ``_sql`` module is a DuckDB SQL
reference implementation of the corresponding Spark module, and the tests compare their results.
"""
