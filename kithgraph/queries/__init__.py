"""Built-in analyses of a dataset directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Analyses that can be expressed in SQL have a matching ``<NAME>_SQL`` constant: a plain DuckDB
reference query over the same tables, which the tests use to verify the function's output.
"""
