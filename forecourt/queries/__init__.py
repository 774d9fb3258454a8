"""Predefined reports and jobs over a directory of tables, each a function of ``(spark, data_dir)``.

Additional arguments, such as dates, have defaults. Queries never modify ``data_dir``; those that
write data use their own scratch directory.

The ``*_sql`` modules provide equivalent DuckDB SQL as an independent cross-check.
"""
