"""Entry points for running each job and report on a directory of exported tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame; defaults for additional arguments
are defined in ``lowmark.queries.common``. Queries that modify state write to a new store in the
workspace, so the exported tables are never modified.
"""
