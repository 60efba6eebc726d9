"""Predefined queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

A query binds a plan or a job to the input tables and to the dates and lists in
:mod:`tillproof.queries.settings`. Job output goes to a scratch directory scoped to the application.
For custom parameters or persistent output, call the job directly or use the CLI.

``sql/<module>`` contains reference DuckDB SQL for most queries; the tests compare the results.
"""
