"""Predefined queries over a directory of input tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Queries that write output
use a new subdirectory of the session's checkpoint directory. Constants ending in `_SQL` are
independent DuckDB reference implementations that the tests compare results against.
"""
