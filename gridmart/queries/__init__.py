"""Exposes every job and report as a function ``(spark, data_dir) -> DataFrame`` over a directory of input tables.

Inputs are never modified. Queries that write output use a new store in the cluster's checkpoint directory
and return the data read back from it. To persist tables between runs, use `gridmart.plans` or the CLI with
your own store.

Most queries have an accompanying ``.sql`` file with the equivalent DuckDB SQL; see `definitions`.
"""
