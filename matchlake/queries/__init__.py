"""Predefined queries over a directory of Parquet exports. Each query is a function of ``(spark, data_dir)``.

Queries that write tables do so in a new lake in the cluster's shared folder. Each module has a companion
``*_sql`` module that defines the same results in DuckDB SQL, as an independent reference for the tests.
"""
