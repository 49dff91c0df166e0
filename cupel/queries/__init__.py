"""Predefined queries, each taking a Spark session and a directory of input tables.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the
job's output. Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the
tests use as a reference.
"""
