"""Batch jobs and reports.

Functions named ``run_*`` are jobs: they take input and output paths and emit their results.
Functions taking ``(spark, sf_dir)`` are predefined queries over a directory of tables. If such a query
runs a job, the job writes to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB SQL versions of the corresponding module's queries, which the tests use as a reference.
"""
