"""Structured Streaming jobs.

Functions named ``start_*`` take a streaming DataFrame and an output folder and return the running
query; when restarted on the same folder, they resume without data loss or duplicates. Functions that take
``(spark, sf_dir)`` replay a stored table through such a job and return its final output.
"""
