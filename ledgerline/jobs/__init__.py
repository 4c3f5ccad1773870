"""Runnable jobs.

Each job takes a SparkSession and the folder holding the input tables
(``{folder}/{name}.parquet``), performs its writes, and returns the
DataFrame it produced so a caller can inspect, count or save it.
"""
