"""Named queries: functions that take a SparkSession and a directory of raw tables and return one DataFrame.

Each query derives its inputs from the raw tables. Queries that run a job give it a new directory in the
cluster's shared scratch space; to keep a job's tables and reports, call it from `adprism.jobs` instead.
"""
