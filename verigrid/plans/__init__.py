"""Batch jobs. Each takes a Spark session and a data source, and returns its main result.

Jobs that persist tables write them under their `output` directory, which defaults to a new directory inside
`spark.checkpoint.dir`. The `sql` directory contains plain SQL equivalents of many of the jobs.
"""
