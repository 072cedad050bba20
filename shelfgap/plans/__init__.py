"""End-to-end batch jobs and reports.

Each is exposed as a reusable function that takes DataFrames or paths, and as a query that takes
``(spark, data_dir)`` and runs it on the tables in a data directory. Queries write only to scratch
storage. The ``.sql`` file named after each query is an independent implementation of its result.
"""
