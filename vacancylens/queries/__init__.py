"""Predefined queries over a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a query can be expressed in plain SQL, the equivalent DuckDB statement is defined next to it as a constant. This
reference SQL documents the expected result, and the tests verify the query against it. Queries that write data use a
new folder under ``spark.checkpoint.dir``; to set the output path, call the jobs in ``vacancylens.plans`` directly.
"""
