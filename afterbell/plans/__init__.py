"""Batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write take a table store root as ``output`` or
``state``, defaulting to a new store in the cluster's shared directory, and return the result read
back from that store. ``sql/`` contains equivalent plain SQL queries for testing.
"""
