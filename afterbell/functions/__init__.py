"""Scalar expressions for the exchange's text data, composed from Spark built-in functions.

Each function takes Spark SQL expression strings, usually column names, and returns another. They
can be nested and passed to ``selectExpr``, ``where`` and ``functions.expr``, which send a whole
expression to the JVM in one call. None of them raises on bad data, with or without ANSI mode.
"""
