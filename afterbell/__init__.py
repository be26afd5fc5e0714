"""End-of-day equity market analytics on Apache Spark.

``functions`` contains scalar expressions, ``operators`` DataFrame transformations, ``sources`` and
``sinks`` all storage I/O, and ``plans`` and ``streaming`` the runnable jobs.
"""

__version__ = "0.1.0"
