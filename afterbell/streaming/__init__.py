"""Streaming jobs, each a function of ``(spark, data_dir)`` that returns its output table.

Each job processes all available Parquet files in an input table and then stops. Rerunning it with
the same ``state`` resumes from its checkpoint. No job uses a watermark, because corrections can
arrive weeks late. Per-symbol and per-day state is kept in Spark's state store. Data that grows with
the full history is kept in tables partitioned by month, and each micro-batch accesses only the
partitions it affects.
"""
