"""Context managers that control Spark query planning in tests."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value):
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def plans_for_large_data(spark: SparkSession):
    """Force large-data plans: no broadcasts, partition coalescing or single-task shortcuts."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        patch("afterbell.runtime.SURELY_SMALL_BYTES", -1),
        patch("afterbell.runtime.BROADCAST_BYTES", 0),
        patch("afterbell.runtime.SORT_TASK_BYTES", 16 << 10),
    ):
        yield
