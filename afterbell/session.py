"""Spark session setup tuned for these jobs. The tuning does not affect their results."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # A daily run compiles a few hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so Spark should split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prices compress so well that a default 1 MB partition takes a second of window computation.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active Spark session, or create one.

    Config precedence, highest first: ``overrides``, ``spark-submit`` settings, project defaults.
    """
    override_pairs = list((overrides or {}).items())
    # spark-submit settings are only visible once the JVM is up, and it needs the overrides at launch.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(override_pairs))
    conf = SparkConf().setAll(override_pairs)
    for key, value in _DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("afterbell").getOrCreate()
