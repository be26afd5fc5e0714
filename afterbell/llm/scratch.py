"""Intermediate tables materialised to shared storage so that they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from afterbell.runtime import fits_broadcast, new_scratch_path


def save(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to a table in shared storage that outlives the calling operator."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"))


def broadcast_if_small(saved_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a saved table if its measured size is within the broadcast limit.

    Larger tables use a shuffle join, where adaptive query execution handles skew on the other side.
    """
    return broadcast(saved_df) if fits_broadcast(saved_df) else saved_df


class ScratchSpace:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` and return a DataFrame with truncated lineage."""
        return _write(rows, f"{self._root}/{next(self._numbers)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        root = self._spark._jvm.org.apache.hadoop.fs.Path(self._root)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        root.getFileSystem(hadoop_conf).delete(root, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    # These tables hold mostly hashes, which do not benefit from dictionary encoding.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
