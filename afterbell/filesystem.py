"""I/O for small control files on any file system Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem. Paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._gateway = spark.sparkContext._gateway
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_path(root).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme Spark resolves it to."""
        return (
            self._files.makeQualified(self._as_path(self._root)).toUri().toASCIIString()
        )

    def has(self, path: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._locate(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or ``[]`` if it does not exist."""
        if not self.has(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Return the contents of a small file."""
        stream = self._files.open(self._locate(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        target = self._locate(path)
        temp_path = self._draft(target, text)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self._root}/{path} was written by another run")

    def update_text(self, path: str, text: str) -> None:
        """Create or overwrite a file atomically, so readers never see a partial write."""
        if self.has(path) and self.read_text(path) == text:
            return
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        target = self._locate(path)
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._draft(target, text), target, options)

    def _draft(self, target, text: str):
        temp_path = self._as_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _locate(self, path: str):
        return self._as_path(f"{self._root}/{path}")


def modification_times(spark: SparkSession, paths: list[str]) -> list[int]:
    """Return each file's modification time in epoch milliseconds."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_paths = map(spark._jvm.org.apache.hadoop.fs.Path, paths)
    statuses = (
        path.getFileSystem(hadoop_conf).getFileStatus(path) for path in hadoop_paths
    )
    return [status.getModificationTime() for status in statuses]
