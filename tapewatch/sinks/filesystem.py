"""Folder operations for table sinks on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI with scheme and authority, for use by libraries other than Spark."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a folder. The path must exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: one Py4J call per entry would be slow for a long-running stream's folders.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [entry.rpartition("/")[2] for entry in listing.splitlines()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder, making all of its files visible to readers at once."""
    filesystem, source_path = _resolve_path(spark, source)
    if not filesystem.rename(source_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not rename {source} to {destination}")


class StagedFolder:
    """An output folder that is written to a hidden ``staging`` path and committed with a single rename."""

    def __init__(self, spark: SparkSession, path: str, staging: str | None = None):
        self.path = path
        self.staging = (
            staging or f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self._is_own = False

    def commit(self) -> None:
        """Rename the staging folder to its final path, failing if that path already exists."""
        if exists(self._spark, self.path):
            raise FileExistsError(f"another writer has made {self.path}")
        rename(self._spark, self.staging, self.path)
        self._is_own = True

    def remove(self) -> None:
        """Delete the folder if this instance committed it."""
        if self._is_own:
            filesystem, hadoop_path = _resolve_path(self._spark, self.path)
            filesystem.delete(hadoop_path, True)
            self._is_own = False


class TemporaryFolder:
    """A new, randomly named subfolder of ``parent``. Only this subfolder is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tapewatch-{uuid.uuid4().hex}"
        self._filesystem, self._target = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._target)
        self._filesystem.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder now instead of on exit."""
        self._filesystem.delete(self._target, True)
        self._filesystem.cancelDeleteOnExit(self._target)
