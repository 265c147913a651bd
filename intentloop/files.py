"""Path utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    """Generate a file or directory name that is unique across attempts."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory.

    Entries starting with `_` or `.`, such as those left by a failed write, are ignored.
    """
    fs, data_glob = _resolve_path(spark, f"{path}/[!_.]*")
    return is_file(spark, path) or bool(fs.globStatus(data_glob))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    joined = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\n")
    )
    return sorted(joined.split("\n"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_path(spark, f"{path.rpartition('/')[0]}/_{unique_name()}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    (fs, src_path), (_, dst_path) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/{unique_name()}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class Checkpoint:
    """A cached, checkpointed RDD built by applying `work(index, records)` to each partition.

    `rdd` preserves the partitioner of `source`, and its lineage is truncated after its first job.
    """

    def __init__(self, spark: SparkSession, source: RDD, work: Callable):
        self.spark = spark
        self.rdd = source.mapPartitionsWithIndex(work, preservesPartitioning=True)
        # The records are already pickled; serialising them again would slow down every read.
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()

    def release(self) -> None:
        """Unpersist the RDD and delete its checkpoint directory."""
        self.rdd.unpersist()
        if checkpoint_dir := self.rdd.getCheckpointFile():
            fs, hadoop_path = _resolve_path(self.spark, checkpoint_dir)
            fs.delete(hadoop_path, True)
