"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List a directory's non-hidden entry names in sorted order, or `[]` if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (child.rpartition("/")[2] for child in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Publish a fully written staging directory with a single rename. `target` must not exist."""
    filesystem, source = _get_filesystem_and_path(spark, staged)
    _, destination = _get_filesystem_and_path(spark, target)
    if filesystem.exists(destination):
        raise FileExistsError(target)
    filesystem.mkdirs(destination.getParent())
    if not filesystem.rename(source, destination):
        raise OSError(f"could not rename {staged} to {target}")
