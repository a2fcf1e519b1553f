"""Helpers for the Hadoop FileSystem API, which supports every file system Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist.

    The listing is fetched from the JVM as a single string to avoid a Py4J call per entry.
    """
    fs = get_file_system(spark, path)
    dir_path = hadoop_path(spark, path)
    if not fs.exists(dir_path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(dir_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        children
    ).mkString("\0")
    return [child.rpartition("/")[2] for child in listing.split("\0") if child]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs = get_file_system(spark, target)
    target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(hadoop_path(spark, source), target_path):
        raise OSError(f"could not rename {source} to {target}")
