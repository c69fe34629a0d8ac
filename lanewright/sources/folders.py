"""Hadoop FileSystem helpers for folders on storage shared by all executors."""

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lanewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lanewright/{prefix}-{uuid.uuid4().hex}"


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``, relative to ``folder``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    # Fetch the listing from the JVM as one "{path,path}" string to avoid a Py4J call per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
    return sorted(f",{listing}".split(f",{root}/")[1:])


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, class_name)
