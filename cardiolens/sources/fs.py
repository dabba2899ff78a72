"""Small file-system helpers over Hadoop's FileSystem API, so paths work the
same on local disks, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

WORK_ROOT_KEY = "spark.checkpoint.dir"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a JSON document), replacing it."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def state(spark: SparkSession, path: str) -> str:
    """Size, number of files and last change of a file or folder."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(f"no table at {path}")
    summary = fs.getContentSummary(hpath)
    return f"{summary.getLength()} {summary.getFileCount()} {fs.getFileStatus(hpath).getModificationTime()}"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream progress this library writes.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), which every
    executor can reach, so written tables and checkpoints survive lost executors.
    """
    root = spark.conf.get(WORK_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared work folder: set {WORK_ROOT_KEY} (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, hpath = _path(spark, path)
    fs.delete(hpath, True)
