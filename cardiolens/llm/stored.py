"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardiolens.sources import fs

Store = Callable[[DataFrame], DataFrame]
#: With this setting, Spark deletes a job's shuffle files at its end and not when the driver happens to collect garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write `df`, free the disk that its shuffles took, and read it from `path`."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")  # hashes take a third less than with the default
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once as a Parquet table of its own under the checkpoint folder and read it from there.

    Later steps survive lost executors without computing it again, and the
    planner knows its true size. Results read these tables when they are
    evaluated, so the tables stay until the checkpoint folder is cleaned.
    """
    return _written(df, f"{fs.work_root(df.sparkSession)}/tables/{uuid4().hex}")


class PassingTables:
    """Like `stored`, for tables that nothing reads after the `with` block, which deletes them at its end."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, f"{fs.work_root(spark)}/tables/{uuid4().hex}"
        self._paths: dict[int, str] = {}

    def __enter__(self) -> PassingTables:
        return self

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{uuid4().hex}"
        table = _written(df, path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table of this block before its end."""
        fs.remove(self._spark, self._paths.pop(id(table)))

    def __exit__(self, *_: object) -> None:
        fs.remove(self._spark, self._folder)
