"""Where jobs keep what they write, and reuse of committed outputs.

What a job writes is tied to the tables it comes from: new files in one table
leave the models and tables made from others in place. The layout version
below is raised by hand when stored tables or models change their meaning.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardiolens.sources import fs
from cardiolens.sources.tables import table_path

COMMIT_MARKER = "_COMMITTED"
RUN_KEY = "cardiolens.run"  # optional label that keeps one run's outputs apart from another's
LAYOUT_VERSION = 3


def _folder(spark: SparkSession, *identity: str) -> str:
    label = spark.conf.get(RUN_KEY, None) or ""
    digest = hashlib.sha1("\n".join([str(LAYOUT_VERSION), label, *identity]).encode()).hexdigest()
    return digest[:16]


def workspace(spark: SparkSession, source: str, *tables: str) -> str:
    """Work folder for outputs derived from ``tables`` of the folder ``source``.

    A table is recognised by its total size, number of files and last change,
    which the file system sums up in one call however many files there are.
    """
    states = [f"{name} {fs.state(spark, table_path(source, name))}" for name in sorted(tables)]
    return f"{fs.work_root(spark)}/cardiolens/{_folder(spark, source.rstrip('/'), *states)}"


def stream_root(spark: SparkSession, source: str) -> str:
    """Folder for the checkpoints and outputs of streams over ``source``.

    It does not depend on the files present, since files keep arriving: a
    restart after new arrivals resumes the same stream.
    """
    return f"{fs.work_root(spark)}/cardiolens/streams/{_folder(spark, source.rstrip('/'))}"


def committed(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/{COMMIT_MARKER}")


def commit(spark: SparkSession, path: str, current: str = "") -> None:
    """Mark ``path`` as complete, with the folder in it that holds the current data, if not ``path`` itself."""
    fs.write_text(spark, f"{path}/{COMMIT_MARKER}", current)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``path``, make it the
    current one and return it read back, which cuts the lineage at a durable
    copy. Tables read from earlier runs keep their files."""
    run = f"run-{uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by or []).parquet(f"{path}/{run}")
    commit(df.sparkSession, path, run)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{run}")  # partition columns keep their types


def write_checked(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows once, valid and invalid ones apart, and return both sides."""
    table = write_table(checked, path, partition_by=["is_valid"])
    return table.where("is_valid"), table.where("not is_valid")


def read_committed(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read the current table at ``path``, failing clearly when it was never written."""
    if not committed(spark, path):
        raise FileNotFoundError(f"no {what} at {path}; run the job that writes it first")
    return spark.read.parquet(f"{path}/{fs.read_text(spark, f'{path}/{COMMIT_MARKER}')}")
