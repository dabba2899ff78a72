"""Read the project's tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolens.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema.

    Tables without a declared schema are read with the schema stored in the
    Parquet footer. Filters and projections applied later reach the scan.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` with the columns that its files hold, whatever is declared."""
    return spark.read.parquet(table_path(folder, name))


def distinct_by_key(df: DataFrame, key: str, columns: list[str] | str | None = None) -> DataFrame:
    """One row per key. Rows sharing a key are exact copies in these tables, so
    any copy serves, and copies are combined map-side before the shuffle.

    With ``columns`` (a list, or ``"*"`` for all), only those columns are kept
    and whole rows are deduplicated: a hash aggregation on the row itself,
    which avoids the sort that keeping the first value of text columns needs.
    Without it, the key alone is deduplicated and later projections still
    prune the scan.
    """
    if columns is None:
        return df.dropDuplicates([key])
    if columns == "*":
        return df.distinct()
    return df.select(key, *[c for c in columns if c != key]).distinct()
