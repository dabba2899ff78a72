"""Headed CSV files read and written without losing values.

Spark's CSV reader accepts a single null token, so files are read as text
and the usual spreadsheet set of missing-value tokens is mapped to null
before each field is cast to its declared type.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens import presets
from cardiolens.functions.text import parse_decimal, quoted

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV files of ``df``. Text holding a comma,
    quote or line break is quoted with quotes doubled; nulls are empty fields."""
    df.write.mode("overwrite").options(**_COMMON).option("nullValue", "").option("emptyValue", '""').option(
        "quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing_tokens: list[str] | None = None) -> DataFrame:
    """Read headed CSV files, treating ``missing_tokens`` (by default the
    common spreadsheet set, the empty field included) as null.

    Files in which no quoted field holds a line break are read by many tasks, each
    taking a part of a file; the others by one task each.

    With a ``schema`` every field is cast to its declared type. Without one, a
    column is a number (double) if all its values are, or if it has none, a
    boolean if all are true or false in any case, and text otherwise.
    """
    tokens = presets.CSV_MISSING_TOKENS if missing_tokens is None else missing_tokens
    reader = spark.read.options(**_COMMON).option("mode", "FAILFAST").option("emptyValue", "")
    whole = reader.option("multiLine", "true")
    names = whole.csv(path).columns if schema is None else schema.names
    texts = T.StructType([T.StructField(name, T.StringType(), True) for name in names])
    broken = files_with_open_quotes(spark, path)
    plain = [f for f in map(unquote, whole.schema(texts).csv(path).inputFiles()) if f not in broken] if broken else [path]
    parts = [reader.option("multiLine", "false").schema(texts).csv(plain)] if plain else []
    raw = reduce(DataFrame.union, parts + ([reader.option("multiLine", "true").schema(texts).csv(sorted(broken))] if broken else []))
    cleaned = [F.when(quoted(c).isin(tokens), F.lit(None)).otherwise(quoted(c)).alias(c) for c in raw.columns]
    out = raw.select(*cleaned)
    if schema is None:
        return _inferred(out)
    return out.select(*[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def files_with_open_quotes(spark: SparkSession, path: str) -> set[str]:
    """Files with a field that goes on behind the end of its line.

    A quote inside a field is written twice, so a line has an odd number of quotes
    exactly where such a field begins or ends.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    found = spark.read.text(path).where(quotes % 2 == 1).select(F.input_file_name().alias("file")).distinct()
    return {unquote(r["file"]) for r in found.collect()}


def _inferred(texts: DataFrame) -> DataFrame:
    """Cast text columns to the types that all their values have, found in one pass."""
    columns = [quoted(c) for c in texts.columns]
    is_boolean = lambda c: F.lower(c).isin("true", "false")
    odd = texts.agg(*[F.count_if(c.isNotNull() & parse_decimal(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
                    *[F.count_if(~is_boolean(c)).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    return texts.select(*[
        (parse_decimal(c) if odd[f"n{i}"] == 0 else c.cast("boolean") if odd[f"b{i}"] == 0 else c).alias(texts.columns[i])
        for i, c in enumerate(columns)])


def _parse(col, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.to_date(col, DATE_FORMAT)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast(dtype)
