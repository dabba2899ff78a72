"""Profiling and exploration tables: sizes, missing cells, class counts,
correlations, histograms, density curves and level counts.

Each chart of an exploration report is produced as the table behind it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.stages import quoted

#: A Gaussian kernel is below 1e-17 of its peak so many bandwidths away.
KERNEL_REACH = 9


def table_shape(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row: table_name, rows (copies included), distinct_keys, columns."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(quoted(key)).alias("distinct_keys")
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys", F.lit(len(df.columns)).alias("columns"))


def missing_counts(df: DataFrame, name: str) -> DataFrame:
    """Null cells per column, plus a '*' row with the table total; one pass."""
    aggs = [F.count_if(quoted(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("missing")) for i, c in enumerate(df.columns)]
    total = sum((F.col(f"c{i}") for i in range(len(df.columns))), F.lit(0).cast("long"))
    items.append(F.struct(F.lit("*").alias("column_name"), total.alias("missing")))
    return row.select(F.explode(F.array(*items)).alias("m")).select(
        F.lit(name).alias("table_name"), "m.column_name", F.col("m.missing").cast("long").alias("missing")
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count per non-null class, ordered by class."""
    return (df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("class"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("class"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    One pass over the rows: tasks multiply masked blocks of values, so each yields one
    small matrix of moments for every pair, and these are added up. Values are
    taken relative to the mean of a few rows, which keeps sums exact for columns
    far from zero. A column constant over the shared rows gives null.
    """
    values = df.select(*[quoted(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    few = values.limit(1000).agg(*[F.avg(c) for c in values.columns]).first()
    shift = np.array([x if x is not None and math.isfinite(x) else 0.0 for x in few])
    row, col = np.triu_indices(len(columns))
    names = ["n", "x", "y", "xx", "yy", "xy"]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(shift), len(shift)))
        for batch in batches:
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            x = np.column_stack([pc.fill_null(c, 0.0).to_numpy() for c in batch.columns]) - shift
            x = np.where(present > 0, x, 0.0)
            square = x * x
            total += [present.T @ present, x.T @ present, present.T @ x, square.T @ present, present.T @ square, x.T @ x]
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(col), *(pa.array(t[row, col]) for t in total)], ["i", "j", *names])

    sums = values.mapInArrow(moments, "i bigint, j bigint, " + ", ".join(f"{n} double" for n in names))
    sums = sums.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names])
    n = F.col("n")
    spread = {c: F.col(c * 2) - F.col(c) * F.col(c) / n for c in "xy"}
    varies = [spread[c] > 1e-12 * F.col(c * 2) for c in "xy"]  # what rounding leaves of a constant is less
    ratio = (F.col("xy") - F.col("x") * F.col("y") / n) / F.sqrt(spread["x"] * spread["y"])
    corr = F.when((n > 0) & varies[0] & varies[1], F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))))
    found = {(r["i"], r["j"]): r["corr"] for r in sums.where("n > 0").select("i", "j", corr.alias("corr")).collect()}  # one row per pair
    return df.sparkSession.createDataFrame(
        [(a, b, found.get((min(i, j), max(i, j)))) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "row_column string, col_column string, corr double")


def _range(df: DataFrame, columns: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.count(x).alias(f"n{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    r = df.agg(*aggs).collect()[0]
    return {c: (r[f"lo{i}"], r[f"hi{i}"], r[f"n{i}"], r[f"s{i}"]) for i, c in enumerate(columns)}


def _edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def _bin_index(x, lo: float, hi: float, width: float, bins: int):
    """Bin k holds lo + k*w <= x < lo + (k+1)*w; the last bin also holds hi.
    A first guess from arithmetic is corrected against the edges themselves."""
    guess = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int")))
    edge = lambda k: F.when(k >= bins, F.lit(hi)).otherwise(k.cast("double") * F.lit(width) + F.lit(lo))
    lowered = F.when(x < edge(guess), guess - 1).otherwise(guess)
    return F.when((lowered < bins - 1) & (x >= edge(lowered + 1)), lowered + 1).otherwise(lowered)


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms, empty bins included: column_name, bin, lower, upper, count."""
    spark = df.sparkSession
    ranges = _range(df, columns)
    parts = []
    grid_rows = []
    for c in columns:
        lo, hi, n, _ = ranges[c]
        if lo is None:
            continue
        lo, hi, w = _edges(lo, hi, bins)
        x = F.col(c).cast("double")
        parts.append(df.where(x.isNotNull()).select(F.lit(c).alias("column_name"), _bin_index(x, lo, hi, w, bins).alias("bin")))
        for k in range(bins):
            grid_rows.append((c, k, k * w + lo, hi if k == bins - 1 else (k + 1) * w + lo))
    schema = "column_name string, bin int, lower double, upper double"
    grid = spark.createDataFrame(grid_rows, schema)
    if not parts:
        return grid.withColumn("count", F.lit(0).cast("long"))
    binned = parts[0]
    for p in parts[1:]:
        binned = binned.unionByName(p)
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def density_curves(df: DataFrame, columns: list[str], points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian density curves scaled to histogram counts.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, s the sample deviation) on
    ``points`` evenly spaced values from min to max; the density is
    multiplied by the histogram bin width so it sits on the count scale.
    Each distinct value contributes once, weighted by how often it occurs, to the
    grid points within ``KERNEL_REACH`` bandwidths. The bandwidth shrinks as the table
    grows, and with it the work for each value. Zero variance gives no rows.
    """
    spark = df.sparkSession
    ranges = _range(df, columns)
    parts = []
    for c in columns:
        lo, hi, n, s = ranges[c]
        if lo is None or s is None or not s > 0 or n < 2:
            continue
        h = s * n ** (-0.2)
        width = (hi - lo) / bins
        step = (hi - lo) / (points - 1)
        x = F.col(c).cast("double")
        counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("m"))
        grid_x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.col("point").cast("double") * F.lit(step) + F.lit(lo))
        z = (grid_x - F.col("v")) / F.lit(h)
        contribution = F.col("m") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
        first = F.greatest(F.lit(0), F.ceil((F.col("v") - KERNEL_REACH * h - lo) / step)).cast("int")
        last = F.least(F.lit(points - 1), F.floor((F.col("v") + KERNEL_REACH * h - lo) / step)).cast("int")
        reached = counts.withColumns({"first": first, "last": last}).where("first <= last")
        totals = reached.select("v", "m", F.explode(F.sequence("first", "last")).alias("point")).groupBy("point").agg(F.sum(contribution).alias("total"))
        parts.append(
            spark.range(points).select(F.col("id").cast("int").alias("point")).join(totals, "point", "left")
            .select(F.lit(c).alias("column_name"), "point", grid_x.alias("x"),
                    (F.coalesce("total", F.lit(0.0)) * F.lit(width / h)).alias("density"))
        )
    if not parts:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def level_counts(df: DataFrame, columns: list[str], levels: list[str]) -> DataFrame:
    """Counts of the given levels per column in a fixed order; absent levels
    count 0 and values outside the list are not counted."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
    counts = (df.select(F.explode(items).alias("p")).select("p.*")
              .where(F.col("level").isin(levels)).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("count")))
    grid = df.sparkSession.createDataFrame(
        [(c, lv, i + 1) for c in columns for i, lv in enumerate(levels)], "column_name string, level string, position int"
    )
    return grid.join(counts, ["column_name", "level"], "left").select(
        "column_name", "level", "position", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def smallest_keys(df: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest distinct key values, found by ``n`` min-aggregations.

    Each pass reads only the key column and its filter ``key > previous``
    reaches the Parquet scan, so row groups below the cut are skipped; no
    shuffle is needed even when one key has many copies.
    """
    keys = []
    for _ in range(n):
        rest = df.select(key) if not keys else df.select(key).where(F.col(key) > F.lit(keys[-1]))
        found = rest.agg(F.min(key)).collect()[0][0]
        if found is None:
            break
        keys.append(found)
    return keys


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct rows with the smallest keys, ordered by key."""
    keys = smallest_keys(df, key, n)
    if not keys:
        return df.limit(0)
    return df.where(F.col(key).isin(keys)).dropDuplicates([key]).orderBy(key)
