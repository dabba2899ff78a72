"""Stratified train/test split with exact per-class quotas.

Membership is a function of the seed and the row key alone, so it does not
change with partitioning or file order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many classes, quotas are looked up in an expression instead of a joined table.
INLINE_CLASSES = 500


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Per-class (train, test) sizes of a stratified hold-out split.

    ``n_test = ceil(test_size * n)``; training rows are shared by largest
    remainder, ties going to the smaller class value; the rest is test.
    Raises when a class has fewer than two rows or a side is smaller than the
    number of classes.
    """
    classes = sorted(class_counts)
    n = sum(class_counts.values())
    if n == 0:
        raise ValueError("cannot split an empty table")
    small = [c for c in classes if class_counts[c] < 2]
    if small:
        raise ValueError(f"classes {small} have fewer than 2 rows; a stratified split needs at least 2 per class")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    k = len(classes)
    if n_test < k or n_train < k:
        raise ValueError(f"test size {n_test} and train size {n_train} must each be at least the {k} classes")
    base = {c: (n_train * class_counts[c]) // n for c in classes}
    remainders = sorted(classes, key=lambda c: (-((n_train * class_counts[c]) % n), c))
    for c in remainders[: n_train - sum(base.values())]:
        base[c] += 1
    return {c: (base[c], class_counts[c] - base[c]) for c in classes}


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value (nulls included as their own class if present)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def split_sizes(df: DataFrame, label: str, test_size: float):
    """Table of class, total, train and test sizes."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_size)
    spark = df.sparkSession
    rows = [(c, counts[c], quotas[c][0], quotas[c][1]) for c in sorted(quotas)]
    dtype = df.schema[label].dataType.simpleString()
    return spark.createDataFrame(rows, f"class {dtype}, total bigint, train bigint, test bigint")


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split", rows_per_bucket: int = 50_000) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class quotas.

    Each row gets a 63-bit hash of (seed, key); within a class, the rows with
    the smallest (hash, key) go to train. Instead of ranking a whole class in
    one task, rows are counted per (class, hash-prefix bucket); only the one
    bucket per class that straddles the quota is ranked, the others are
    decided by their bucket alone.
    """
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_size)
    n = sum(counts.values())
    bits = max(10, math.ceil(math.log2(max(2, n / rows_per_bucket))))
    shift = 63 - bits
    order = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    keyed = df.withColumn("_order", order).withColumn("_bucket", F.shiftright(F.col("_order"), shift))

    # Per class, the bucket where the running count first reaches the quota.
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    quota_df = spark.createDataFrame([(c, q[0]) for c, q in quotas.items()], f"_cls {label_type}, _quota bigint")
    bucket_counts = keyed.groupBy(F.col(label).alias("_cls"), "_bucket").count()
    w = Window.partitionBy("_cls").orderBy("_bucket")
    straddle = (
        bucket_counts.join(quota_df, "_cls")
        .withColumn("_upto", F.sum("count").over(w))
        .withColumn("_before", F.col("_upto") - F.col("count"))
        .where((F.col("_before") < F.col("_quota")) & (F.col("_upto") >= F.col("_quota")))
        .select("_cls", F.col("_bucket").alias("_edge"), (F.col("_quota") - F.col("_before")).alias("_want"))
    )
    # Classes with a zero train quota have no straddling bucket: all go to test.
    if len(quotas) > INLINE_CLASSES:
        keyed = keyed.join(straddle, F.col(label) == F.col("_cls"), "left").drop("_cls")
    else:
        cut = {r["_cls"]: (r["_edge"], r["_want"]) for r in straddle.collect()}
        for i, name in enumerate(["_edge", "_want"]):
            found = F.create_map(*[F.lit(v) for c, own in cut.items() for v in (c, own[i])]) if cut else None
            keyed = keyed.withColumn(name, F.try_element_at(found, F.col(label)) if cut else F.lit(None).cast("long"))

    decided = keyed.where(F.col("_edge").isNull() | (F.col("_bucket") != F.col("_edge"))).withColumn(
        split_col,
        F.when(F.col("_edge").isNotNull() & (F.col("_bucket") < F.col("_edge")), F.lit("train")).otherwise(F.lit("test")),
    )
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_order", key))
    ranked = keyed.where(F.col("_bucket") == F.col("_edge")).withColumn(
        split_col, F.when(rank <= F.col("_want"), F.lit("train")).otherwise(F.lit("test"))
    )
    helper = ["_order", "_bucket", "_edge", "_want"]
    return decided.drop(*helper).unionByName(ranked.drop(*helper))
