"""Random forest training, scoring and importances on top of MLlib."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def stable_layout(df: DataFrame, key: str, rows: int, rows_per_partition: int = 100_000,
                  min_partitions: int = 16) -> DataFrame:
    """Lay rows out the same way on every run: hash partitions by key, a
    partition count that depends only on the row count, rows sorted inside.
    MLlib's bootstrap draws per partition, so a fixed layout makes a seeded
    forest repeatable; at least ``min_partitions`` keep every core busy."""
    parts = max(min_partitions, math.ceil(rows / rows_per_partition))
    return df.repartition(parts, key).sortWithinPartitions(key)


def forest_classifier(num_trees: int, seed: int, max_depth: int = 10, max_bins: int = 32,
                      features_per_split: str = "3", features_col: str = "features", label_col: str = "label"):
    """A Gini random forest with leaves of one row or more."""
    return RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, numTrees=num_trees, seed=seed, maxDepth=max_depth,
        maxBins=max_bins, featureSubsetStrategy=features_per_split, impurity="gini", minInstancesPerNode=1,
        subsamplingRate=1.0, bootstrap=True, cacheNodeIds=True, maxMemoryInMB=512,
    )


def class_probability(probability: Column, index: int = 1) -> Column:
    """Probability of one class from the forest's probability vector."""
    return vector_to_array(probability)[index]


def feature_importances(model: RandomForestClassificationModel, names: list[str]) -> DataFrame:
    """Impurity-based importance per named feature (summing to 1), ranked
    from most to least important, equal importances by name."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    if len(values) != len(names):
        raise ValueError(f"model has {len(values)} features but {len(names)} names were given")
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank.cast("int"))
