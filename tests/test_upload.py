"""Training on an arbitrary table: checks before training, drop-first
features and class codes, and one saved model that scores raw rows."""

import random

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.validate import assert_trainable, detect_target
from cardiolens.plans import workspace
from cardiolens.sources.csv import write_csv


def test_detect_target():
    assert detect_target(["x", " Label ", "target"]) == (" Label ", True)
    assert detect_target(["x", "y"]) == ("x", False)


def test_untrainable_tables_stop_clearly(spark):
    one_class = spark.createDataFrame([(1, 2.0, "a"), (2, 3.0, "a")], "k int, x double, target string")
    with pytest.raises(ValueError, match="at least two classes"):
        assert_trainable(one_class, "target", ["k"])
    with pytest.raises(ValueError, match="no rows"):
        assert_trainable(one_class.where(F.lit(False)), "target", ["k"])
    with pytest.raises(ValueError, match="no feature"):
        assert_trainable(one_class.select("k", "target"), "target", ["k"])
