"""Cleaning, encoding and the prepared split obey their laws."""

import pytest
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.operators.split import split_quotas
from cardiolens.plans import patients, preprocessing, training


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


def test_no_nulls_remain(spark, source):
    preprocessing.run_preprocessing(spark, source)
    assert preprocessing.remaining_nulls(spark, source) == 0


def test_decoding_inverts_encoding(spark, source):
    decoded = sorted(map(tuple, patients.decode_category_codes(spark, source).collect()))
    filled = sorted(map(tuple, patients.impute_categorical_mode(spark, source).collect()))
    assert decoded == filled


def test_standardized_columns(spark, source):
    out = patients.standardize_numeric_features(spark, source)
    for c in presets.SCALED_COLUMNS:
        mean, std = out.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9 and abs(std - 1) < 1e-9


def test_prepared_split_uses_train_statistics(spark, source):
    prepared = training.prepare_training_split(spark, source)
    assert prepared.columns == training.PREPARED_COLUMNS
    counts = {(r[0], r[1]): r[2] for r in prepared.groupBy("heart_disease", "split").count().collect()}
    totals = {}
    for (cls, _), n in counts.items():
        totals[cls] = totals.get(cls, 0) + n
    quotas = split_quotas(totals, 0.2)
    for cls, (train, test) in quotas.items():
        assert counts.get((cls, "train"), 0) == train and counts.get((cls, "test"), 0) == test
    train_rows = prepared.where("split = 'train'")
    for c in presets.SCALED_COLUMNS:
        mean, std = train_rows.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9 and abs(std - 1) < 1e-9
