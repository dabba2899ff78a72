"""Exact stratified split sizes and a split that depends only on seed and key."""

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.split import split_quotas, stratified_split


def test_golden_quotas():
    assert split_quotas({0: 537, 1: 463}, 0.2) == {0: (430, 107), 1: (370, 93)}


def test_quota_ties_go_to_the_smaller_class():
    quotas = split_quotas({0: 5, 1: 5, 2: 5}, 0.5)
    assert sum(t for t, _ in quotas.values()) == 7
    assert quotas[0][0] == 3 and quotas[1][0] == 2 and quotas[2][0] == 2


def test_quota_failures():
    with pytest.raises(ValueError):
        split_quotas({0: 1, 1: 10}, 0.2)
    with pytest.raises(ValueError):
        split_quotas({0: 2, 1: 2, 2: 2}, 0.1)


def _split_rows(df):
    return {r["k"]: r["split"] for r in df.select("k", "split").collect()}


def test_split_is_exact_disjoint_and_layout_free(spark):
    rows = [(k, k % 3) for k in range(5000)] + [(10_000 + k, 7) for k in range(9)]
    df = spark.createDataFrame(rows, "k long, y int")
    a = stratified_split(df, "y", "k", 0.2, 42, rows_per_bucket=50)
    b = stratified_split(df.repartition(13).orderBy(F.rand(3)), "y", "k", 0.2, 42, rows_per_bucket=50)
    sa, sb = _split_rows(a), _split_rows(b)
    assert sa == sb and len(sa) == len(rows)
    counts = {}
    for k, y in rows:
        counts.setdefault(y, [0, 0])[0 if sa[k] == "train" else 1] += 1
    quotas = split_quotas({y: sum(c) for y, c in counts.items()}, 0.2)
    assert {y: tuple(c) for y, c in counts.items()} == quotas
    other_seed = _split_rows(stratified_split(df, "y", "k", 0.2, 7, rows_per_bucket=50))
    assert other_seed != sa


def test_split_matches_brute_force_ranking(spark):
    rows = [(k, k % 2) for k in range(800)]
    df = spark.createDataFrame(rows, "k long, y int")
    got = _split_rows(stratified_split(df, "y", "k", 0.25, 42, rows_per_bucket=20))
    hashes = {r["k"]: r["h"] for r in df.select("k", (F.xxhash64(F.lit(42), "k").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).alias("h")).collect()}
    quotas = split_quotas({0: 400, 1: 400}, 0.25)
    for y in (0, 1):
        keys = sorted((k for k, c in rows if c == y), key=lambda k: (hashes[k], k))
        train = set(keys[: quotas[y][0]])
        assert {k for k in keys if got[k] == "train"} == train


def test_split_of_1500_classes(spark):
    df = spark.range(15_000).selectExpr("id", "id % 1500 AS y")
    found = stratified_split(df, "y", "id", 0.2).groupBy("y", "split").count().groupBy("split", "count").count().collect()
    assert {tuple(r) for r in found} == {("train", 8, 1500), ("test", 2, 1500)}
