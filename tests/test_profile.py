"""Profiling tables against brute-force computations."""

import math

import numpy as np
import pytest

from cardiolens.operators import profile


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4]], "x double")
    h = sorted((r["bin"], r["lower"], r["upper"], r["count"]) for r in profile.histograms(df, ["x"], bins=2).collect())
    assert h == [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 3)]
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    h = sorted((r["bin"], r["lower"], r["upper"], r["count"]) for r in profile.histograms(const, ["x"], bins=2).collect())
    assert h == [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 2)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    xs = np.round(rng.normal(50, 15, 3000), 2)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r["count"] for r in profile.histograms(df, ["x"], bins=20).orderBy("bin").collect()]
    counts, _ = np.histogram(xs, bins=20)
    assert got == counts.tolist()


def test_density_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.0, 7.25]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r["point"]: r for r in profile.density_curves(df, ["x"], points=200, bins=20).collect()}
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** -0.2
    w = (max(xs) - min(xs)) / 20
    for j in (0, 57, 199):
        x = j * ((max(xs) - min(xs)) / 199) + min(xs) if j < 199 else max(xs)
        want = w * sum(math.exp(-0.5 * ((x - v) / h) ** 2) / math.sqrt(2 * math.pi) for v in xs) / h
        assert got[j]["x"] == pytest.approx(x) and got[j]["density"] == pytest.approx(want, rel=1e-12)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert profile.density_curves(const, ["x"]).count() == 0


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=500)
    b = a * 0.5 + rng.normal(size=500)
    rows = [(float(x), float(y), 1.0) for x, y in zip(a, b)]
    rows[3] = (None, rows[3][1], 1.0)
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    mask = [i for i in range(500) if i != 3]
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1], rel=1e-9)
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None  # a constant column has no correlation


def test_missing_counts_and_shape(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 2.0, None), (2, None, "")], "k int, v double, t string")
    got = {r["column_name"]: r["missing"] for r in profile.missing_counts(df, "t").collect()}
    assert got == {"k": 0, "v": 2, "t": 1, "*": 3}
    shape = profile.table_shape(df, "t", "k").first()
    assert (shape["rows"], shape["distinct_keys"], shape["columns"]) == (3, 2, 3)


def test_level_counts_keep_order_and_zeros(spark):
    df = spark.createDataFrame([("Low",), ("high",), ("High",), ("Low",)], "c string")
    got = [(r["level"], r["position"], r["count"]) for r in
           profile.level_counts(df, ["c"], ["Low", "Medium", "High"]).orderBy("position").collect()]
    assert got == [("Low", 1, 2), ("Medium", 2, 0), ("High", 3, 1)]


def test_preview_skips_copies(spark):
    rows = [(5, "a")] * 40 + [(3, "b"), (9, "c"), (1, "d"), (1, "d"), (7, "e"), (8, "f")]
    df = spark.createDataFrame(rows, "k long, v string")
    assert [r["k"] for r in profile.preview(df, "k", 5).collect()] == [1, 3, 5, 7, 8]
    assert [r["k"] for r in profile.preview(df.where("k < 4"), "k", 5).collect()] == [1, 3]


def test_a_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.5)], "a double, k double, b double")
    found = {(r["row_column"], r["col_column"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "k", "b"]).collect()}
    assert found["a", "a"] == found["b", "b"] == 1.0 and found["a", "b"] > 0.99
    assert all(value is None for pair, value in found.items() if "k" in pair)


def test_correlation_with_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 4)) + [0, 1e8, -5e6, 3]
    present = rng.random(values.shape) > 0.3
    df = spark.createDataFrame([[float(x) if p else None for x, p in zip(*pair)] for pair in zip(values, present)],
                               "a double, b double, c double, d double").repartition(5)
    for row in profile.correlation_matrix(df, list("abcd")).collect():
        i, j = ("abcd".index(row[k]) for k in (0, 1))
        both = present[:, i] & present[:, j]
        assert row["corr"] == pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=1e-7)


def test_density_of_many_values_equals_the_direct_sum(spark):
    values = np.random.default_rng(3).normal(size=20_000).tolist() + [40.0]
    found = {r["point"]: r["density"] for r in profile.density_curves(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).collect()}
    x, low, high = np.array(values), min(values), max(values)
    h = x.std(ddof=1) * len(x) ** -0.2
    for point, at in enumerate(np.linspace(low, high, 200)):
        direct = np.exp(-0.5 * ((at - x) / h) ** 2).sum() / np.sqrt(2 * np.pi) / h * (high - low) / 20
        assert found[point] == pytest.approx(direct, rel=1e-9, abs=1e-9)
