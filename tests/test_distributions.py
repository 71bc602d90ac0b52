"""Quantiles, histograms, densities and moments against brute-force NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import profiling
from orderlens.sources.tables import items


def _long(spark, data):
    rows = [(k, float(v) if v is not None else None) for k, vs in data.items() for v in vs]
    return spark.createDataFrame(rows, "k string, v double")


def _metric_arrays(spark, base_dir):
    df = profiling.metric_values(items(spark, base_dir, profiling.METRIC_SOURCE_COLUMNS)).toPandas()
    return {m: g["value"].to_numpy(float) for m, g in df.groupby("metric")}


@pytest.fixture(scope="module")
def arrays(spark, sf_dir):
    return _metric_arrays(spark, sf_dir)


def test_histogram_matches_numpy(spark, sf_dir, arrays):
    got = profiling.metric_histogram(items(spark, sf_dir, profiling.metric_histogram.columns)).toPandas()
    for m, arr in arrays.items():
        lo, hi = arr.min(), arr.max()
        rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        counts, edges = np.histogram(arr, bins=30, range=rng)
        g = got[got.metric == m].sort_values("bin")
        assert list(g["count"]) == list(counts), m
        assert np.allclose(g["lower"], edges[:-1]) and np.allclose(g["upper"], edges[1:])
        assert g["count"].sum() == len(arr)


def test_kde_matches_brute_force(spark, sf_dir, arrays):
    got = profiling.metric_kde(items(spark, sf_dir, profiling.metric_kde.columns)).toPandas()
    for m, x in arrays.items():
        n, s = len(x), x.std(ddof=1)
        h = s * n ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        g = got[got.metric == m].sort_values("point")
        assert np.allclose(g["x"], grid) and np.allclose(g["density"], dens, rtol=1e-9, atol=1e-15), m
        assert np.trapezoid(g["density"], g["x"]) == pytest.approx(1.0, abs=0.02)


def test_moments_match_formulas(spark, sf_dir, arrays):
    got = {r.metric: r for r in profiling.metric_distribution(
        items(spark, sf_dir, profiling.metric_distribution.columns)).collect()}
    for m, x in arrays.items():
        n = len(x)
        d = x - x.mean()
        m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
        g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
        G1 = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        G2 = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
        r = got[m]
        assert r.n == n and r.median == pytest.approx(np.median(x))
        assert r.skewness == pytest.approx(G1, rel=1e-9) and r.kurtosis == pytest.approx(G2, rel=1e-9)
        assert r.shape == ("Right-skewed" if G1 > 0.5 else "Left-skewed" if G1 < -0.5 else "Approx Normal")


def test_box_stats_match_numpy(spark, sf_dir, arrays):
    got = {r.metric: r for r in profiling.metric_box_stats(
        items(spark, sf_dir, profiling.metric_box_stats.columns)).collect()}
    for m, x in arrays.items():
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        iqr = q3 - q1
        wl, wh = x[x >= q1 - 1.5 * iqr].min(), x[x <= q3 + 1.5 * iqr].max()
        r = got[m]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert (r.whisker_low, r.whisker_high) == (wl, wh)
        assert (r.outliers_low, r.outliers_high) == ((x < wl).sum(), (x > wh).sum())


def test_approx_quantiles_within_rank_error(spark, sf_dir, arrays):
    got = profiling.metric_quantiles_approx(items(spark, sf_dir, profiling.metric_quantiles_approx.columns)).collect()
    for r in got:
        x = np.sort(arrays[r.metric])
        n = len(x)
        lo, hi = np.searchsorted(x, r.value, "left") + 1, np.searchsorted(x, r.value, "right")
        assert lo - 0.01 * n <= r.q * n + 0.01 * n and hi >= r.q * n - 0.01 * n


def test_describe_numeric_matches_pandas(spark, sf_dir):
    df = items(spark, sf_dir)
    got = {r.column_name: r for r in profiling.describe_numeric(df).collect()}
    pdf = df.toPandas()
    for c in profiling.numeric_columns(df):
        s = pdf[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(s)
        if len(s):
            assert (r.mean, r.min, r.max) == pytest.approx((s.mean(), s.min(), s.max()))
            assert (r.p25, r.p50, r.p75) == pytest.approx(tuple(np.percentile(s, [25, 50, 75])))


def test_distinct_counts_within_five_percent(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/order_items.parquet")
    for r in profiling.distinct_counts_approx(df).collect():
        exact = df.select(r.column_name).filter(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
