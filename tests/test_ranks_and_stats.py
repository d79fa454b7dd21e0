"""Exact order statistics, the fit and the approximate queries against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlens.operators import profiles, summary
from wattlens.operators.prepare import served_rows
from wattlens.operators.ranks import select_ranks
from wattlens.operators.regression import consumption_factor_regression, solve_min_norm
from wattlens.plans import inputs, profile_analysis


def test_select_ranks_matches_sorting(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    sizes = [1, 2, 3, 5, 17, 250, 999, 1000, 1001, 4000]
    for g, size in enumerate(sizes):
        pool = [round(rng.gauss(0, 10), 1) for _ in range(max(1, size // 7))] + [float("inf"), -3.0]
        values = [rng.choice(pool) for _ in range(size)]
        if g == len(sizes) - 1:
            values[: size // 3] = [42.0] * (size // 3)  # one value holds a third of the rows
        rows += [(f"g{g}", v) for v in values]
        s = sorted(values)
        expected[f"g{g}"] = (s[0], s[(size - 1) // 2], s[size - 1], s[size // 3])
    df = spark.createDataFrame(rows, "g string, value double")
    n = F.col("n")
    got = select_ranks(df, ["g"], "value", [F.lit(0), F.floor((n - 1) / 2), n - 1, F.floor(n / 3)]).collect()
    assert {r["g"]: (r["rank_0"], r["rank_1"], r["rank_2"], r["rank_3"]) for r in got} == expected


def test_null_position_gives_null(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(10)], "g string, value double")
    r = select_ranks(df, ["g"], "value", [F.lit(3), F.lit(None)]).first()
    assert (r["rank_0"], r["rank_1"]) == (3.0, None)


def test_regression_matches_numpy(spark, data_root):
    communes = profile_analysis._communes(spark, f"{data_root}/sf0.01")
    pdf = communes.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.collective_pct, pdf.heating_pct, pdf.population])
    y = pdf.mean_res_mwh.to_numpy()
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
    got = {r["term"]: (r["coefficient"], r["r2"]) for r in consumption_factor_regression(communes).collect()}
    for term, c in zip(["intercept", "collective_pct", "heating_pct", "population"], coef):
        assert got[term][0] == pytest.approx(c, rel=1e-6, abs=1e-9)
        assert got[term][1] == pytest.approx(r2, rel=1e-9)


def test_regression_takes_least_norm_when_columns_repeat(spark):
    # Made-up communes whose heating share is a fixed multiple of the collective share.
    rows = [(f"c{i}", float(i % 7) + 1.0, float(i), 2.0 * i, 100.0 + 3 * (i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "commune_code string, mean_res_mwh double, collective_pct double, heating_pct double, population double")
    pdf = df.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.collective_pct, pdf.heating_pct, pdf.population])
    expected = np.linalg.pinv(x) @ pdf.mean_res_mwh.to_numpy()
    got = [r["coefficient"] for r in consumption_factor_regression(df).collect()]
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-9)


def test_min_norm_solver_on_a_singular_system():
    gram = np.array([[1.0, 1.0], [1.0, 1.0]])
    assert np.allclose(solve_min_norm(gram, np.array([2.0, 2.0])), [1.0, 1.0])


def test_flat_target_gives_null_r2(spark):
    rows = [(f"c{i}", 3.0, float(i), float(i * i), 10.0 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "commune_code string, mean_res_mwh double, collective_pct double, heating_pct double, population double")
    assert {r["r2"] for r in consumption_factor_regression(df).collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cuts_are_within_one_percent(spark, data_root, folder):
    communes = profiles.commune_table(served_rows(inputs.prepared(spark, f"{data_root}/{folder}")))
    long = profiles.commune_metrics_long(communes)
    values = {}
    for r in long.collect():
        values.setdefault(r["metric"], []).append(r["value"])
    for r in summary.approx_profile_cuts(long).collect():
        s = sorted(values[r["metric"]])
        n = len(s)
        q = n // 3 if r["metric"] == "population" else n // 4
        cuts = [r["cut_1"], r["cut_2"]] + ([] if r["metric"] == "population" else [r["cut_3"]])
        assert (r["min"], r["max"]) == (s[0], s[-1])
        assert cuts == sorted(cuts)
        for k, cut in enumerate(cuts, start=1):
            ranks = [i for i, v in enumerate(s) if v == cut]
            assert ranks and min(abs(i - k * q) for i in ranks) <= 0.01 * n


def test_approx_quartiles_and_distinct_counts(spark, data_root):
    pub = inputs.published(spark, f"{data_root}/sf0.01")
    pdf = pub.toPandas()
    for r in summary.approx_describe_quartiles(pub).collect():
        s = sorted(v for v in pdf[r["column"]].dropna().astype(float))
        assert r["n"] == len(s)
        for p, v in zip((0.25, 0.5, 0.75), (r["p25"], r["p50"], r["p75"])):
            ranks = [i for i, x in enumerate(s) if x == v]
            assert min(abs(i - p * (len(s) - 1)) for i in ranks) <= 0.01 * len(s) + 1
    exact = pdf.groupby("department_code").commune_code.nunique()
    for r in summary.approx_communes_per_department(pub).collect():
        assert abs(r["communes"] - exact[r["department_code"]]) <= 0.05 * exact[r["department_code"]]


def test_select_ranks_on_a_large_group_with_wide_brackets(spark):
    n = 200_000
    df = spark.range(n).select(
        F.lit("g").alias("g"), ((F.col("id") * 7919) % 100_003 / F.lit(7.0)).alias("value")
    )
    values = sorted(((i * 7919) % 100_003) / 7.0 for i in range(n))
    positions = [0, 1, n // 4, n // 3, (n - 1) // 2, 3 * (n // 4), n - 2, n - 1]
    got = select_ranks(df, ["g"], "value", [F.lit(p) for p in positions]).first()
    assert [got[f"rank_{i}"] for i in range(len(positions))] == [values[p] for p in positions]
