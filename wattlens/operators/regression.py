"""Least-squares fit of municipal residential consumption on housing traits.

Spark computes the fit's sufficient statistics in one distributed aggregation
(means and population covariances, both merged with numerically stable updates);
the driver solves the resulting 4 x 4 system, and a second aggregation computes
the residual sum of squares with the fitted coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = ("intercept", "collective_pct", "heating_pct", "population")
FEATURES = TERMS[1:]
TARGET = "mean_res_mwh"
RANK_TOLERANCE = 1e-10


def _moments(communes: DataFrame) -> dict:
    cols = (*FEATURES, TARGET)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"cov__{a}__{b}"))
    return communes.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).first().asDict()


def solve_min_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """The least-norm solution of gram @ b = rhs for a symmetric positive semidefinite gram.

    The rank is judged on the unit-diagonal rescaling, so columns of very different
    scale do not hide or fake a dependency; the solution itself is the pseudo-inverse
    one in the original scale, the least Euclidean norm among all least-squares fits.
    """
    d = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    safe = np.where(d > 0, d, 1.0)
    scaled = gram / np.outer(safe, safe)
    scaled[d == 0, :] = 0.0
    scaled[:, d == 0] = 0.0
    eig_scaled = np.linalg.eigvalsh(scaled)
    rank = int(np.sum(eig_scaled > RANK_TOLERANCE * max(eig_scaled.max(), 1.0)))
    if rank == gram.shape[0]:
        return np.linalg.solve(scaled, rhs / safe) / safe
    w, v = np.linalg.eigh(gram)
    keep = np.argsort(w)[::-1][:rank]
    vr, wr = v[:, keep], w[keep]
    return vr @ ((vr.T @ rhs) / wr)


def consumption_factor_regression(communes: DataFrame) -> DataFrame:
    """Coefficients of mean_res_mwh ~ 1 + collective_pct + heating_pct + population, with r2.

    Every commune weighs the same. Among equally good fits the coefficient vector
    of least Euclidean norm is returned; r2 is null when all means are equal.
    """
    m = _moments(communes)
    n = m["n"]
    if not n:
        spark = communes.sparkSession
        return spark.createDataFrame([], "term string, coefficient double, r2 double")
    cols = (*FEATURES, TARGET)
    mean = np.array([m[f"mean__{c}"] for c in cols])

    def cov(a, b):
        key = f"cov__{a}__{b}" if f"cov__{a}__{b}" in m else f"cov__{b}__{a}"
        return m[key]

    # Uncentered second moments E[x x'] of (1, features) rebuilt from stable pieces.
    k = len(TERMS)
    gram = np.empty((k, k))
    rhs = np.empty(k)
    mu = np.concatenate([[1.0], mean[: k - 1]])
    for i in range(k):
        for j in range(k):
            c = 0.0 if i == 0 or j == 0 else cov(FEATURES[i - 1], FEATURES[j - 1])
            gram[i, j] = c + mu[i] * mu[j]
        c = 0.0 if i == 0 else cov(FEATURES[i - 1], TARGET)
        rhs[i] = c + mu[i] * mean[-1]
    coef = solve_min_norm(gram, rhs)

    fitted = F.lit(float(coef[0]))
    for c, b in zip(FEATURES, coef[1:]):
        fitted = fitted + F.lit(float(b)) * F.col(c).cast("double")
    resid = F.col(TARGET) - fitted
    fit = communes.agg(
        F.sum(resid * resid).alias("rss"),
        F.var_pop(TARGET).alias("var"),
        F.count(F.lit(1)).alias("n"),
        (F.max(TARGET) == F.min(TARGET)).alias("flat"),
    )
    r2 = F.when(F.col("flat"), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - F.col("rss") / (F.col("var") * F.col("n"))
    )
    entries = F.array(
        *[F.struct(F.lit(t).alias("term"), F.lit(float(b)).alias("coefficient")) for t, b in zip(TERMS, coef)]
    )
    return fit.select(F.inline(entries), r2.alias("r2"))
