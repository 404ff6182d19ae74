"""Ordinary least squares with inference on tobacco smoke measurements."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p
from tessera.operators.linear import linear_prediction, normal_equations
from tessera.sources.tables import read_table

DEFAULT_TARGET = "kgnic"
DEFAULT_PREDICTORS = ("kgtar", "kgco")


def ols_fit(df: DataFrame, target: str, predictors: Sequence[str]) -> dict:
    """Coefficients, residual sums and their inference from two aggregation passes."""
    rows = df.dropna(subset=[target, *predictors])
    feats = [F.lit(1.0)] + [F.col(c).cast("double") for c in predictors]
    y = F.col(target).cast("double")
    eq = normal_equations(rows, feats, y)
    beta = eq.solve()
    n, k = eq.n, len(predictors)
    resid = rows.agg(
        F.sum(F.pow(y - linear_prediction(beta, feats), 2)).alias("ssr"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst")).first()
    ssr, sst = float(resid["ssr"] or 0.0), float(resid["sst"] or 0.0)
    dof = n - k - 1
    sigma2 = ssr / dof if dof > 0 else float("nan")
    cov = sigma2 * np.linalg.pinv(eq.xtx)
    return {"n": n, "k": k, "beta": beta, "se": np.sqrt(np.clip(np.diag(cov), 0, None)), "dof": dof,
            "ssr": ssr, "sst": sst, "names": ["Intercept", *predictors]}


def tobacco_ols_coefficients(spark: SparkSession, root: str, target: str = DEFAULT_TARGET,
                             predictors: Sequence[str] = DEFAULT_PREDICTORS) -> DataFrame:
    fit = ols_fit(read_table(spark, root, "tobacco_tests"), target, list(predictors))
    dof = fit["dof"]
    q = t_quantile(0.975, dof) if dof > 0 else float("nan")
    out = []
    for name, b, se in zip(fit["names"], fit["beta"], fit["se"]):
        t = float(b / se) if se > 0 else float("nan")
        p = t_two_sided_p(t, dof) if dof > 0 and not math.isnan(t) else float("nan")
        out.append((name, float(b), float(se), t, p, float(b - q * se), float(b + q * se), bool(p < 0.05)))
    schema = ("term string, estimate double, std_error double, t double, p double, ci_low double, "
              "ci_high double, significant boolean")
    return spark.createDataFrame(out, schema)


def tobacco_ols_fit_statistics(spark: SparkSession, root: str, target: str = DEFAULT_TARGET,
                               predictors: Sequence[str] = DEFAULT_PREDICTORS) -> DataFrame:
    fit = ols_fit(read_table(spark, root, "tobacco_tests"), target, list(predictors))
    n, k, ssr, sst, dof = fit["n"], fit["k"], fit["ssr"], fit["sst"], fit["dof"]
    r2 = 1.0 - ssr / sst if sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if dof > 0 else float("nan")
    f = (r2 / k) / ((1.0 - r2) / dof) if dof > 0 and r2 < 1 else float("nan")
    fp = f_upper_tail(f, k, dof)
    loglik = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if n > 0 and ssr > 0 else float("nan")
    row = (n, k, sst, sst - ssr, ssr, r2, adj, f, fp, -2 * loglik + 2 * (k + 1), -2 * loglik + (k + 1) * math.log(n))
    schema = ("n long, k int, ss_total double, ss_regression double, ss_residual double, r2 double, "
              "adj_r2 double, f double, f_p double, aic double, bic double")
    return spark.createDataFrame([row], schema)
