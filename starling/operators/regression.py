"""Least squares and elastic net from aggregated moments, globally or per group.

The fit only needs means, population covariances and the label's variance,
which Spark computes with its numerically stable central-moment aggregates,
merged map-side.  No group is ever collected into one task: a group holding
a third of all rows costs the same as any other, since only its moments
(a few numbers per feature pair) travel.

The objective is the standardised elastic net (the one MLlib minimises with
``standardization=True``)::

    mean((y - a - sum_j b_j x_j)^2) / (2 sy^2)
        + (reg / sy) * (mix * sum_j |w_j| + (1 - mix) / 2 * sum_j w_j^2),   w_j = b_j s_j / sy

with ``s_j`` and ``sy`` population deviations.  In standardised space it is
``1/2 w'Gw - c'w + l1 |w|_1 + l2/2 |w|^2`` (``G`` the feature correlations,
``c`` the feature-label correlations), solved by cyclic coordinate descent.
A constant feature gets coefficient 0; a constant label gives all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pair_name(j: int, k: int) -> str:
    return f"_cov_{j}_{k}"


def moment_columns(features: Sequence[str], label: str) -> list[Column]:
    """Aggregates: row count, means, feature covariances, feature-label covariances, label variance."""
    cols = [F.count(F.lit(1)).alias("_n"), F.avg(label).alias("_mean_y"), F.var_pop(label).alias("_var_y")]
    for j, f in enumerate(features):
        cols.append(F.avg(f).alias(f"_mean_{j}"))
        cols.append(F.covar_pop(f, label).alias(f"_cov_{j}_y"))
        for k in range(j, len(features)):
            cols.append(F.covar_pop(f, features[k]).alias(_pair_name(j, k)))
    return cols


def solve_standardized(G: np.ndarray, c: np.ndarray, l1: float, l2: float, tol: float = 1e-13, max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise ``1/2 w'Gw - c'w + l1 |w|_1 + l2/2 |w|^2``.

    Without a penalty this is a least-squares solution; with one it is found by
    coordinate descent, and an unfinished descent is an error.
    """
    if l1 == 0 and l2 == 0:
        return np.linalg.lstsq(G, c, rcond=None)[0]
    k = len(c)
    w = np.zeros(k)
    active = np.array([G[j, j] > 0 for j in range(k)])
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if not active[j]:
                continue
            z = c[j] - G[j] @ w + G[j, j] * w[j]
            new = np.sign(z) * max(abs(z) - l1, 0.0) / (G[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol:
            return w
    raise ArithmeticError(f"coordinate descent did not converge in {max_sweeps} sweeps")


def coefficients_from_moments(row: dict, k: int, reg: float, mix: float) -> tuple[float, np.ndarray]:
    """``(intercept, coefficients)`` in original units from one row of :func:`moment_columns`."""
    mean_y = row["_mean_y"]
    var_y = row["_var_y"] or 0.0
    means = np.array([row[f"_mean_{j}"] for j in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for j in range(k):
        for i in range(j, k):
            cov[j, i] = cov[i, j] = row[_pair_name(j, i)] or 0.0
    cov_y = np.array([row[f"_cov_{j}_y"] or 0.0 for j in range(k)], dtype=float)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    sy = float(np.sqrt(max(var_y, 0.0)))
    b = np.zeros(k)
    if sy > 0:
        live = sd > 0
        if live.any():
            s = sd[live]
            G = cov[np.ix_(live, live)] / np.outer(s, s)
            c = cov_y[live] / (s * sy)
            w = solve_standardized(G, c, reg * mix / sy, reg * (1.0 - mix) / sy)
            b[live] = w * sy / s
    intercept = float(mean_y - b @ means) if mean_y is not None else None
    return intercept, b


def fit_elastic_net(
    df: DataFrame, features: Sequence[str], label: str, reg: float, mix: float
) -> tuple[float, list[float], int]:
    """Global fit: ``(intercept, coefficients, n_rows)``.

    One aggregation pass; only the fixed-size moment row reaches the driver.
    Rows with a NULL feature or label are left out.
    """
    features = list(features)
    clean = df.where(F.col(label).isNotNull())
    for f in features:
        clean = clean.where(F.col(f).isNotNull())
    row = clean.agg(*moment_columns(features, label)).first().asDict()
    if row["_n"] == 0:
        return None, [0.0] * len(features), 0
    intercept, b = coefficients_from_moments(row, len(features), reg, mix)
    return intercept, [float(x) for x in b], int(row["_n"])


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> tuple[float, list[float], int]:
    """Unpenalised least squares with intercept (elastic net with zero penalty)."""
    return fit_elastic_net(df, features, label, 0.0, 0.0)


def linear_prediction(intercept: float, coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """The fitted value of each row; null if the fit had no rows."""
    pred = F.lit(intercept).cast("double")
    for b, f in zip(coefficients, features):
        pred = pred + F.lit(float(b)) * F.col(f)
    return pred


def regression_metrics(df: DataFrame, label: str, prediction: str | Column) -> DataFrame:
    """One row: ``n_rows, rmse, mse, mae, r2`` (r2 NULL when the label is constant)."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    e = F.col(label) - p
    figures = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(label).alias("_var"),
    )
    sst = F.col("_var") * F.col("n_rows")
    return figures.select(
        "n_rows",
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


GROUP_FIT_SCHEMA_FIELDS = [
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
]


def fit_elastic_net_by_group(
    df: DataFrame, group: str, features: Sequence[str], label: str, reg: float, mix: float
) -> DataFrame:
    """One fit per ``group``: ``(group, intercept, coefficients, n_train)``.

    Moments are aggregated per group in Spark (partial aggregation), then each
    moment row -- fixed width, independent of the group's size -- is solved
    in an Arrow batch with ``mapInPandas``.
    """
    features = list(features)
    k = len(features)
    clean = df.where(F.col(label).isNotNull())
    for f in features:
        clean = clean.where(F.col(f).isNotNull())
    moments = clean.groupBy(group).agg(*moment_columns(features, label))
    key_type = moments.schema[group].dataType
    schema = T.StructType([T.StructField(group, key_type)] + GROUP_FIT_SCHEMA_FIELDS)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                row = {key: (None if isinstance(v, float) and np.isnan(v) else v) for key, v in row.items()}
                intercept, b = coefficients_from_moments(row, k, reg, mix)
                out.append((row[group], intercept, [float(x) for x in b], int(row["_n"])))
            yield pd.DataFrame(out, columns=[group, "intercept", "coefficients", "n_train"])

    return moments.mapInPandas(solve, schema)


def grouped_prediction(features: Sequence[str], coefficients: str = "coefficients", intercept: str = "intercept") -> Column:
    """``intercept + sum_j coefficients[j] * feature_j`` for per-group fits joined to rows."""
    pred = F.col(intercept)
    for j, f in enumerate(features):
        pred = pred + F.col(coefficients).getItem(j) * F.col(f)
    return pred
