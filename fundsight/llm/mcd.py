"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

A concentration step (C-step) recomputes a stratum's mean and covariance from the fraction of rows closest to its
current estimate (Rousseeuw and Van Driessen, 1999). Here each step is one aggregation: Spark sums the moments per shell
(a narrow bin of Mahalanobis distance), and the innermost shells are combined. No stratum is ever collected or sorted.

Each covariance is regularized by adding the identity (Boudt et al., 2020), so scale features to units of their smallest
meaningful difference. A feature that is constant in most rows then cannot make the covariance singular.
"""

from collections.abc import Callable
from functools import partial
from math import inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.llm.frames import with_arrow_columns
from fundsight.operators.dedup import deduplicate
from fundsight.operators.joins import Lookup

SUPPORT = 0.75
REWEIGHTING_QUANTILE = 0.975

_SHELLS_PER_LOG_UNIT = 16
_LOG_DET_TOLERANCE = 0.005
_SHELLS_PER_BLOCK = 16_384
_ESTIMATE_SCHEMA = "centre array<double>, whitening array<double>, log_det double"


def fit_robust_covariance(
    vectors: DataFrame, n_features: int, support: float = SUPPORT
) -> DataFrame:
    """Estimate each stratum's centre and whitening matrix from rows with ``stratum`` and a feature array ``x``.

    C-steps run from two initial estimates, the mean and the median, until all determinants converge. The estimate
    with the smaller determinant is then refitted on all rows within its ``REWEIGHTING_QUANTILE``.
    """
    support_weight_fn = partial(_support_weights, support=support)
    estimates = Lookup(_compute_initial_estimates(vectors, n_features), ["stratum"])
    while not estimates.rows.filter(F.col("gain") > _LOG_DET_TOLERANCE).isEmpty():
        estimates = Lookup(
            _refit_estimates(
                vectors, estimates, n_features, support_weight_fn, support
            ),
            ["stratum"],
        )
    best = Lookup(
        deduplicate(estimates.rows, ["stratum"], [F.round("log_det", 6), "start"]),
        ["stratum"],
    )
    inlier_weight_fn = partial(
        _cutoff_weights, limit=chi_square_quantile(REWEIGHTING_QUANTILE, n_features)
    )
    return _refit_estimates(
        vectors, best, n_features, inlier_weight_fn, REWEIGHTING_QUANTILE
    ).select("stratum", "centre", "whitening")


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from the estimate in the same row."""
    whitened = (
        " + ".join(
            f"whitening[{row * n_features + col}] * (x[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(n_features)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-square / degrees of freedom)."""
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def _compute_initial_estimates(vectors: DataFrame, n_features: int) -> DataFrame:
    """Compute mean- and median-based diagonal estimates for each stratum from per-feature histograms.

    The median estimate takes its scale from the distance to the nearer quartile, which is robust to one-sided outliers.
    """
    values = vectors.select(
        "stratum", F.posexplode("x").alias("at", "value")
    ).withColumn("value", F.rint("value"))
    aggregates = to_aliased_columns(
        mean="sum(value * count) / sum(count)",
        square="sum(value * value * count) / sum(count)",
        q="percentile(value, array(0.25, 0.5, 0.75), count)",
    )
    robust_scale = f"least(q[2] - q[1], q[1] - q[0]) / {NormalDist().inv_cdf(0.75)}"
    initializations = [
        ("'mean'", "mean", "square - mean * mean"),
        ("'median'", "q[1]", f"pow({robust_scale}, 2)"),
    ]
    whitening_row = f"transform(sequence(0, {n_features - 1}), other -> IF(other = at, 1 / sqrt(1 + variance), 0))"
    return (
        values.groupBy("stratum", "at", "value")
        .count()
        .groupBy("stratum", "at")
        .agg(*aggregates)
        .selectExpr(
            "stratum",
            "at",
            explode_records(
                dict(zip(("start", "centre", "variance"), init))
                for init in initializations
            ),
        )
        .groupBy("stratum", "start")
        .agg(
            *to_aliased_columns(
                axes=f"sort_array(collect_list(struct(at, centre, {whitening_row} AS whitening)))"
            )
        )
        .selectExpr(
            "stratum", "start", "axes.centre", "flatten(axes.whitening) AS whitening"
        )
        .withColumns(dict.fromkeys(("log_det", "gain"), F.lit(inf)))
    )


def _refit_estimates(
    vectors: DataFrame,
    estimates: Lookup,
    n_features: int,
    weigh: Callable,
    coverage: float,
) -> DataFrame:
    """Refit on the shells selected by ``weigh``, tracking the lowest log-determinant so far and its decrease."""
    deviations = [f"(x[{i}] - centre[{i}])" for i in range(n_features)]
    products = (
        f"{deviations[row]} * {deviations[col]}"
        for row, col in zip(*np.tril_indices(n_features), strict=True)
    )
    moments = ", ".join(f"sum({term})" for term in ("1D", *deviations, *products))
    group_keys = ["stratum", "start", "centre", "log_det"]
    shells = (
        estimates.join_to(vectors)
        .groupBy(
            *group_keys,
            F.floor(F.log1p(squared_distance(n_features)) * _SHELLS_PER_LOG_UNIT).alias(
                "shell"
            ),
        )
        .agg(F.expr(f"array({moments})").alias("moments"))
        .groupBy(*group_keys)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.array_prepend("moments", F.col("shell").cast("double"))
                )
            ).alias("shells")
        )
        .withColumnRenamed("log_det", "before")
    )
    cutoff = chi_square_quantile(coverage, n_features)
    consistency = coverage / _wilson_hilferty_distribution(n_features + 2).cdf(
        (cutoff / (n_features + 2)) ** (1 / 3)
    )
    solve = partial(_solve_estimates, weigh=weigh, consistency=consistency)
    refitted = with_arrow_columns(
        shells, ["shells", "centre"], _ESTIMATE_SCHEMA, solve, _SHELLS_PER_BLOCK
    )
    convergence_columns = {
        "gain": F.col("before") - F.col("log_det"),
        "log_det": F.least("before", "log_det"),
    }
    return refitted.withColumns(convergence_columns).drop("shells", "before")


def _solve_estimates(
    shell_lists: pa.Array, centres: pa.Array, weigh: Callable, consistency: float
) -> list[list]:
    estimates = []
    for shell_list, centre in zip(
        shell_lists.to_pylist(), centres.to_pylist(), strict=True
    ):
        shells = np.array(shell_list)
        n_features = len(centre)
        totals = weigh(shells[:, 0], shells[:, 1]) @ shells[:, 1:]
        shift = totals[1 : 1 + n_features] / totals[0]
        second_moments = np.zeros((n_features, n_features))
        second_moments[np.tril_indices(n_features)] = (
            totals[1 + n_features :] / totals[0]
        )
        # The Cholesky factorization reads only the lower triangle.
        factor = np.linalg.cholesky(
            consistency * (second_moments - np.outer(shift, shift)) + np.eye(n_features)
        )
        estimates.append(
            (
                centre + shift,
                np.linalg.inv(factor).ravel(),
                2 * np.log(factor.diagonal()).sum(),
            )
        )
    return [list(values) for values in zip(*estimates, strict=True)]


def _support_weights(_: np.ndarray, counts: np.ndarray, support: float) -> np.ndarray:
    """Return weights selecting the innermost ``support`` fraction of rows, with the boundary shell partly weighted."""
    return ((np.ceil(support * counts.sum()) - np.cumsum(counts)) / counts + 1).clip(
        0, 1
    )


def _cutoff_weights(shells: np.ndarray, _: np.ndarray, limit: float) -> np.ndarray:
    return (shells <= max(np.log1p(limit) * _SHELLS_PER_LOG_UNIT, shells[0])).astype(
        float
    )
