"""Minimum-covariance-determinant estimates for many groups at once (Rousseeuw and Van Driessen, 1999).

A concentration step computes each row's distance from its group's estimate and refits on the closest
rows, which never increases the determinant. Tasks pre-aggregate the moments into narrow distance bands,
so the fitting task receives only a few hundred sums per group, regardless of group size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import cache
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    first,
    floor,
    hypot,
    lit,
    percentile,
    posexplode,
    rint,
    when,
)

from changelake.llm.execution import join_lookup, prepare_workers
from changelake.scratch import materialize

_ESTIMATE_SCHEMA = "group string, mean array<double>, whitening array<double>, log_determinant double, gain double"
_BANDS_PER_LOG_UNIT = 24
_NORMAL_IQR = 1.349


@cache
def chi_squared_cdf(value: float, dimensions: int) -> float:
    """Return the chi-squared CDF with ``dimensions`` degrees of freedom. Valid for positive values up to 500."""
    powers = (dimensions / 2 + term for term in range(500))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Return the inverse of :func:`chi_squared_cdf`, to three decimal places."""
    return (
        bisect_left(
            range(500_000),
            probability,
            lo=1,
            key=lambda value: chi_squared_cdf(value / 1000, dimensions),
        )
        / 1000
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``. Requires the ``mean`` and ``whitening`` columns."""
    whitened = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - mean[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def fit_robust_covariance(
    df: DataFrame,
    min_stddevs: Sequence[float],
    min_rows: int,
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate the ``mean`` and ``whitening`` matrix of ``vector`` for each ``group`` with at least ``min_rows``.

    Estimates use the most concentrated ``support`` fraction of the group, with a consistency correction for
    normal data. The squares of ``min_stddevs`` are added to the variances to regularize near-constant features.
    Iteration starts from the medians and quartiles, and stops when no determinant decreases by 1%.
    """
    prepare_workers(df.sparkSession)
    dimensions = len(min_stddevs)
    factors = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    products = (
        f"sum({factors[i]} * {factors[j]})"
        for i, j in zip(*np.tril_indices(len(factors)), strict=True)
    )
    agg_exprs = [
        expr(f"array({', '.join(products)}) as moments"),
        first("log_determinant").alias("log_determinant"),
    ]
    band = floor(
        _BANDS_PER_LOG_UNIT * F.log(squared_mahalanobis_distance(dimensions) + 0.01)
    ).alias("band")

    def refit_group(bands: pa.Table) -> pa.Table:
        return _concentration_step(min_stddevs, support, bands)

    estimates = materialize(_initial_estimates(df, min_stddevs, min_rows))
    for _ in range(max_steps):
        bands = (
            join_lookup(df, estimates, "group").groupBy("group", band).agg(*agg_exprs)
        )
        estimates = materialize(
            bands.groupBy("group").applyInArrow(refit_group, _ESTIMATE_SCHEMA)
        )
        if estimates.where("gain > 0.01").isEmpty():
            break
    return estimates.select("group", "mean", "whitening")


def _initial_estimates(
    df: DataFrame, min_stddevs: Sequence[float], min_rows: int
) -> DataFrame:
    """Initialize from histogram medians and quartiles. A feature's bin width is a quarter of its minimum stddev."""
    indices = range(len(min_stddevs))
    rounded = array(
        [
            rint(col("vector")[i] * 4 / min_std) * min_std / 4
            for i, min_std in enumerate(min_stddevs)
        ]
    )
    binned = df.select("group", posexplode(rounded).alias("place", "value"))
    bins = binned.groupBy(binned.columns).count()
    values = [when(col("place") == i, col("value")) for i in indices]
    quartiles = [percentile(value, [0.25, 0.5, 0.75], col("count")) for value in values]
    stddevs = [
        hypot((q[2] - q[0]) / _NORMAL_IQR, min_std)
        for q, min_std in zip(quartiles, min_stddevs)
    ]
    estimates = bins.groupBy("group").agg(
        (F.sum("count") / len(indices)).alias("rows"),
        array([q[1] for q in quartiles]).alias("mean"),
        array(
            [1 / stddevs[i] if i == j else lit(0.0) for i in indices for j in indices]
        ).alias("whitening"),
        lit(float("inf")).alias("log_determinant"),
    )
    return estimates.where(col("rows") >= min_rows)


def _concentration_step(
    min_stddevs: Sequence[float], support: float, bands: pa.Table
) -> pa.Table:
    """Refit a group's estimate on its closest rows. The band containing the cutoff gets a fractional weight."""
    bands = bands.sort_by("band")
    dimensions = len(min_stddevs)
    band_moments = np.array(bands["moments"].to_pylist())
    counts = band_moments[:, 0]
    band_weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.tril_indices(dimensions + 1)] = (
        band_weights @ band_moments / (band_weights @ counts)
    )
    moments += np.tril(moments, -1).T

    mean = moments[0, 1:]
    consistency = support / chi_squared_cdf(
        chi_squared_quantile(support, dimensions), dimensions + 2
    )
    covariance = consistency * (moments[1:, 1:] - np.outer(mean, mean)) + np.diag(
        np.square(min_stddevs)
    )
    log_determinant = np.linalg.slogdet(covariance).logabsdet
    estimate = {
        "group": bands["group"][0].as_py(),
        "mean": mean,
        "whitening": np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
        "log_determinant": log_determinant,
        "gain": bands["log_determinant"][0].as_py() - log_determinant,
    }
    return pa.Table.from_pylist([estimate])
