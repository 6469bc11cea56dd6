"""Tail probabilities of test statistics, computed on aggregated data with one row per test.

Spark SQL has no special functions, so the closed forms call the Commons Math library that ships with Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, pandas_udf, when

_TESTS_PER_STEP = 128


def _call_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method = qualified_name.split(".")
    double_args = [arg.cast("double") for arg in args]
    return java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    ).cast("double")


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(X >= statistic) for a chi-squared X."""
    return when(
        statistic >= 0,
        _call_special_function(
            "Gamma.regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
        ),
    )


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return when(z.isNotNull(), _call_special_function("Erf.erfc", F.abs(z) / 2**0.5))


def binomial_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact P(X >= successes) for X ~ Binomial(trials, rate)."""
    tail = _call_special_function(
        "Beta.regularizedBeta", rate, successes, trials - successes + 1
    )
    return when((successes == 0) | (rate >= 1), 1.0).otherwise(tail)


def _fraction_of_paths_outside_band(gaps: np.ndarray, m: int, n: int) -> np.ndarray:
    """For each gap, return the fraction of lattice paths to (m, n) that reach ``|i * n - j * m| >= gap``.

    ``m`` is the smaller sample size and ``n`` the larger. Counting the paths that leave the band, rather than those
    that stay inside, sums only positive terms and so keeps tiny probabilities accurate.
    """
    scaled_j = np.arange(n + 1) * m
    gaps = gaps[:, None]
    total_paths = np.ones(n + 1)
    outside_paths = np.where(scaled_j >= gaps, total_paths, 0.0)
    for i in range(1, m + 1):
        deviation = scaled_j - i * n
        outside_paths = np.cumsum(
            np.where(-deviation >= gaps, total_paths, outside_paths), axis=1
        )
        total_paths = np.cumsum(total_paths)
        outside_paths = (
            np.where(deviation >= gaps, total_paths, outside_paths) / total_paths[-1]
        )
        total_paths /= total_paths[-1]
    return np.minimum(outside_paths[:, -1], 1.0)


def _kolmogorov_smirnov_udf(
    gap: pd.Series, first: pd.Series, second: pd.Series
) -> pd.Series:
    p_values = pd.Series(np.nan, index=gap.index)
    for sample_sizes, group_gaps in gap.dropna().groupby([first, second]):
        unique_gaps, inverse_indices = np.unique(group_gaps, return_inverse=True)
        batches = np.array_split(unique_gaps, 1 + len(unique_gaps) // _TESTS_PER_STEP)
        fractions = [
            _fraction_of_paths_outside_band(
                batch, int(min(sample_sizes)), int(max(sample_sizes))
            )
            for batch in batches
        ]
        p_values[group_gaps.index] = np.concatenate(fractions)[inverse_indices]
    return p_values


def kolmogorov_smirnov_tail(
    gap: Column, first_size: Column, second_size: Column
) -> Column:
    """Return the exact two-sided, two-sample p-value (Hodges 1958). ``gap`` is the statistic times both sample sizes."""
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it wherever its result is referenced.
    return pandas_udf(_kolmogorov_smirnov_udf, "double").asNondeterministic()(
        gap, first_size, second_size
    )
