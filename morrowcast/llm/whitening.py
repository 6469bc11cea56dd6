"""PCA whitening of embeddings, computed once per distinct vector.

Vectors are deduplicated first, and the covariance is weighted either by their duplicate counts or uniformly. Each
distinct vector is then whitened once, and the result is joined back to the original rows. Only the sums and the
covariance are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, try_add, try_multiply, zip_with

from morrowcast.functions.expressions import evaluate_once
from morrowcast.llm import vectors
from morrowcast.llm.frames import map_arrow_batches
from morrowcast.operators.groups import to_list_array
from morrowcast.sources.scratch import ScratchSpace

# Variances below this fraction of the largest variance are treated as rounding noise.
_ZERO_VARIANCE_TOLERANCE = 1e-11
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA fit: the vector count ``n``, the component ``sums``, the retained ``axes`` as columns and their ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, weighted_df: DataFrame, width: int, n_components: int
    ) -> WhiteningModel:
        """Fit the model on rows with an integer ``vector`` and its ``weight``."""
        n, sums = vectors.compute_component_sums(weighted_df, width)
        covariance = vectors.compute_covariance(weighted_df, n, sums)
        variances, axes = vectors.compute_principal_axes(covariance)
        n_retained = min(
            n_components,
            np.count_nonzero(variances > _ZERO_VARIANCE_TOLERANCE * variances[0]),
        )
        return cls(
            n,
            sums,
            axes[:, :n_retained],
            variances[:n_retained],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (
            vectors.center_matrix(matrix, self.n, self.sums)
            @ self.axes
            / np.sqrt(self.variances)
        )

    def deviation(self, vector: Column | str) -> Column:
        """Return the sum of ``(n * vector - sums) ** 2``, a scaled squared distance from the mean, as an exact decimal.

        The sum is expanded around the mean's integer part, so that only three terms need more than 64 bits. It overflows
        to null for a vector about three billion quantisation steps or more from the mean.
        """

        def long_array_literal(values: np.ndarray) -> Column:
            return expr(f"array({', '.join(f'{value}L' for value in values)})")

        def inner_product(left: Column, right: Column) -> Column:
            return aggregate(
                zip_with(left, right, try_multiply), expr("0L"), try_add
            ).cast(_WIDE_DECIMAL_TYPE)

        mean_floor, remainder = np.divmod(self.sums, max(self.n, 1))
        n = expr(f"{self.n}BD")
        constant = expr(f"{sum(value * value for value in remainder.tolist())}BD")
        return evaluate_once(
            zip_with(
                vector, long_array_literal(mean_floor), lambda value, mean: value - mean
            ),
            lambda centered: (
                n * inner_product(centered, centered)
                - 2 * inner_product(centered, long_array_literal(remainder))
            )
            * n
            + constant,
        )


class WhiteningResult(NamedTuple):
    """Whitening output. ``identity_error`` is the maximum absolute difference of its covariance from the identity."""

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def _compute_identity_error(whitened_df: DataFrame, width: int) -> float:
    if not width:
        return 0.0
    weighted_df = whitened_df.selectExpr("weight", "whitened AS vector")
    return float(
        np.abs(
            vectors.compute_covariance(
                weighted_df, *vectors.compute_component_sums(weighted_df, width)
            )
            - np.eye(width)
        ).max()
    )


def whiten(
    embeddings_df: DataFrame,
    n_components: int = 8,
    grid: vectors.FixedPoint = vectors.FixedPoint(1024),
    count_duplicates: bool = True,
    scratch: ScratchSpace | None = None,
) -> WhiteningResult:
    """Return each valid row's ``vec_id``, its first ``n_components`` as the array ``whitened``, and its ``deviation``.

    Vectors that are equal after quantisation to ``grid`` are duplicates. With ``count_duplicates``, each contributes to
    the fit; otherwise each distinct vector counts once, so that repeated boilerplate cannot bias the principal axes.

    Rows whose vector is null or has a null or non-finite component are dropped. Duplicate rows and null ids are
    preserved, and other columns are ignored. Zero-variance directions cannot be whitened and are omitted, so fewer than
    two distinct vectors give empty arrays. Empty input gives an empty result. The result reads from an intermediate
    table of per-vector results, which has the lifetime of ``scratch`` if given, or else of the application.
    """
    spark = embeddings_df.sparkSession
    prepared_df, width = vectors.prepare_vectors(embeddings_df)
    quantized_df = prepared_df.withColumn("vector", grid.of("vector"))
    with ScratchSpace(spark, "whitening") as temp_scratch:
        weight = col("copies") if count_duplicates else expr("1L")
        distinct_df = vectors.deduplicate_vectors(
            quantized_df, temp_scratch
        ).withColumn("weight", weight)
        model = WhiteningModel.fit(distinct_df, width, n_components)

        def whiten_batch(batch: pa.RecordBatch) -> tuple:
            whitened = to_list_array(model.apply(vectors.to_matrix(batch["vector"])))
            return batch["digest"], batch["weight"], whitened, batch["deviation"]

        deviations_df = distinct_df.select(
            "digest", "weight", "vector", model.deviation("vector").alias("deviation")
        )
        schema = f"digest {dict(distinct_df.dtypes)['digest']}, weight long, whitened array<double>, deviation {_WIDE_DECIMAL_TYPE}"
        results_df = (scratch or ScratchSpace(spark, "whitened")).store(
            map_arrow_batches(deviations_df, whiten_batch, schema)
        )
    whitened_df = vectors.join_results_by_digest(
        quantized_df, results_df.drop("weight")
    )
    return WhiteningResult(
        whitened_df, model, _compute_identity_error(results_df, len(model.variances))
    )
