"""``pyspark.ml`` integration: feature and preprocessing stages, and walk-forward validation for any pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from morrowcast.columns import FEATURES, SERIES_DATE_KEY
from morrowcast.learners.preparation import Preprocessor
from morrowcast.operators.features import with_features
from morrowcast.operators.panel import Panel, calendar_folds, whole_calendar
from morrowcast.operators.panel_fitting import prepared_samples
from morrowcast.operators.splits import SplitSpec
from morrowcast.runtime import run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings


def _build_input_expressions(
    preprocessor: Preprocessor, feature_exprs: Sequence[str]
) -> list[str]:
    """Build a SQL expression that clips and scales each selected feature, given SQL for the raw features."""
    constants = (
        preprocessor.low,
        preprocessor.high,
        preprocessor.center,
        preprocessor.divisor,
    )
    literals = ([f"double('{value}')" for value in values] for values in constants)
    return [
        f"(least(greatest({feature_exprs[index]}, {low}), {high}) - {center}) / {divisor}"
        for index, low, high, center, divisor in zip(preprocessor.kept, *literals)
    ]


class FeatureBuilder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds the 27 features to a price history with events."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset).select(
            *dict.fromkeys([*dataset.columns, *FEATURES])
        )


class InputPreparer(Estimator):
    """A pipeline stage that fits feature selection, clipping and scaling on labelled rows and outputs ``features``.

    The fitted model contains only built-in stages, so a saved pipeline loads without this library.
    """

    def __init__(
        self, settings: Settings = DEFAULT_SETTINGS, features: Sequence[str] = FEATURES
    ) -> None:
        super().__init__()
        self._settings = settings
        self._features = features

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        full_fold = whole_calendar(dataset)
        preprocessor = prepared_samples(
            Panel(dataset, [full_fold], self._settings, self._features)
        )[0].preparation
        input_names = [f"input_{self._features[index]}" for index in preprocessor.kept]
        select_list = ", ".join(
            f"{sql} AS {name}"
            for sql, name in zip(
                _build_input_expressions(preprocessor, self._features), input_names
            )
        )
        scaler = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        return PipelineModel(
            [scaler, VectorAssembler(inputCols=input_names, outputCol="features")]
        )


def walk_forward(df: DataFrame, estimator: Estimator, splits: SplitSpec) -> DataFrame:
    """Refit a ``pyspark.ml`` classifier or pipeline for each calendar fold and predict that fold's test period."""

    def fit_and_predict(fold: Fold) -> DataFrame:
        scored = (
            estimator.copy()
            .fit(df.filter(fold.trains_on()))
            .transform(df.filter(fold.tests()))
        )
        proba = vector_to_array(col("probability"))[1].alias("proba")
        return scored.select(
            *SERIES_DATE_KEY, lit(fold.number).alias(splits.number), "label", proba
        )

    folds = [fold for fold in calendar_folds(df, splits) if fold.has_both_labels]
    empty_df = df.select(
        *SERIES_DATE_KEY, lit(0).alias(splits.number), "label", lit(0.0).alias("proba")
    ).limit(0)
    forecasts = run_concurrently(
        df.sparkSession, *(partial(fit_and_predict, fold) for fold in folds)
    )
    return reduce(DataFrame.unionByName, forecasts, empty_df)
