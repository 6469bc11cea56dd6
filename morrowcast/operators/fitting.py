"""Distributed training of many small models: one per series, candidate, parameter set and training range.

Fits are specified as a DataFrame. Each row of ``fit_specs`` has a ``series_id``, a ``candidate``, the row ranges from
:mod:`morrowcast.operators.splits` and optionally ``params``, a JSON object that overrides the candidate's defaults.
Other columns are passed through. Each series' fit specs are cogrouped with its feature rows, so the rows are shuffled
once regardless of the number of folds and parameter sets, and fits on the same rows share one preprocessor. Within a
task, the boosted models of multiple series are trained as a batch.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.types import StructType

from morrowcast.columns import DATE_COL, FEATURES, MODELS, SERIES_COL
from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.learners.ensembles import fit_boosted, fit_boosted_batch
from morrowcast.learners.linear import Estimator
from morrowcast.learners.model import LEARNERS, Learner, Model
from morrowcast.learners.preparation import Preprocessor, fit_preprocessor
from morrowcast.learners.sample import Block, LocalSample
from morrowcast.learners.scores import SCORERS
from morrowcast.operators.groups import (
    Chunk,
    to_sorted_block,
    table_to_chunk,
    pack_features,
    apply_per_cogroup_batch,
    placed,
)
from morrowcast.operators.search import plan_trials, run_trials
from morrowcast.operators.splits import (
    RANGE_COLUMNS,
    has_both_labels,
    is_development,
    tuning_folds,
)
from morrowcast.runtime import get_task_count
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.scratch import stored
from morrowcast.sources.tables import MODEL_PARAMETER_FIELDS, to_ddl

_EPOCH_SCHEMA = "epoch int, n_holdout bigint, train_loss double, holdout_loss double, holdout_auc double, is_best boolean"
_OUTPUT_SCHEMAS = {
    "scores": "score double",
    "predictions": f"{DATE_COL} date, label double, proba double",
    "models": f"{to_ddl(MODEL_PARAMETER_FIELDS)}, n_train bigint, epochs array<struct<{_EPOCH_SCHEMA}>>",
}

_KIND = "_kind"
_SHARD = "_lane"
_MAX_SHARDS = 64

# Fit cost varies widely, so give each core many small groups across several tasks to limit skew.
_GROUPS_PER_CORE = 64
_TASKS_PER_CORE = 4

# A fitted model uses far more memory than an input row, so each fit counts as this many rows toward the batch size.
_ROWS_PER_FIT = 16
_BATCH_ROWS = 4096 * _ROWS_PER_FIT


def resolve_params(
    settings: Settings,
    candidate: str,
    params_json: str | None,
    for_ranking: bool = False,
) -> dict:
    """Merge ``params_json`` over a candidate's defaults. ``for_ranking`` skips calibration, which cannot affect AUC."""
    params = {
        **(settings.models[candidate].params if candidate in MODELS else {}),
        **json.loads(params_json or "{}"),
    }
    if for_ranking and "calibration_folds" in params:
        params["calibration_folds"] = 0
    return params


def get_full_history_ranges(timelines: DataFrame, end: str = "n_rows") -> DataFrame:
    """Return a training range over the first ``end`` rows of each timeline, if those rows contain both labels."""
    return timelines.filter(has_both_labels("0", end)).select(
        SERIES_COL, *to_aliased_columns(train_start="0", train_end=end)
    )


def _group_fits(
    indexed_specs: Sequence[tuple[int, dict]], *keys: str
) -> dict[tuple, list[tuple[int, dict]]]:
    groups = defaultdict(list)
    for index, spec in indexed_specs:
        groups[tuple(spec.get(name) for name in keys)].append((index, spec))
    return groups


def _group_identical_fits(
    spec_table: pa.Table,
) -> dict[tuple, dict[tuple, list[tuple[int, dict]]]]:
    """Group ``(row index, fit spec)`` pairs by training range and candidate, then by params."""
    groups = _group_fits(
        list(enumerate(spec_table.to_pylist())), "train_start", "train_end", "candidate"
    )
    return {
        key: _group_fits(indexed_specs, "params")
        for key, indexed_specs in groups.items()
    }


class _SeriesContext:
    """Task-local state of one series: its rows (``days``) and pre-``fitted`` estimators by range, candidate and params."""

    def __init__(
        self, days: Block, preprocessor_factory: Callable[[Block], Preprocessor]
    ) -> None:
        self.days = days
        self._prepare = preprocessor_factory
        self.fitted: dict[tuple[int, int, str], dict[tuple, Estimator]] = {}
        self._preparations: dict[tuple[int, int], Preprocessor] = {}

    def preparation(self, start: int, end: int) -> Preprocessor:
        if (start, end) not in self._preparations:
            self._preparations[start, end] = self._prepare(self.days[start:end])
        return self._preparations[start, end]

    def sample(self, start: int, end: int) -> LocalSample:
        train = self.days[start:end]
        return LocalSample(train.with_x(self.preparation(start, end).apply(train.x)))


@dataclass(frozen=True)
class Fitter:
    """Runs a DataFrame of fit specs against a feature table.

    ``lanes`` is the number of shards per series, each with its own copy of the series' rows; see :meth:`sized_for`.
    A task batches series until their rows and weighted fit count reach ``load_rows``, then trains their boosted
    models together. Add to ``learners`` to register a custom model.
    """

    settings: Settings = DEFAULT_SETTINGS
    features: Sequence[str] = FEATURES
    lanes: int = 1
    tasks_per_core: int = 1
    learners: Mapping[str, Learner] = field(default_factory=lambda: LEARNERS)
    load_rows: int = 0

    def sized_for(self, spark: SparkSession, n_series: int) -> Fitter:
        """Return a copy tuned for expensive fits that saturates the cluster even with fewer series than cores."""
        n_shards = -(-get_task_count(spark, _GROUPS_PER_CORE) // max(n_series, 1))
        return replace(
            self,
            lanes=min(n_shards, _MAX_SHARDS),
            tasks_per_core=_TASKS_PER_CORE,
            load_rows=_BATCH_ROWS,
        )

    def preparations(self, features_df: DataFrame, fit_specs: DataFrame) -> DataFrame:
        """Return one row per fit and retained feature with its clipping bounds, center and divisor."""

        def describe_preprocessors(
            spec_table: pa.Table, context: _SeriesContext
        ) -> Iterator[Chunk]:
            for spec in spec_table.to_pylist():
                yield spec | context.preparation(
                    spec["train_start"], spec["train_end"]
                ).described(self.features)

        output_ddl = "feature string, clip_low double, clip_high double, center double, divisor double"
        return self._run(
            self._days(features_df), fit_specs, describe_preprocessors, output_ddl
        )

    def scores(self, features_df: DataFrame, fit_specs: DataFrame) -> DataFrame:
        """Return each fit's ``score`` on its test rows, using the metric set in ``Validation.scoring``."""
        return self._run(
            self._days(features_df), fit_specs, self._scores, _OUTPUT_SCHEMAS["scores"]
        )

    def predictions(self, features_df: DataFrame, fit_specs: DataFrame) -> DataFrame:
        """Return one row per fit and test day with its ``label`` and ``proba``."""
        return self._run(
            self._days(features_df),
            fit_specs,
            self._predictions,
            _OUTPUT_SCHEMAS["predictions"],
            without=["params"],
        )

    def models(self, features_df: DataFrame, fit_specs: DataFrame) -> DataFrame:
        """Return each fitted model in the registry schema, with ``n_train`` and, for neural networks, ``epochs``."""
        return self._run(
            self._days(features_df), fit_specs, self._models, _OUTPUT_SCHEMAS["models"]
        )

    def several(
        self, features_df: DataFrame, **specs_by_kind: DataFrame
    ) -> list[DataFrame]:
        """Materialize the requested ``scores``, ``predictions`` and ``models`` with one shuffle of the feature rows."""
        handlers = {
            "scores": self._scores,
            "predictions": self._predictions,
            "models": self._models,
        }
        output_cols = {
            kind: StructType.fromDDL(_OUTPUT_SCHEMAS[kind]).names
            for kind in specs_by_kind
        }
        null_defaults = dict.fromkeys(
            name for names in output_cols.values() for name in names
        )

        def dispatch(spec_table: pa.Table, context: _SeriesContext) -> Iterator[Chunk]:
            for kind in pc.unique(spec_table[_KIND]).to_pylist():
                yield from (
                    null_defaults | chunk
                    for chunk in handlers[kind](
                        spec_table.filter(pc.equal(spec_table[_KIND], kind)), context
                    )
                )

        tagged_specs = (
            fit_specs.withColumn(_KIND, lit(kind))
            for kind, fit_specs in specs_by_kind.items()
        )
        all_specs = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_specs
        )
        results_df = stored(
            self._run(
                self._days(features_df),
                all_specs,
                dispatch,
                ", ".join(_OUTPUT_SCHEMAS[kind] for kind in specs_by_kind),
            ),
            "fits",
        )
        return [
            results_df.filter(col(_KIND) == kind).select(
                *fit_specs.drop(*RANGE_COLUMNS).columns, *output_cols[kind]
            )
            for kind, fit_specs in specs_by_kind.items()
        ]

    def search(
        self, features_df: DataFrame, timelines: DataFrame, candidates: Sequence[str]
    ) -> DataFrame:
        """Tune the candidates on each timeline's development folds and return one row per scored trial and fold.

        The development rows are shuffled once and persisted, so each search round shuffles only its pending fits.
        """
        fold_ranges = tuning_folds(self.settings.validation).table(timelines)
        development_df = features_df.filter(is_development(self.settings.validation))
        with placed(
            self._days(development_df), [SERIES_COL, _SHARD], self.tasks_per_core
        ) as persisted_df:

            def score_trials(pending_trials: DataFrame) -> DataFrame:
                fit_specs = pending_trials.join(fold_ranges, [SERIES_COL, "fold_no"])
                return self._run(
                    persisted_df,
                    fit_specs,
                    self._scores,
                    _OUTPUT_SCHEMAS["scores"],
                    is_placed=True,
                )

            return run_trials(
                timelines,
                [SERIES_COL],
                plan_trials(candidates, self.settings),
                score_trials,
                self.settings,
            )

    def learning_curves(
        self, features_df: DataFrame, timelines: DataFrame
    ) -> DataFrame:
        """Compute training and test scores over the development folds for increasing training set sizes.

        ``timelines`` must have a ``candidate`` column and may have ``params``. Sizes are percentages of the first
        fold's training rows, so every fold has enough rows.
        """
        return self.curve_points(self.scores(features_df, self.curve_fits(timelines)))

    def curve_fits(self, timelines: DataFrame) -> DataFrame:
        """Build the fit specs for :meth:`learning_curves`."""
        folds = tuning_folds(self.settings.validation)
        percents = ", ".join(map(str, self.settings.evaluation.curve_percents))
        model_cols = [
            name
            for name in (SERIES_COL, "candidate", "params")
            if name in timelines.columns
        ]
        return (
            timelines.select(*model_cols, folds.ranges().alias("blocks"))
            .select(
                *model_cols,
                expr("get(blocks, 0).train_end - get(blocks, 0).train_start AS most"),
                inline("blocks"),
            )
            .withColumn("size_pct", expr(f"explode(array({percents}))"))
            .withColumn("size", expr("greatest(most * size_pct DIV 100, 1)"))
            .withColumn("train_end", expr("int(train_start + size)"))
            .withColumn("in_sample", expr("explode(array(true, false))"))
            .withColumns(
                to_column_map(
                    test_start="IF(in_sample, train_start, test_start)",
                    test_end="IF(in_sample, train_end, test_end)",
                )
            )
            .drop("most")
        )

    def curve_points(self, scores_df: DataFrame) -> DataFrame:
        """Aggregate the scores of the fits from :meth:`curve_fits` into learning curves."""
        scoring = self.settings.validation.scoring
        group_keys = [SERIES_COL, "candidate", "size_pct", "n_train"]
        split_scores = to_aliased_columns(
            train="max(IF(in_sample, score, NULL))",
            test="max(IF(in_sample, NULL, score))",
        )
        agg_exprs = {
            f"{split}_{scoring}_{stat}": f"{agg_func}(IF(isnotnull(train + test), {split}, NULL))"
            for split in ("train", "test")
            for stat, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
        }
        fold_scores_df = (
            scores_df.withColumnRenamed("size", "n_train")
            .repartition(SERIES_COL)
            .groupBy(*group_keys, "fold_no")
            .agg(*split_scores)
        )
        return fold_scores_df.groupBy(*group_keys).agg(
            *to_aliased_columns(n_folds="count(train + test)", **agg_exprs)
        )

    def _scores(self, spec_table: pa.Table, context: _SeriesContext) -> Iterator[Chunk]:
        scoring = self.settings.validation.scoring
        scores = np.empty(spec_table.num_rows)
        for index, spec, model in self._fit(
            spec_table, context, for_ranking=scoring == "auc"
        ):
            test = context.days[spec["test_start"] : spec["test_end"]]
            predictions = (
                model.ranking(test.x) if scoring == "auc" else model.proba(test.x)
            )
            scores[index] = SCORERS[scoring](test.label, predictions)
        yield table_to_chunk(spec_table) | {"score": scores}

    def _predictions(
        self, spec_table: pa.Table, context: _SeriesContext
    ) -> Iterator[Chunk]:
        for _, spec, model in self._fit(spec_table, context):
            test = context.days[spec["test_start"] : spec["test_end"]]
            yield spec | {
                DATE_COL: test.day,
                "label": test.label,
                "proba": model.proba(test.x),
            }

    def _models(self, spec_table: pa.Table, context: _SeriesContext) -> Iterator[Chunk]:
        for _, spec, model in self._fit(spec_table, context):
            estimator = model.estimator
            epochs = [
                (epoch, estimator.n_holdout, *metrics, epoch == estimator.best_epoch)
                for epoch, metrics in enumerate(
                    getattr(estimator, "history", ()), start=1
                )
            ]
            n_train = spec["train_end"] - spec["train_start"]
            yield spec | model.record(self.features) | {
                "n_train": n_train,
                "epochs": epochs,
            }

    def _prepare(self, train: Block) -> Preprocessor:
        return fit_preprocessor(train.x, self.features, self.settings.preprocessing)

    def _boost_ahead(self, batch: Sequence[tuple[pa.Table, _SeriesContext]]) -> None:
        """Fit the boosted models for all series and ranges in the batch together, and cache them in each context."""
        cache_targets, training_inputs = [], []
        for spec_table, context in batch:
            for (start, end, candidate), by_params in _group_identical_fits(
                spec_table
            ).items():
                if self.learners.get(candidate) is fit_boosted:
                    param_sets = [
                        resolve_params(self.settings, candidate, params_json)
                        for (params_json,) in by_params
                    ]
                    cache_targets.append(
                        (context.fitted, (start, end, candidate), by_params)
                    )
                    training_inputs.append((context.sample(start, end), param_sets))
        for (cache, key, by_params), ensembles in zip(
            cache_targets, fit_boosted_batch(training_inputs, self.settings.seed)
        ):
            cache[key] = dict(zip(by_params, ensembles))

    def _fit(
        self, spec_table: pa.Table, context: _SeriesContext, for_ranking: bool = False
    ) -> Iterator[tuple[int, dict, Model]]:
        """Yield ``(row index, spec, model)`` per fit. Duplicates train once; a candidate's parameter sets train together."""
        for (start, end, candidate), by_params in _group_identical_fits(
            spec_table
        ).items():
            estimators = context.fitted.get((start, end, candidate))
            if estimators is None:
                param_sets = [
                    resolve_params(self.settings, candidate, params_json, for_ranking)
                    for (params_json,) in by_params
                ]
                fitted_estimators = self.learners[candidate](
                    context.sample(start, end), param_sets, self.settings.seed
                )
                estimators = dict(zip(by_params, fitted_estimators))
            for params, indexed_specs in by_params.items():
                model = Model(
                    candidate, context.preparation(start, end), estimators[params]
                )
                yield from ((index, spec, model) for index, spec in indexed_specs)

    def _days(self, features_df: DataFrame) -> DataFrame:
        """Pack the features into an array and replicate each row once per shard."""
        return pack_features(features_df, self.features, "label").withColumn(
            _SHARD, expr(f"explode(sequence(0, {self.lanes - 1}))")
        )

    def _run(
        self,
        days: DataFrame,
        fit_specs: DataFrame,
        handler: Callable[[pa.Table, _SeriesContext], Iterator[Chunk]],
        output_ddl: str,
        without: Sequence[str] = (),
        is_placed: bool = False,
    ) -> DataFrame:
        spec_cols = fit_specs.columns
        shard_keys = [
            name
            for name in ("train_start", "train_end", "candidate")
            if name in spec_cols
        ]
        sharded_specs = fit_specs.withColumn(
            _SHARD, expr(f"int(pmod(xxhash64({', '.join(shard_keys)}), {self.lanes}))")
        )
        passthrough_cols = [
            name
            for name in spec_cols
            if name not in (SERIES_COL, *RANGE_COLUMNS, *without)
        ]

        def process_batch(
            cogroups: list[tuple[pa.Table, pa.Table]],
        ) -> Iterator[Iterator[Chunk]]:
            batch = [
                (
                    spec_table,
                    _SeriesContext(to_sorted_block(feature_table), self._prepare),
                )
                for spec_table, feature_table in cogroups
            ]
            self._boost_ahead(batch)
            return (handler(spec_table, context) for spec_table, context in batch)

        execution_args = self.tasks_per_core, is_placed, self.load_rows, _ROWS_PER_FIT
        return apply_per_cogroup_batch(
            sharded_specs,
            days,
            [SERIES_COL, _SHARD],
            process_batch,
            output_ddl,
            passthrough_cols,
            *execution_args,
        ).drop(_SHARD)
