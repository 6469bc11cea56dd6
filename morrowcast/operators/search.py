"""Hyperparameter search with trials stored as DataFrame rows.

The same code tunes each series of a panel separately (``keys`` identifies the series) or one model for the whole panel
(no keys). Grid searches are scored in one step. Random search trials run in waves with median pruning: from its second
fold on, a trial continues only if its running mean is at least the median of the completed trials of earlier waves.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, from_json, inline, lit

from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.runtime import materialize
from morrowcast.settings import Settings, TuningConfig

# Round scores before comparing them, so that floating-point summation order cannot break ties between trials.
_DECIMALS = 12


class Trial(NamedTuple):
    """One configuration of a candidate model; ``params`` holds its overrides as JSON. Wave 0 is never pruned."""

    candidate: str
    trial_no: int
    wave_no: int
    params: str


def expand_grid(grid: Mapping[str, Sequence]) -> list[dict]:
    """Return the Cartesian product of the grid, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def _sample_dimension(dimension: Mapping | Sequence, uniform: float) -> Any:
    if not isinstance(dimension, Mapping):
        return dimension[int(uniform * len(dimension))]
    low, high = dimension["low"], dimension["high"]
    is_integer = isinstance(low, int) and isinstance(high, int)
    upper = high + 1 if is_integer else high
    value = (
        low * (upper / low) ** uniform
        if dimension.get("log")
        else low + (upper - low) * uniform
    )
    return min(math.floor(value) if is_integer else value, high)


def sample_search_space(
    space: Mapping[str, Mapping | Sequence], count: int, seed: int
) -> list[dict]:
    """Draw ``count`` independent samples from a space of integer, real, log-scale and categorical parameters."""
    uniforms = np.random.default_rng(seed).random((count, len(space))).tolist()
    return [
        {
            name: _sample_dimension(space[name], uniform)
            for name, uniform in zip(space, row)
        }
        for row in uniforms
    ]


def plan_trials(candidates: Sequence[str], settings: Settings) -> list[Trial]:
    """Build each candidate's trials by sampling its search space if it has one, otherwise by expanding its grid."""
    tuning, trials = settings.tuning, []
    for candidate in candidates:
        model = settings.models[candidate]
        param_sets = (
            sample_search_space(model.space, tuning.trials, settings.seed)
            if model.space
            else expand_grid(model.grid)
        )
        for trial_no, params in enumerate(param_sets):
            prunable = (
                bool(model.space)
                and tuning.pruning
                and trial_no >= tuning.startup_trials
            )
            wave_no = (
                1 + (trial_no - tuning.startup_trials) // tuning.wave_trials
                if prunable
                else 0
            )
            trials.append(Trial(candidate, trial_no, wave_no, json.dumps(params)))
    return trials


def _update_pruning_state(
    trial_log: DataFrame, keys: Sequence[str], tuning: TuningConfig
) -> DataFrame:
    """Recompute ``running_mean``, the pruning threshold ``bar`` and ``pruned``. Only the newest rows can change."""
    partition_cols = ", ".join([*keys, "candidate"])
    earlier_waves_window = f"OVER (PARTITION BY {partition_cols}, fold_no ORDER BY wave_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    can_prune = f"fold_no > 0 AND count(finished_mean) {earlier_waves_window} >= {tuning.startup_trials}"
    return (
        trial_log.repartition(*keys, "candidate")
        .withColumns(
            to_column_map(
                running_mean=f"avg(score) OVER (PARTITION BY {partition_cols}, trial_no ORDER BY fold_no)",
                stopped=f"count_if(pruned) OVER (PARTITION BY {partition_cols}, trial_no) > 0",
            )
        )
        .withColumns(to_column_map(finished_mean="IF(stopped, NULL, running_mean)"))
        .withColumns(
            to_column_map(
                bar=f"IF({can_prune}, percentile(finished_mean, 0.5) {earlier_waves_window}, NULL)"
            )
        )
        .withColumns(to_column_map(pruned="coalesce(bar > running_mean, false)"))
        .drop("stopped", "finished_mean")
    )


def run_trials(
    searches: DataFrame,
    keys: Sequence[str],
    trials: Sequence[Trial],
    score_fn: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Run the trials for every row of ``searches`` and return one row per trial and scored fold.

    ``score_fn`` takes pending rows (the keys, the trial fields and ``fold_no``) and adds a ``score`` column. Each step
    scores all searches and trials in one batch, so the number of Spark jobs does not grow with either. The first step
    covers everything that cannot be pruned: the first wave, and the first two folds of all other waves.
    """
    schema = (
        "array<struct<candidate: string, trial_no: int, wave_no: int, params: string>>"
    )
    planned = searches.select(
        *keys, inline(from_json(lit(json.dumps([t._asdict() for t in trials])), schema))
    )
    folds = list(range(settings.validation.tuning_folds))
    unprunable = planned.withColumn("fold_no", explode(lit(folds))).filter(
        "wave_no = 0 OR fold_no < 2"
    )
    initial_scores, trial_log = materialize(score_fn(unprunable)), None

    def append_to_log(scored: DataFrame) -> DataFrame:
        new_rows = scored.withColumn("pruned", lit(False))
        combined = (
            new_rows
            if trial_log is None
            else trial_log.unionByName(new_rows, allowMissingColumns=True)
        )
        return materialize(_update_pruning_state(combined, keys, settings.tuning))

    for wave in sorted({trial.wave_no for trial in trials}):
        trial_log = append_to_log(initial_scores.filter(f"wave_no = {wave}"))
        for fold in folds[2:] if wave else ():
            active = trial_log.filter(
                f"wave_no = {wave} AND fold_no = {fold - 1} AND NOT pruned"
            ).select(planned.columns)
            trial_log = append_to_log(score_fn(active.withColumn("fold_no", lit(fold))))
    return trial_log


def rank_trials(trial_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per trial with its ``state`` and the mean and standard deviation of its scores.

    ``rank_no`` 1 is the best unpruned trial. Ties go to the lowest trial number.
    """
    aggregates = to_aliased_columns(
        n_folds="count(score)",
        score_mean=f"round(avg(score), {_DECIMALS})",
        score_std=f"round(stddev_pop(score), {_DECIMALS})",
        state="IF(bool_or(pruned), 'pruned', 'complete')",
    )
    window_spec = f"PARTITION BY {', '.join([*keys, 'candidate'])} ORDER BY state, score_mean DESC, trial_no"
    trials = (
        trial_log.repartition(*keys, "candidate")
        .groupBy(*keys, *Trial._fields)
        .agg(*aggregates)
    )
    return trials.withColumn("rank_no", expr(f"row_number() OVER ({window_spec})"))
