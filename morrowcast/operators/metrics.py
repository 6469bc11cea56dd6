"""Classification metrics computed from ``label`` and ``proba`` columns, for any grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.operators.forecasts import SERIES_CANDIDATE
from morrowcast.operators.ordered import SEGMENT, assign_segments

# Probabilities at or above this value are classified as "up", regardless of a strategy's trading threshold.
UP_THRESHOLD = 0.5

_CLIPPED_PROBA = "least(greatest(proba, 1e-15), 1 - 1e-15)"
_AGGREGATE_EXPRS = {
    "n_days": "count(*)",
    "first_date": f"min({DATE_COL})",
    "last_date": f"max({DATE_COL})",
    "n_up": "count_if(label = 1)",
    "n_down": "count_if(label = 0)",
    "tp": f"count_if(label = 1 AND proba >= {UP_THRESHOLD})",
    "fp": f"count_if(label = 0 AND proba >= {UP_THRESHOLD})",
    "tn": f"count_if(label = 0 AND proba < {UP_THRESHOLD})",
    "fn": f"count_if(label = 1 AND proba < {UP_THRESHOLD})",
    "accuracy": f"avg(double((proba >= {UP_THRESHOLD}) = (label = 1)))",
    "auc": "try_divide(sum(label * downs_below), count_if(label = 1) * count_if(label = 0))",
    "brier": "avg((proba - label) * (proba - label))",
    "log_loss": f"avg(-ln(IF(label = 1, {_CLIPPED_PROBA}, 1 - {_CLIPPED_PROBA})))",
}


def with_ranks(scored: DataFrame, keys: Sequence[str] = SERIES_CANDIDATE) -> DataFrame:
    """Add the number of up and down days in the group with a lower probability, counting ties as half.

    Groups must be bounded in size. A single sort replaces the pairwise comparison, and halves are exact in floating
    point, so mathematically equal AUCs compare equal.
    """
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY proba RANGE BETWEEN"

    def count_below(label: int) -> str:
        count = f"count_if(label = {label})"
        cumulative, tied = (
            f"{count} OVER ({window_sql} {start} AND CURRENT ROW)"
            for start in ("UNBOUNDED PRECEDING", "CURRENT ROW")
        )
        return f"{cumulative} - {tied} / 2"

    return scored.withColumns(
        to_column_map(ups_below=count_below(1), downs_below=count_below(0))
    )


def build_aggregates() -> list[Column]:
    """Return the metric aggregates for the output of :func:`with_ranks`. Spark prunes any that are unused."""
    return to_aliased_columns(**_AGGREGATE_EXPRS)


def _macro_average(up_operands: str, down_operands: str) -> str:
    """Build SQL that averages a ratio over the classes present in labels or predictions, treating 0/0 as 0."""
    n_classes = "(int(tp + fp + fn > 0) + int(tn + fp + fn > 0))"
    return f"(coalesce(try_divide({up_operands}), 0) + coalesce(try_divide({down_operands}), 0)) / {n_classes}"


def compute_metrics(
    scored: DataFrame, keys: Sequence[str] = SERIES_CANDIDATE, *extra_aggs: Column
) -> DataFrame:
    """Compute confusion counts, accuracy, macro scores, AUC, Brier score, log loss and ``extra_aggs`` per group."""
    summary = (
        with_ranks(scored, keys).groupBy(*keys).agg(*build_aggregates(), *extra_aggs)
    )
    return summary.withColumns(
        to_column_map(
            macro_precision=_macro_average("tp, tp + fp", "tn, tn + fn"),
            macro_recall=_macro_average("tp, tp + fn", "tn, tn + fp"),
            macro_f1=_macro_average(
                "2 * tp, 2 * tp + fp + fn", "2 * tn, 2 * tn + fp + fn"
            ),
        )
    )


def with_brier_skill(summary: DataFrame) -> DataFrame:
    """Add each candidate's Brier skill score against its series' majority baseline, which predicts the base rate."""
    baseline_brier = (
        f"max(IF(candidate = 'majority', brier, NULL)) OVER (PARTITION BY {SERIES_COL})"
    )
    return summary.withColumn(
        "brier_skill", expr(f"1 - try_divide(brier, {baseline_brier})")
    )


def compute_window_stability(scored: DataFrame) -> DataFrame:
    """Compute date range, row count, accuracy and AUC per refit window, plus each candidate's mean, min and max AUC."""
    keys = [*SERIES_CANDIDATE, "window_no"]
    by_candidate = Window.partitionBy(*SERIES_CANDIDATE)
    auc_stats = {
        "auc_mean": avg("auc"),
        "auc_min": F.min("auc"),
        "auc_max": F.max("auc"),
    }
    window_metrics = compute_metrics(scored, keys).select(
        *keys, "first_date", "last_date", "n_days", "accuracy", "auc"
    )
    return window_metrics.withColumns(
        {name: stat.over(by_candidate) for name, stat in auc_stats.items()}
    )


def summarize_folds(scored: DataFrame, scoring: str = "auc") -> DataFrame:
    """Compute the mean and population standard deviation of each candidate's non-null fold scores."""
    score = scoring.replace("neg_", "-")
    aggregates = to_aliased_columns(
        n_folds=f"count({score})",
        score_mean=f"avg({score})",
        score_std=f"stddev_pop({score})",
    )
    return (
        compute_metrics(scored, [*SERIES_CANDIDATE, "fold_no"])
        .groupBy(*SERIES_CANDIDATE)
        .agg(*aggregates)
    )


def _count_labels_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "proba").agg(
        *to_aliased_columns(
            n_up=_AGGREGATE_EXPRS["n_up"], n_down=_AGGREGATE_EXPRS["n_down"]
        )
    )


def compute_roc_points(
    scored: DataFrame, keys: Sequence[str] = SERIES_CANDIDATE
) -> DataFrame:
    """Compute the false and true positive rates at every distinct probability. Groups must be bounded in size."""
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY proba DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"

    def cumulative_rate(count_column: str) -> str:
        cumulative, total = (
            f"sum({count_column}) OVER ({window_sql} {end})"
            for end in ("CURRENT ROW", "UNBOUNDED FOLLOWING")
        )
        return f"try_divide({cumulative}, {total})"

    return _count_labels_by_score(scored, keys).select(
        *keys,
        *to_aliased_columns(
            threshold="proba",
            fpr=cumulative_rate("n_down"),
            tpr=cumulative_rate("n_up"),
        ),
    )


def merge_score_runs(
    runs: DataFrame, group_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial AUC aggregates (``n_up``, ``n_down``, ``wins``) of consecutive probability ranges.

    ``wins`` counts concordant pairs. Merging adds the pairs between each run and all earlier runs in ``order_by``.
    """
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = to_aliased_columns(
        n_up="sum(n_up)",
        n_down="sum(n_down)",
        wins="sum(wins + double(n_up) * coalesce(lower, 0))",
    )
    merged = (
        runs.withColumn("lower", F.sum("n_down").over(preceding_window))
        .groupBy(*group_keys)
        .agg(*totals)
    )
    return merged.withColumn("auc", expr("try_divide(wins, double(n_up) * n_down)"))


def compute_distributed_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact AUC, ``n_up`` and ``n_down`` for groups of any size.

    Rows are aggregated by distinct probability, then merged per segment and finally per group.
    """
    score_counts = _count_labels_by_score(scored, keys).withColumn(
        "wins", expr("double(n_up) * n_down / 2")
    )
    segments = merge_score_runs(
        assign_segments(score_counts, keys, ["proba"]), [*keys, SEGMENT], "proba"
    )
    return merge_score_runs(segments, keys, SEGMENT).drop("wins")


def compute_reliability_curve(
    scored: DataFrame, bins: int = 10, keys: Sequence[str] = SERIES_CANDIDATE
) -> DataFrame:
    """Compute the mean probability and observed share of up days per quantile bin; ties go to the lower bin.

    Bin edge k is the value at sorted position ``k * (n - 1) // bins``, so a row's bin follows from its rank alone.
    """
    partition_sql = f"PARTITION BY {', '.join(keys)}"
    ranked = scored.withColumns(
        to_column_map(
            lower=f"rank() OVER ({partition_sql} ORDER BY proba) - 1",
            n=f"count(*) OVER ({partition_sql})",
        )
    )
    bin_no = expr(f"IF(lower = 0, 0, int(({bins} * lower - 1) DIV (n - 1))) AS bin_no")
    return ranked.groupBy(*keys, bin_no).agg(
        *to_aliased_columns(
            n_days="count(*)", mean_proba="avg(proba)", up_share="avg(label)"
        )
    )
