"""Test helpers for computing reference results and comparing results regardless of row order."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from morrowcast.columns import FEATURES
from morrowcast.learners.model import LEARNERS
from morrowcast.learners.preparation import fit_preprocessor
from morrowcast.learners.sample import Block, LocalSample
from morrowcast.sources.tables import TABLE_SCHEMAS
from tests.made_up import SMALL_MODEL_SETTINGS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``, each a Parquet file or directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Parquet statistics exclude NaN, and DuckDB would otherwise rely on them to skip comparisons.
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        return pa.table(connection.sql(sql))


def fit_and_predict(
    candidate: str, params: dict, train: pd.DataFrame, test: pd.DataFrame
) -> np.ndarray:
    """Fit a small model on ``train`` without Spark and return its predicted probabilities for ``test``."""
    x_train, x_test = (
        np.ascontiguousarray(pdf[list(FEATURES)]) for pdf in (train, test)
    )
    preprocessor = fit_preprocessor(
        x_train, FEATURES, SMALL_MODEL_SETTINGS.preprocessing
    )
    epoch_days = np.array(train.trade_date, "datetime64[D]").astype(int)
    sample = LocalSample(
        Block(epoch_days, train.label.to_numpy(), preprocessor.apply(x_train))
    )
    (estimator,) = LEARNERS[candidate](
        sample,
        [SMALL_MODEL_SETTINGS.models[candidate].params | params],
        SMALL_MODEL_SETTINGS.seed,
    )
    return estimator.proba(preprocessor.apply(x_test))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan has a node that requires Python workers."""
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def _to_arrow(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_rows_equal(
    actual: DataFrame | pd.DataFrame | pa.Table,
    expected: DataFrame | pd.DataFrame | pa.Table,
    rtol: float = 1e-9,
    atol: float = 1e-10,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats match within a tolerance; null is distinct from NaN."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            actual_values, expected_values = (
                table[name].cast(pa.float64()).to_numpy()
                for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
