"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from reelmood.learning.training import TrainingSet
from reelmood.plans import sql_fragments as sql


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def build_feature_table(data_dir: str, statement: str) -> pd.DataFrame:
    weights_pdf = run_sql(data_dir, statement).to_pandas()
    return weights_pdf.pivot_table("weight", ["split", "id"], "term", fill_value=0.0)


def select_feature_rows(table: pd.DataFrame, split: str, ids) -> np.ndarray:
    return table.loc[split].reindex(ids, fill_value=0.0).to_numpy()


def build_weights_sql(docs_sql: str, ctes: dict[str, str]) -> str:
    final_select = "SELECT split, id, term, weight FROM weights JOIN docs USING (k)"
    return sql.build_query(final_select, docs=docs_sql, **ctes)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_cols = [field.name for field in actual.schema if _is_float_type(field.type)]
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_cols), _sort_rows(expected, float_cols)
    ):
        assert actual_row[0] == expected_row[0]
        assert actual_row[1].shape == expected_row[1].shape, actual_row[0]
        assert np.allclose(
            actual_row[1], expected_row[1], rtol=1e-6, atol=1e-9, equal_nan=True
        ), actual_row[0]


def _is_float_type(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _sort_rows(table: pa.Table, float_cols: list[str]) -> list[tuple[str, np.ndarray]]:
    def split_row(row: dict) -> tuple[str, np.ndarray]:
        float_values = [
            np.array(row.pop(name), dtype=float, ndmin=1) for name in float_cols
        ]
        exact_values = [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        ]
        return repr(exact_values), np.concatenate([[], *float_values])

    return sorted(map(split_row, table.to_pylist()), key=lambda row: row[0])


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for the ``job`` of every selected test that uses the calling fixture.

    On small tables a job mostly waits for Spark's scheduler, so several can run concurrently.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fraction_more_similar(vectors: pd.Series, word: str, other: str) -> float:
    """Return the fraction of words closer to ``word`` than ``other`` is, by cosine similarity."""
    matrix = np.stack(vectors.tolist())
    similarities = (
        matrix @ vectors[word] / np.maximum(np.linalg.norm(matrix, axis=1), 1e-30)
    )
    return (similarities > similarities[vectors.index.get_loc(other)]).mean()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def generate_classification_data(
    num_rows: int = 150, num_features: int = 12
) -> tuple[np.ndarray, np.ndarray]:
    """Generate sparse, imbalanced data with a zero row, a duplicate row and a zero column."""
    rng = np.random.default_rng(num_rows + num_features)
    x = rng.random((num_rows, num_features)) * (
        rng.random((num_rows, num_features)) < 0.4
    )
    x[0], x[2], x[:, -1] = 0, x[1], 0
    return x, (
        rng.random(num_rows) < sigmoid(8 * x[:, 0] - 8 * x[:, 1] + 3 * x[:, 2])
    ).astype(int)


def create_features_df(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, sparse: bool
) -> DataFrame:
    """Create ``id, sentiment, fold, features`` rows; row ``n`` has id ``n`` and fold ``n % 3``."""
    features_type = (
        "struct<indices: array<int>, values: array<double>>"
        if sparse
        else "array<double>"
    )
    rows = [
        (
            (
                n,
                int(y[n]),
                n % 3,
                (np.flatnonzero(row).tolist(), row[row != 0].tolist()),
            )
            if sparse
            else (n, int(y[n]), n % 3, row.tolist())
        )
        for n, row in enumerate(x)
    ]
    return spark.createDataFrame(
        rows, f"id int, sentiment int, fold int, features {features_type}"
    )


def create_training_set(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, sparse: bool
) -> TrainingSet:
    return TrainingSet(create_features_df(spark, x, y, sparse), x.shape[1])


def fit_logistic_regression(
    x: np.ndarray,
    y: np.ndarray,
    c: float | np.ndarray,
    intercept_penalised: bool = True,
) -> np.ndarray:
    """Fit L2 logistic regression with Newton's method; the last weight is the intercept."""
    x = add_intercept_column(x)
    weights = np.zeros(x.shape[1])
    penalty_mask = np.append(np.ones(x.shape[1] - 1), intercept_penalised)
    for _ in range(25):
        probs = sigmoid(x @ weights)
        hessian = np.diag(penalty_mask) + (x.T * (c * probs * (1 - probs))) @ x
        weights -= np.linalg.solve(
            hessian, penalty_mask * weights + (c * (probs - y)) @ x
        )
    return weights


def compute_logistic_scores(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, c, **options
) -> np.ndarray:
    return sigmoid(
        add_intercept_column(x_test) @ fit_logistic_regression(x, y, c, **options)
    )


def compute_squared_hinge_margins(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, c: float
) -> np.ndarray:
    x, signs, weights = add_intercept_column(x), 2 * y - 1, np.zeros(x.shape[1] + 1)
    for _ in range(20):
        active_mask = signs * (x @ weights) < 1
        hessian = np.eye(len(weights)) + 2 * c * x[active_mask].T @ x[active_mask]
        weights = np.linalg.solve(hessian, 2 * c * signs[active_mask] @ x[active_mask])
    return add_intercept_column(x_test) @ weights
