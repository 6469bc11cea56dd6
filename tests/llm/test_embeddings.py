"""Test hard negative mining, near-duplicate grouping and whitening against reference implementations. All vectors are synthetic."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from morrowcast.llm import queries
from morrowcast.llm.embedding_duplicates import (
    CosineMatcher,
    group_duplicate_embeddings,
)
from morrowcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from morrowcast.llm.residues import ResidueSystem
from morrowcast.llm.vectors import FixedPoint, prepare_vectors
from morrowcast.llm.whitening import whiten
from tests.llm.corpus import (
    count_rows,
    connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDING_DIM = 12
ONES = [1.0] * EMBEDDING_DIM

# Invalid, empty, short and zero vectors, a null label, a null ID, a duplicate row and an ID with two vectors.
EDGE_CASE_VECTORS = (
    (9000, None, 1),
    (9001, [None, *ONES[1:]], 1),
    (9002, [math.nan, *ONES[1:]], 1),
    (9003, [*ONES[1:], -math.inf], 1),
    (9005, [], 1),
    (9010, [0.5, -0.5], 2),
    (9015, [0.0] * EMBEDDING_DIM, 0),
    (9016, [-0.0] * EMBEDDING_DIM, 1),
    (9020, ONES, None),
    (None, ONES, 1),
    (9025, [0.25, *ONES[1:]], 2),
    (9025, [0.25, *ONES[1:]], 2),
    (-5, [-1.0] * EMBEDDING_DIM, 1),
    (-5, ONES, 0),
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def make_embedding_rows(matrix, labels=None) -> list[tuple]:
    return list(
        zip(
            itertools.count(),
            np.asarray(matrix, float).tolist(),
            labels or itertools.repeat(0),
        )
    )


def valid_vector_or_none(vector, width=EMBEDDING_DIM) -> list[float] | None:
    if vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    ):
        return [*vector, *[0.0] * (width - len(vector))]
    return None


def dot(left, right):
    return sum(a * b for a, b in zip(left, right, strict=True))


@settings(max_examples=80, deadline=None)
@given(
    st.integers(0, 25),
    st.integers(0, 25),
    st.sampled_from([1, 64, 1024, 2500]),
    st.booleans(),
)
def test_residue_products_are_exact_for_any_size_and_sign(
    left_bits, right_bits, width, use_extremes
):
    rng = np.random.default_rng([left_bits, right_bits])
    left, right = (
        rng.integers(-(2**bits), 2**bits + 1, (3, width))
        for bits in (left_bits, right_bits)
    )
    if use_extremes:
        left[0], right[0], right[1] = 2**left_bits, 2**right_bits, -(2**right_bits)
    system = ResidueSystem.covering(left, right)
    products = system.inner_products(system.encode(left), system.encode(right))
    assert products.tolist() == [
        [dot(a, b) for b in right.tolist()] for a in left.tolist()
    ]


def test_residue_products_support_int64_range_and_raise_on_overflow():
    large = np.array([[3_037_000_000], [-3_037_000_000]])
    system = ResidueSystem.covering(large, large)
    assert system.encode(large).dtype == np.float32
    assert (
        system.inner_products(system.encode(large), system.encode(large))
        == large @ large.T
    ).all()
    with pytest.raises(OverflowError):
        ResidueSystem.covering(large, 2 * large)


def reference_triplets(rows, config: MiningConfig, anchor_stride: int) -> list[tuple]:
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, label, valid_vector_or_none(vector)):
            point = label, [
                math.floor(config.grid.scale * value)
                for value in valid_vector_or_none(vector)
            ]
            points[vec_id] = min(points.get(vec_id, point), point)
    triplets = []
    for anchor, (label, x) in points.items():
        if anchor % anchor_stride == 0:
            ranked = sorted(
                (-dot(x, y), other, other_label == label)
                for other, (other_label, y) in points.items()
                if other != anchor
            )
            for positive, positive_score in [
                (other, -score) for score, other, same_label in ranked if same_label
            ][: config.positives]:
                low, high = (
                    config.low_percent * positive_score,
                    config.high_percent * positive_score,
                )
                candidates = [
                    (other, -score)
                    for score, other, same_label in ranked
                    if not same_label and low <= -100 * score <= high
                ]
                for rank, (negative, score) in enumerate(
                    candidates[: config.negatives], 1
                ):
                    triplets.append(
                        (anchor, positive, rank, negative, positive_score, score)
                    )
    return triplets


@pytest.mark.parametrize(
    "n_rows, every, block_cells, mining",
    [
        (300, 5, 400, MiningConfig(grid=FixedPoint(2))),
        (300, 5, 1 << 20, MiningConfig(2, 7, 0, 100, FixedPoint(10**8))),
        (20_000, 1000, 1 << 20, MiningConfig()),
    ],
)
def test_triplets_match_brute_force(spark, n_rows, every, block_cells, mining):
    rng = np.random.default_rng(0)
    matrix = rng.uniform(-1, 1, (n_rows, EMBEDDING_DIM))
    matrix[::3] = matrix[0]
    labels = [7, *rng.choice(4, n_rows - 2, p=[0.6, 0.2, 0.19, 0.01]).tolist(), 7]
    rows = [
        *make_embedding_rows(matrix, labels),
        *((i and i * 1001, *rest) for i, *rest in EDGE_CASE_VECTORS),
        (10**6, ONES, 99),
    ]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") % every == 0, mining, block_cells
    )
    assert (
        count_rows(result_df, "*") == Counter(reference_triplets(rows, mining, every))
        and result_df.count() > 100
    )


def test_training_triplets_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{data_dir}/embeddings.parquet")
        )
        expected = Counter(connection.sql(queries.TRAINING_TRIPLETS_SQL).fetchall())
    result_df = queries.training_triplets(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    assert (
        expected
        and count_rows(result_df, "*") == expected
        and dict(result_df.dtypes)["rank"] == "int"
    )


def reference_groups(rows, width=EMBEDDING_DIM) -> Counter:
    valid_indices = [
        index
        for index, (i, v, _) in enumerate(rows)
        if i is not None and any(valid_vector_or_none(v, width) or ())
    ]
    matrix = np.array(
        [valid_vector_or_none(rows[index][1], width) for index in valid_indices]
    )
    products = matrix @ matrix.T
    adjacency = np.triu(
        products / np.sqrt(np.outer(products.diagonal(), products.diagonal())) >= 0.9, 1
    )
    pairs = np.array(valid_indices)[np.argwhere(adjacency)].tolist()
    components = connected_components((rows[a][0], rows[b][0]) for a, b in pairs)
    degree = Counter(itertools.chain(*pairs))
    return Counter(
        (i, degree[index], components.get(i, i), components.get(i, i) == i)
        for index, (i, _, _) in enumerate(rows)
    )


@pytest.mark.parametrize("block_cells", [1 << 20, 900])
def test_duplicate_groups_match_brute_force(spark, block_cells):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(1200, EMBEDDING_DIM)) * np.linspace(
        2, 0.5, EMBEDDING_DIM
    )
    cluster = scattered[0] + rng.normal(0, 0.45, (150, EMBEDDING_DIM))
    arc = np.pad(
        [[math.cos(step * 0.4), math.sin(step * 0.4)] for step in range(12)],
        [(0, 0), (EMBEDDING_DIM - 2, 0)],
    )
    boundary_vectors = [
        [1] * 10 + [0, 0],
        [0, *[1] * 10, 0],
        [1] * 9 + [0, 0, 1 + 1e-12],
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                scattered,
                cluster,
                arc,
                boundary_vectors,
                [cluster[0]] * 200,
                1e6 * cluster[:3],
            ]
        )
    )
    rows = [*make_embedding_rows(matrix), *EDGE_CASE_VECTORS]
    assert count_rows(
        group_duplicate_embeddings(
            make_embeddings_df(spark, rows), block_cells=block_cells
        ),
        "*",
    ) == reference_groups(rows)


def test_cosine_matcher_exits_early_when_threshold_is_unreachable():
    matrix = np.random.default_rng(2).normal(size=(60, 64))
    matcher = CosineMatcher.along(np.eye(64) / 64, 0.9)
    first_stage, *later_stages = matcher.stages(matrix)
    invalid_stages = [np.empty((0, 1))] * len(later_stages)
    assert matcher.stops == (26, 52, 64)
    assert (
        matcher.links(
            matrix, [first_stage, *invalid_stages], slice(0, 30), slice(30, 60)
        )[2].size
        == 0
    )


def test_similar_embeddings_query_matches_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert count_rows(
        queries.similar_embeddings(spark, data_dir), "*"
    ) == reference_groups(rows, len(rows[0][1]))


def reference_whitening(
    points: list[list[int]], fit_points: list[list[int]], n_components: int
):
    """Return each point's whitened components (up to sign) and deviation, plus the explained variance ratios."""
    n = len(fit_points)
    sums = [sum(column) for column in zip(*fit_points)]
    variances, axes = np.linalg.eigh(np.cov(np.array(fit_points).T, bias=True))
    top_k = slice(-1, -n_components - 1, -1)
    whitened = (
        (np.array(points) - np.array(sums) / n)
        @ axes[:, top_k]
        / np.sqrt(variances[top_k])
    )
    deviations = [
        sum((n * value - total) ** 2 for value, total in zip(point, sums))
        for point in points
    ]
    return whitened, deviations, variances[top_k] / variances.sum()


def assert_equal_up_to_signs(actual, expected) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.mark.parametrize(
    "count_copies, grid", [(True, FixedPoint(2**26)), (False, FixedPoint(1024, 10**9))]
)
def test_whitening_matches_reference_with_and_without_deduplication(
    spark, count_copies, grid
):
    matrix = np.random.default_rng(3).normal(size=(240, EMBEDDING_DIM)) * np.linspace(
        3, 0.5, EMBEDDING_DIM
    )
    matrix[::3] = matrix[1]
    rows = [*make_embedding_rows(matrix), *EDGE_CASE_VECTORS]
    quantized_rows = [
        (i, [math.floor(grid.scale * c) + grid.offset for c in valid_vector_or_none(v)])
        for i, v, _ in rows
        if valid_vector_or_none(v)
    ]
    ids, points = zip(*quantized_rows)
    whitened, deviations, explained = reference_whitening(
        points, points if count_copies else [*{*map(tuple, points)}], 5
    )
    expected = sorted(zip(map(str, ids), deviations, whitened.tolist()))

    result = whiten(make_embeddings_df(spark, rows), 5, grid, count_copies)
    actual = sorted(
        (str(row.vec_id), int(row.deviation), row.whitened)
        for row in result.rows.collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert_equal_up_to_signs(
        *(np.array([row[2] for row in records]) for records in (actual, expected))
    )
    assert (
        result.model.explained == pytest.approx(explained)
        and 0 < result.identity_error < 1e-12
    )


def test_whitening_drops_zero_variance_components(spark):
    collinear_df = whiten(
        make_embeddings_df(
            spark, make_embedding_rows([[step, 2 * step, 5] for step in (-1e7, 1e7)])
        )
    ).rows
    assert sorted(collinear_df.collect()) == [
        (0, [pytest.approx(-1)], None),
        (1, [pytest.approx(1)], None),
    ]
    constant_df = whiten(
        make_embeddings_df(spark, make_embedding_rows([ONES] * 3))
    ).rows
    assert [(row.whitened, row.deviation) for row in constant_df.collect()] == [
        ([], 0)
    ] * 3


def test_whitened_components_query_matches_reference(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    points = [
        [math.floor(1024 * c) + 100_000 for c in vector]
        for vector in embeddings["embedding"].to_pylist()
    ]
    whitened, deviations, explained = reference_whitening(points, points, 8)
    result_pdf = (
        queries.whitened_components(spark, data_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    assert list(result_pdf.component) == [*range(1, 9)] * len(points) and set(
        result_pdf.n
    ) == {len(points)}
    assert (
        list(result_pdf.deviation[::8])
        == deviations
        == list(map(int, result_pdf.deviation_digits[::8]))
    )
    assert (
        list(result_pdf.explained[:8]) == pytest.approx(explained)
        and result_pdf.identity_error.max() < 1e-12
    )
    assert_equal_up_to_signs(result_pdf.whitened.to_numpy().reshape(-1, 8), whitened)


def test_invalid_vectors_do_not_affect_padding_width(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (2, [3.0], 0),
        (3, [math.nan] * 50_000, 0),
        (4, [None] * 50_000, 0),
    ]
    vectors_df, width = prepare_vectors(make_embeddings_df(spark, rows))
    assert width == 2 and dict(vectors_df.collect()) == {
        1: [1.0, 2.0],
        2: [3.0, 0.0],
        3: None,
        4: None,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_embeddings_df(spark, [])
    empty_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.training_triplets(empty_df).count() == 0
    assert queries.similar_embeddings(spark, str(tmp_path)).count() == 0
    assert queries.whitened_components(spark, str(tmp_path)).collect() == []
