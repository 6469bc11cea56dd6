from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from morrowcast.llm import queries
from morrowcast.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents


def test_separately_sampled_allocation_rows_have_exact_marginals_for_billions_of_rows():
    source_sizes = np.array([3 * 10**10, 1, 0, 7 * 10**9, 12345])
    target_sizes = np.array([10**10, 0, 10**10, source_sizes.sum() - 2 * 10**10])
    matrix = np.array(
        [
            sample_allocation_row(source, source_sizes, target_sizes, 1)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_samples_follow_hypergeometric_distribution():
    counts = np.array([2, 3, 4])
    rng = np.random.default_rng(0)
    trials = 20_000
    for outcome, observed in Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(trials)
    ).items():
        expected = trials * math.prod(map(math.comb, counts, outcome)) / math.comb(9, 4)
        assert abs(observed - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_get_unique_slots_in_balanced_shards(spark, shards):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *[(1, "copy")] * 11]).withColumn(
        "shard", lit("old")
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    n_rows = len(EDGE_CASE_ROWS) + 11
    assert count_rows(sharded_df.drop("shard", "slot"), "*") == count_rows(
        docs_df.drop("shard"), "*"
    )
    assert count_rows(sharded_df, "shard", "slot") == Counter(
        (index % shards, index // shards) for index in range(n_rows)
    )


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(0, 2000, 1, 1).union(spark.range(2000, 8000, 1, 5))
    baseline, same_seed, other_seed = (
        np.array(sorted(shuffle_into_shards(df, 4, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all() and (
        baseline[:, 1] == other_seed[:, 1]
    ).mean() == pytest.approx(0.25, abs=0.03)
    positions = baseline[:, 1] * 2000 + baseline[:, 2]
    histogram = np.histogram2d(baseline[:, 0], positions, 10)[0]
    assert 45 < ((histogram - 80) ** 2 / 80).sum() < 125
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.04


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 8).count() == 0


def test_shuffled_shards_query_distributes_all_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_df = queries.shuffled_shards(spark, data_dir)
    assert count_rows(sharded_df, "doc_id", "size") == Counter(
        (row.doc_id, len(row.text.encode()) + 1) for row in docs_df.collect()
    )
    assert count_rows(sharded_df, "shard") == Counter(
        (index % 8,) for index in range(docs_df.count())
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_shuffled_shards_query_preserves_text(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = [(text or "").encode() for text in docs["text"]]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in zip(docs["doc_id"], texts)
    )
    assert (
        count_rows(
            queries.shuffled_shards(spark, data_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )
