from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from morrowcast.llm import queries
from morrowcast.llm.tokenizing import TokenizerSpec
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    random_text,
    table,
)

# The toxic term and the email address are synthetic.
ITEM = random_text(30, "item")
ORIGINAL = random_text(300, "original")
LABELLED_DOCS = [
    (doc_id, f"{random_text(20, doc_id)} {'grubnik' * (doc_id % 2)}")
    for doc_id in range(100, 160)
]
PLANTED_DOCS = [
    (1, f"{ORIGINAL} grubnik"),
    (2, ORIGINAL),
    (3, replace_words(ORIGINAL, 2, 0)),
    (4, f"{random_text(50, 4)} {ITEM}"),
    (5, "write to someone@mail.example"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, [*LABELLED_DOCS, *PLANTED_DOCS, *EDGE_CASE_ROWS]).write.parquet(
        f"{path}/documents.parquet"
    )
    table(
        spark, [(i, i % 2) for i, _ in LABELLED_DOCS], "doc_id long, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    segments = corpus_pipeline.run(spark, folder).filter("start = 0").collect()
    expected_ids = [2, 5, *range(100, 160, 2), *range(9001, 9008), -5, None, None]
    assert Counter(segment.doc_id for segment in segments) == Counter(expected_ids)
    tokenizer = Tokenizer.from_str(
        TokenizerSpec.load(queries.PACKING_TOKENIZER, 2).definition
    )
    (redacted_token_ids,) = (
        np.frombuffer(segment.ids, "<u4").tolist()
        for segment in segments
        if segment.doc_id == 5
    )
    assert redacted_token_ids == [*tokenizer.encode("write to <EMAIL>").ids, 2]


def test_stages_preserve_schema_on_empty_input(spark, folder):
    empty_df = documents(spark, [])
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1]) and not any(
        r.count() for r in results
    )


def test_packing_stage_outputs_token_ids_without_shuffle_or_broadcast(spark, folder):
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, PLANTED_DOCS), folder
    )
    assert sorted(
        row.doc_id for row in packed_df.collect() if len(row.ids) == 4 * row.doc_tokens
    ) == [1, 2, 3, 4, 5]
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()
