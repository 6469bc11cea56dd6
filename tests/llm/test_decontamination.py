from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowcast.llm import decontamination, queries
from morrowcast.llm.decontamination import detect_contamination, drop_contaminated
from morrowcast.llm.tiling import RollingHash, greedy_string_tiling
from morrowcast.llm.words import splitmix64_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
)


def reference_greedy_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    """Compute greedy string tiling by brute force over all pairs of start positions."""
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(text)
            and item[i + length] == text[j + length]
        ):
            length += 1
        return length

    while True:
        neg_length, i, j = min(
            (
                (-match_length(i, j), i, j)
                for i in range(len(item))
                for j in range(len(text))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = ["<item>"] * -neg_length, [
            "<text>"
        ] * -neg_length


def make_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_brute_force(item, text, min_match):
    hashes = (
        RollingHash(splitmix64_mix(np.array(tokens, np.uint64)))
        for tokens in (item, text)
    )
    assert greedy_string_tiling(*hashes, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.parametrize("coverage", [0.5, 0.25])
def test_candidate_joins_find_all_brute_force_matches(spark, coverage):
    rng = random.Random(0)
    template = random_text(9, "template")
    items = [
        *(f"{template} {random_text(8 + n, n)}" for n in range(12)),
        *(random_text(24, -n) for n in range(1, 5)),
        "la " * 20,
    ]
    texts = [
        f"{random_text(5, f'd{n}')} {replace_words(rng.choice(items[:-1]), n % 7, n)}"
        for n in range(70)
    ]
    texts += [template, "la " * 9, "la " * 10, random_text(30, "clean")]

    def compute_coverage(item: str, text: str) -> float:
        item_words = re.findall(r"\w+", item)
        text_words = re.findall(r"\w+", text)
        return sum(
            length for *_, length in reference_greedy_tiling(item_words, text_words, 4)
        ) / len(item_words)

    expected = Counter()
    for doc_id, text in enumerate(texts):
        hits = sorted(
            (-item_coverage, n)
            for n, item in enumerate(items)
            if (item_coverage := compute_coverage(item, text)) >= coverage
        )
        expected[
            doc_id,
            bool(hits),
            len(hits),
            *((hits[0][1], -hits[0][0]) if hits else (None, None)),
        ] += 1
    result_df = detect_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        coverage=coverage,
    )
    assert (
        count_rows(
            result_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
        )
        == expected
    )


def test_template_heavy_items_share_tiling_and_are_all_counted(spark, monkeypatch):
    prefix = random_text(8, "opening")
    suffix = random_text(6, "closing")
    questions = [random_text(6 + n % 14, f"question {n}") for n in range(56)]
    items = [f"{prefix} {question} {suffix}" for question in questions]
    texts = [f"{suffix} {random_text(3, f'd{n}')} {prefix}" for n in range(20)]
    texts += [
        prefix,
        suffix,
        questions[3],
        items[0],
        items[13],
        f"{items[0]} {items[14]}",
        random_text(20, "clean"),
    ]
    texts += [
        f"{prefix} {random_text(2, 'aside')} {' '.join(items[n].split()[5:17])} {suffix}"
        for n in (0, 14, 27)
    ]
    original_tiled = decontamination._tiled
    candidate_counts = []

    def tiled_spy(texts, items, candidates, min_match):
        candidate_counts.append(candidates.count())
        return original_tiled(texts, items, candidates, min_match)

    monkeypatch.setattr(decontamination, "_tiled", tiled_spy)
    results = detect_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert (
        len(results) == len(texts)
        and sum(candidate_counts)
        < 3 * len(texts)
        < sum(row.n_items for row in results) / 5
    )
    for row in results:
        hits = []
        for item_id, item_words in enumerate(
            re.findall(r"\w+", item) for item in items
        ):
            tiles = reference_greedy_tiling(
                item_words, re.findall(r"\w+", texts[row.doc_id]), 4
            )
            if (
                item_coverage := sum(length for *_, length in tiles) / len(item_words)
            ) >= 0.5:
                hits.append((-item_coverage, item_id, tiles))
        assert row.n_items == len(hits) and row.contaminated == bool(hits)
        assert not hits or (
            -row.coverage,
            row.item_id,
            [*map(tuple, row.tiles)],
        ) == min(hits)


def test_drops_reordered_and_reformatted_leaks_and_keeps_edge_case_rows(spark):
    first, second, third = (random_text(6, seed) for seed in "abc")
    item = f"{first} {second} {third}"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, item),
            (7, item),
            (7, item),
            (8, None),
            (9, ""),
            (10, "x" * 100_000),
            (11, "文字"),
        ],
    )
    reformatted = f"{third.upper()}!\n{random_text(9, 1)} {first.replace(' ', ', ')}"
    leaks = [(1, reformatted), (9007, item), (None, f"{random_text(50_000, 2)} {item}")]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *leaks, leaks[0]])
    result_df = detect_contamination(docs_df, benchmark_df)
    assert result_df.count() == docs_df.count()
    assert count_rows(result_df.filter("contaminated"), "doc_id", "item_id") == {
        (1, 7): 2,
        (9007, 7): 1,
        (None, 7): 1,
    }
    assert [*map(tuple, result_df.filter("doc_id = 1").first().tiles)] == [
        (0, 15, 6),
        (12, 0, 6),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and count_rows(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        detect_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, random_text(9, 0))])
        ).count()
        == 0
    )


def test_benchmark_leaks_query_flags_exactly_the_documents_containing_an_item(
    spark, data_dir
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        *map(
            normalize,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    ]
    docs = {
        row["doc_id"]: normalize(row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    actual = dict(
        queries.benchmark_leaks(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == expected and any(expected.values())
