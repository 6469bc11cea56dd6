from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from morrowcast.llm.merkle import MerkleForest, compare_trees, merkle_tree
from morrowcast.llm.revisions import compare_revisions
from morrowcast.llm.words import splitmix64_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, table

IS_CHUNK_BOUNDARY = (
    splitmix64_mix(np.arange(1, 2**16 + 1, dtype=np.uint64)) % 16 == 0
).tolist()


def count_chunks(text: str) -> Counter:
    chunks = []
    for sentence in re.split(r"\n|(?<=[.?!]) ", text):
        chunks.append("")
        last_two_bytes = b"\n"
        for character in sentence:
            if chunks[-1] and IS_CHUNK_BOUNDARY[int.from_bytes(last_two_bytes)]:
                chunks.append("")
            chunks[-1] += character
            last_two_bytes = (last_two_bytes + character.encode())[-2:]
        chunks[-1] += "\n"
    return Counter(chunks)


def reference_similarity(old: str, new: str) -> float:
    return (
        2
        * sum(map(len, (count_chunks(old) & count_chunks(new)).elements()))
        / (len(old) + len(new) + 2)
    )


def plain_root(text: str) -> str:
    lines, sections = text.split("\n"), [b""]
    for line, next_line in zip(lines, [*lines[1:], None]):
        sections[-1] += (leaf := sha256(b"\0" + line.encode()).digest())
        if next_line is not None and (
            leaf[0] % 8 == 0
            or max(line, default="") <= " "
            or next_line.startswith("#")
        ):
            sections.append(b"")
    return sha256(
        b"\2" + b"".join(sha256(b"\1" + section).digest() for section in sections)
    ).hexdigest()


def compare_text_pairs(spark, pairs):
    pairs_df = table(spark, pairs, "old string, new string")
    return pairs_df.withColumn(
        "c", compare_trees(merkle_tree("old"), merkle_tree("new"))
    ).select("old", "new", "c.*")


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    similar_texts = ["a\nb", "a\nb\n", "a\n\nb", "ab", "b\na", "a\r\nb", "\n", "a\nb"]
    rows = (
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(similar_texts)])
        .select("text", merkle_tree("text")["root"])
        .collect()
    )
    pairs = {(text or "", root) for text, root in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + len(similar_texts)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_diff_reports_changed_paragraphs(spark):
    old = [random_text(8, i) for i in range(300)]
    new = [
        *old[:10],
        "😀 inserted",
        *old[10:200],
        "changed",
        "too",
        *old[202:290],
        *old[291:],
    ]
    row = compare_text_pairs(spark, [("\n".join(old), "\n".join(new))]).first()
    assert [row.old[start:end] for start, end in row.removed] == [
        "\n".join(old[200:202]),
        old[290],
    ]
    assert [row.new[start:end] for start, end in row.added] == [
        "😀 inserted",
        "changed\ntoo",
    ]


def test_insertion_changes_at_most_one_section_hash(spark):
    lines = [random_text(5, i) for i in range(400)]
    texts_df = table(
        spark, [("\n".join(lines),), ("\n".join(["new", *lines]),)], "text string"
    )
    old, new = (
        set(row[0])
        for row in texts_df.select(merkle_tree("text")["sections"]).collect()
    )
    assert len(old) > 20 and len(old - new) <= 1


def test_similarity_of_reordered_paragraphs_matches_reference(spark):
    rng, lines = random.Random(0), [
        "",
        "# Title",
        *(random_text(i, i) for i in range(1, 12)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(200)]
    for row in compare_text_pairs(
        spark,
        [*zip(texts, texts[1:]), (texts[5], texts[5]), (None, ""), ("a\nb", "b\na")],
    ).collect():
        old, new = row.old or "", row.new or ""
        assert row.equal == (old == new) and row.likeness == pytest.approx(
            reference_similarity(old, new)
        )
    assert MerkleForest.of_texts(pa.array(texts)).roots.to_pylist() == [
        *map(plain_root, texts)
    ]


def test_diff_reports_changed_sentence_within_long_paragraph(spark):
    old = [random_text(8, i) + ".?!"[i % 3] for i in range(100)]
    new = [*old[:40], "😀 is new.", *old[41:]]
    row = compare_text_pairs(spark, [(" ".join(old), " ".join(new))]).first()
    assert (row.removed, row.added) == ([(0, len(row.old))], [(0, len(row.new))])
    assert [row.old[start:end] for start, end in row.removed_sentences] == [old[40]]
    assert [row.new[start:end] for start, end in row.added_sentences] == ["😀 is new."]
    assert not row.equal and 0.98 < row.likeness < 1


def test_similarity_of_reordered_sentences_matches_reference(spark):
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n\n",
        ". ",
        "? ",
        "!",
        " ",
        *(random_text(2, i) for i in range(4)),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    for row in compare_text_pairs(
        spark, [*zip(texts, texts[1:]), ("a. b", "a.\nb")]
    ).collect():
        assert row.likeness == pytest.approx(reference_similarity(row.old, row.new))


def test_diff_reports_changed_chunks_within_sentence(spark):
    old = random_text(60, "one sentence")
    row = compare_text_pairs(spark, [(old, f"{old[:200]}NEW{old[200:]}")]).first()
    ((start, end),) = row.added_phrases
    assert (
        row.added_sentences == [(0, len(row.new))]
        and "NEW" in row.new[start:end]
        and row.likeness > 0.7
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "alone")],
        [
            *((n * 7 % 300, random_text(n, n)) for n in range(300)),
            *EDGE_CASE_ROWS * 2,
            (2**63 - 1, "z"),
        ],
    ],
)
def test_compares_each_document_with_its_revision_and_the_next_document(spark, rows):
    sorted_rows = [(doc_id, text or "") for doc_id, text in rows]
    sorted_rows.sort(
        key=lambda row: (
            2**64 if row[0] is None else row[0],
            zlib.crc32(row[1].encode()),
        )
    )
    expected = Counter()
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = text[: len(text) // 2] + next_text[:9]
        similarities = (
            round(reference_similarity(text, other), 9) for other in (edited, next_text)
        )
        digests = (
            sha256(edited.encode()).hexdigest(),
            plain_root(text),
            plain_root(edited),
        )
        expected[doc_id, len(text), *digests, *similarities] += 1
    result_df = compare_revisions(
        documents(spark, rows), expr("left(text, n_chars DIV 2) || left(next_text, 9)")
    )
    assert (
        Counter(
            (*row[:5], round(row[5], 9), round(row[6], 9))
            for row in result_df.collect()
        )
        == expected
    )


def test_compare_trees_handles_null_tree_and_empty_input(spark):
    trees_df = table(spark, [("a",)], "text string").select(
        merkle_tree("text").alias("tree")
    )
    assert (
        trees_df.select(
            compare_trees("tree", when(col("tree.root") == "", col("tree")))
        ).first()[0]
        is None
    )
    assert compare_text_pairs(spark, []).count() == 0
