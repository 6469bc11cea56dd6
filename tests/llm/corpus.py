"""Test corpora and shared helpers. All words, texts and chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "place",
    "size",
    "rank",
    "piece",
    "part",
    "number",
    "cell",
    "stem",
    "match",
    "found",
    "count",
    "toxic",
    "item",
    "bytes",
    "component_id",
    "kept",
    "score",
    "ids",
    "start",
    "odd.name",
    "vector",
    "digest",
    "weight",
    "tile",
    "is_anchor",
    "n_links",
    "whitened",
)


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdfgklmnprstaeiouéñ", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(n_words: int, seed: object) -> str:
    return " ".join(random_words(n_words, seed))


def replace_words(text: str, count: int, seed: object) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced by random words."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), count),
        random_words(count, ("new", seed)),
    ):
        words[index] = word
    return " ".join(words)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def connected_components(edges: Iterable[tuple]) -> dict:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


# Null, empty and very long texts, duplicate rows, an ID with two different texts, and null IDs.
EDGE_CASE_ROWS = (
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, random_text(60_000, "long")),
    (9005, "x" * 100_000),
    (9006, random_text(30, "twice")),
    (9006, random_text(30, "twice")),
    (9007, random_text(30, "one text")),
    (9007, random_text(30, "another text")),
    (None, random_text(30, "no id")),
    (None, None),
    (-5, "😀 ünïcödé\u00a0\ufeff 文字\r\n\x00"),
)
