"""URL allowlists and blocklists, implemented with built-in DataFrame functions only.

A rule specifies a host and a path prefix. Instead of testing every rule on every URL, each URL is expanded into the few
host-suffix and path-prefix expressions that a rule could equal. A semi-join against a compact table of four-byte SHA-256
prefixes filters out nearly all of them; the remaining candidates are joined on the full digest and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    explode,
    expr,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from morrowcast.llm.frames import broadcast_if_small
from morrowcast.sources.scratch import ScratchSpace, stored

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Read long lists from files instead."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1).select(explode(rules_array).alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _with_digests(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    # A URL's host and path cannot contain a question mark, so it is an unambiguous separator.
    digests_df = df.withColumn(
        "digest", unhex(sha2(concat_ws("?", host_col, path_col), 256))
    )
    return digests_df.withColumn(
        "prefix",
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, -10).cast("long"),
    )


def _compile_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate and hash the rules by host and path. When verdicts conflict, 'block' takes precedence."""
    valid_df = rules_df.filter(col("host").isNotNull() & col("verdict").isin(*VERDICTS))
    grouped_rules = valid_df.groupBy(
        _ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    )
    precedence_expr = "struct(length(host || path) AS length, length(host) AS host_length, host || path AS rule, verdict)"
    return _with_digests(
        grouped_rules.agg(F.max("verdict").alias("verdict")),
        "host",
        "path",
        prefix_bytes,
    ).selectExpr(
        "prefix",
        "digest",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        f"{precedence_expr} AS match",
    )


def _build_lookup_expressions(
    stems_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate every combination of host suffix and path prefix, limited to the sizes that occur in the rules."""

    def explode_substrings(sizes: list[int], substring_expr: str) -> Column:
        sizes_expr = f"CAST(array({', '.join(map(str, sizes))}) AS array<int>)"
        return expr(
            f"explode(array_distinct(transform({sizes_expr}, size -> {substring_expr})))"
        )

    suffixes_df = stems_df.withColumn(
        "suffix",
        explode_substrings(label_counts, "substring_index(stem.host, '.', -size)"),
    )
    return suffixes_df.withColumn(
        "beginning", explode_substrings(path_lengths, "left(stem.path, size)")
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict`` to ``pages_df``.

    ``rules_df`` has ``verdict`` ('allow' or 'block'), ``host`` and ``path``. A rule matches its host and all subdomains
    if the URL's path starts with the rule's. Precedence goes to the longest rule, then the longer host, then 'block'.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a null host or an unknown verdict are
    ignored, and a rule without a path matches every path.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lower-cased; the path from there to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. All rows are preserved, including duplicates, as are
    all columns except those replaced by the four new ones. Empty input gives an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}"
        )
    url = coalesce("url", lit(""))
    parsed_df = pages_df.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    with ScratchSpace(pages_df.sparkSession, "url-rules") as scratch:
        compiled_df = scratch.store(_compile_rules(rules_df, prefix_bytes))
        label_counts, path_lengths = compiled_df.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()

        # Truncate URLs to the longest host suffix and path prefix of any rule, so each distinct stem is looked up once.
        stem = struct(
            substring_index("host", ".", -max(label_counts, default=0)).alias("host"),
            substring("path", 1, max(path_lengths, default=0)).alias("path"),
        )
        keyed_df = parsed_df.select(stem.alias("stem"), struct("*").alias("row"))
        expressions_df = _build_lookup_expressions(
            keyed_df.select("stem").distinct(), label_counts, path_lengths
        )
        expressions_df = _with_digests(
            expressions_df, "suffix", "beginning", prefix_bytes
        )
        candidates_df = expressions_df.join(
            broadcast_if_small(compiled_df.select("prefix")), "prefix", "left_semi"
        )
        best_matches_df = (
            candidates_df.join(compiled_df, "digest")
            .groupBy("stem")
            .agg(F.max("match").alias("match"))
        )
        best_matches_df = stored(best_matches_df, "url-verdicts")
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    return keyed_df.join(best_matches_df, "stem", "left").select(
        "row.*", "match.rule", verdict
    )
