from __future__ import annotations

import itertools
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from morrowcast.llm import queries
from morrowcast.llm.url_filter import classify_urls, create_rules_df
from tests.llm.corpus import count_rows, table, with_conflicting_columns

# Synthetic URLs, each with its expected host, path, matched rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/en/12?x=/es/",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org.evil.com/de/#top",
        "example.org.evil.com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://shop.com/de", "shop.com", "/de", None, "allow"),
    ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    (
        f"http://{'a.' * 5000}com/de/{'x' * 50000}",
        f"{'a.' * 5000}com",
        f"/de/{'x' * 50000}",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_urls_with_duplicate_rows_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in CASES * 2], "url string")
    )
    pages_df = pages_df.withColumns(
        {name: lit("old") for name in ("host", "rule", "verdict")}
    )
    result_df = classify_urls(pages_df, create_rules_df(spark, queries.URL_RULES))
    assert count_rows(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        CASES * 2
    )
    assert (
        sorted(result_df.columns) == sorted([*pages_df.columns, "path"])
        and result_df.first()["match"] == "my match"
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_hash_prefix_collisions_do_not_affect_results(spark, prefix_bytes):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(letters)
        for n in range(5)
        for letters in itertools.product("x/", repeat=n)
    ]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (("allow", "block")[i % 2], *pair) for i, pair in enumerate(host_paths[3::7])
    ]

    def classify_by_linear_scan(host: str, path: str) -> tuple:
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (
            max((len(h + p), len(h), h + p, v) for v, h, p in matches)[2:]
            if matches
            else (None, "block")
        )

    pages_df = table(
        spark, [(f"http://{host}{path}",) for host, path in host_paths], "url string"
    )
    result_df = classify_urls(
        pages_df,
        table(spark, rules, "verdict string, host string, path string"),
        "block",
        prefix_bytes,
    )
    assert count_rows(result_df, "host", "path", "rule", "verdict") == Counter(
        (*pair, *classify_by_linear_scan(*pair)) for pair in host_paths
    )


def test_handles_conflicting_or_malformed_rules_and_empty_inputs(spark):
    rules = [("allow", "a.org", "/"), ("block", "A.org", "/"), ("block", "b.org", None)]
    rules += [("block", None, "/"), ("?", "org", "/")]
    pages_df = table(
        spark, [("x://a.org/",), ("x://b.org",), ("x://c.org/",)], "url string"
    )
    result_df = classify_urls(
        pages_df, table(spark, rules, "verdict string, host string, path string")
    )
    assert dict(result_df.select("host", "verdict").collect()) == {
        "a.org": "block",
        "b.org": "block",
        "c.org": "allow",
    }
    assert count_rows(
        classify_urls(pages_df, create_rules_df(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 3}
    assert (
        classify_urls(
            pages_df.limit(0), create_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert count_rows(verdicts_df, "*") == Counter(
        connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    )
    assert not any(
        keyword in verdicts_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_matches_linear_rule_scan_on_sample_data(spark, data_dir):
    rules = {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
        "com/fr/": "allow",
    }
    rules["com/de/"], expected = "block", Counter()
    for page in pq.read_table(
        f"{data_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist():
        _, host, path, *_ = urlsplit(page["url"])
        suffixes = [
            ".".join(host.lower().split(".")[start:]) + path
            for start in range(host.count(".") + 1)
        ]
        rule = max(
            (
                rule
                for rule in rules
                if any(suffix.startswith(rule) for suffix in suffixes)
            ),
            key=len,
            default=None,
        )
        expected[
            page["page_id"], host.lower(), path, rule, rules.get(rule, "allow")
        ] += 1
    assert count_rows(queries.url_verdicts(spark, data_dir), "*") == expected
