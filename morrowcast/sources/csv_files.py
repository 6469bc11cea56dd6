"""Read any number of CSV files of any size, where column order may differ between files.

Small files are read whole in a single scan and parsed against their own headers. Large files are grouped by header and
read with Spark's CSV reader, which splits them across tasks. That reader cannot split a file with line breaks in quoted
fields, so those files are read as lines and reassembled into records. All three read paths produce the same rows.
"""

from __future__ import annotations

import re
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from morrowcast.functions.expressions import (
    to_column_map,
    to_aliased_columns,
    evaluate_once,
    string_array_literal,
)
from morrowcast.functions.text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    has_unclosed_quote,
    is_well_formed_record,
    trim_whitespace,
)
from morrowcast.operators.ordered import with_running_max, with_running_sum
from morrowcast.runtime import materialize, get_task_count

SPLIT_BYTES = 16 << 20

_FILE_ORDER_COLUMNS = ["split", "place"]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


@contextmanager
def _listing_parallelism(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily set file listing parallelism to ``n_tasks``, unless the session already configures it."""
    with _listing_lock:
        was_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        if was_unset:
            spark.conf.set(_LISTING_PARALLELISM_KEY, n_tasks)
        try:
            yield
        finally:
            if was_unset:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the non-empty files at or under ``paths`` as ``path``, ``length`` and ``content`` (read only if used).

    By default, Spark starts one task to list each directory and another to read every few files. That overhead
    dominates for small files, so the task count is based on the cluster size instead.
    """
    n_tasks = get_task_count(spark, tasks_per_core=2)
    with _listing_parallelism(spark, n_tasks):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(_escape_globs(paths))
        )
    return (
        files.filter("length > 0").select("path", "length", "content").coalesce(n_tasks)
    )


def _placed(scan_df: DataFrame, value: Column) -> DataFrame:
    """Select ``value`` with each line's file ``path`` and its sort keys within the file, ``split`` and ``place``."""
    path_sql = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    position_cols = to_aliased_columns(
        path=path_sql,
        split="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    return scan_df.select(*position_cols, value)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return _placed(
        spark.read.text(_escape_globs(paths), lineSep="\n"), col("value").alias("line")
    )


def _select_fields(fields: Column, places: Column) -> Column:
    """Select the fields at indices ``places``: empty if the record is too short, null if the file lacks the column."""
    return transform(
        places, lambda index: when(index >= 0, coalesce(get(fields, index), lit("")))
    )


def _read_single_line_records(
    spark: SparkSession, paths: Sequence[str], width: int, places: Sequence[int]
) -> DataFrame:
    """Read files with one record per line. Records are materialized once and numbered using per-split row counts."""
    scan_df = spark.read.csv(
        _escape_globs(paths),
        ", ".join(f"c{index} string" for index in range(width)),
        escape='"',
    )
    fields_sql = ", ".join(
        f"coalesce(c{index}, '')" if index >= 0 else "string(NULL)" for index in places
    )
    records = materialize(_placed(scan_df, expr(f"array({fields_sql}) AS cells")))
    split_stats = records.groupBy("path", "split").agg(
        *to_aliased_columns(first="min(place)", n="count(*)")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("n")
    offsets = split_stats.select(
        "path", "split", (preceding_count - col("first")).alias("shift")
    )
    return records.join(offsets, ["path", "split"]).selectExpr(
        "path", "place + shift AS record_no", "cells"
    )


def _read_multiline_records(
    spark: SparkSession, paths: Sequence[str], places: Sequence[int]
) -> DataFrame:
    """Read files in which a record may span multiple lines.

    The quote state is whether a line ends inside quotes. Each line either resets that state to a known value, or
    preserves or toggles the incoming state. A line's state is therefore the value at the last reset, combined with
    the parity of the toggles since then.
    """
    line = col("line")
    lines = _read_lines(spark, paths).withColumns(
        {
            "opens": has_unclosed_quote(line),
            "stays": has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    lines = lines.withColumns(to_column_map(flip="int(opens > stays)"))
    lines = with_running_sum(lines, ["path"], _FILE_ORDER_COLUMNS, "flip", "flips")
    state_reset = to_column_map(
        decided="IF(opens = stays, struct(split, place, flips + int(opens) AS parity), NULL)"
    )
    lines = with_running_max(
        lines.withColumns(state_reset), ["path"], _FILE_ORDER_COLUMNS, "decided", "last"
    )
    lines = lines.withColumns(
        to_column_map(ends="1 - (flips + coalesce(last.parity, 0)) % 2")
    )
    lines = lines.filter((col("ends") == 0) | (trim_whitespace(line) != "")).select(
        "path", *_FILE_ORDER_COLUMNS, "line", "ends"
    )
    numbered_lines = with_running_sum(
        lines, ["path"], _FILE_ORDER_COLUMNS, "ends", "ended"
    )
    record = expr(
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS record"
    )
    records = numbered_lines.groupBy("path", expr("ended - ends AS record_no")).agg(
        record
    )
    selected_fields = evaluate_once(
        split_csv_fields(col("record")),
        lambda fields: _select_fields(fields, lit(list(places))),
    )
    return records.select("path", "record_no", selected_fields.alias("cells"))


class CsvFiles:
    """Reader for CSV files returned by :func:`list_files`.

    Files larger than ``split_bytes`` are scanned once on construction, and their paths are collected to the driver.
    """

    def __init__(self, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> None:
        self._spark = files.sparkSession
        small_files = files.filter(col("length") <= split_bytes).selectExpr(
            "path", "string(content) AS body"
        )
        self._small = small_files.withColumn("header", parse_csv_header(col("body")))
        self._large = None
        if paths := [
            path
            for (path,) in files.filter(col("length") > split_bytes)
            .select("path")
            .collect()
        ]:
            lines = _read_lines(self._spark, paths).withColumn(
                "plain", is_well_formed_record(col("line"))
            )
            header = parse_csv_header(expr("min_by(line, (split, place))")).alias(
                "header"
            )
            lines_by_file = lines.filter("split = 0 OR NOT plain").groupBy("path")
            self._large = materialize(
                lines_by_file.agg(header, bool_and("plain").alias("plain"))
            )

    def headers(self) -> DataFrame:
        """Return each file's ``path`` and its column names as ``header``."""
        header_dfs = (
            files.select("path", "header")
            for files in (self._small, self._large)
            if files is not None
        )
        return reduce(DataFrame.union, header_dfs)

    def records(
        self, column_names: Sequence[str], header_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the non-blank records of files whose ``header`` matches ``header_filter``.

        ``record_no`` starts at 1 in each file. ``cells`` holds the text for each of ``column_names``, or null if the
        file has no such column. If a header has duplicate names, the first occurrence is used.
        """

        def get_column_indices(header: Column) -> Column:
            return transform(
                string_array_literal(column_names),
                lambda name: array_position(header, name).cast("int") - 1,
            )

        non_blank_records = F.filter(
            split_csv_records(col("body")), lambda record: trim_whitespace(record) != ""
        )
        small_files = self._small.filter(header_filter).withColumn(
            "places", evaluate_once(col("header"), get_column_indices)
        )
        selected_fields = evaluate_once(
            split_csv_fields(col("col")),
            lambda fields: _select_fields(fields, col("places")),
        ).alias("cells")
        exploded_df = small_files.select(
            "path", "places", posexplode(non_blank_records)
        )
        record_dfs = [
            exploded_df.select(
                "path", col("pos").cast("long").alias("record_no"), selected_fields
            )
        ]

        paths_by_layout = defaultdict(list)
        for path, header, is_single_line in (
            [] if self._large is None else self._large.filter(header_filter).collect()
        ):
            indices = tuple(
                header.index(name) if name in header else -1 for name in column_names
            )
            paths_by_layout[is_single_line, len(header), indices].append(path)
        for (is_single_line, width, indices), paths in paths_by_layout.items():
            read_records = (
                partial(_read_single_line_records, width=width)
                if is_single_line
                else _read_multiline_records
            )
            record_dfs.append(read_records(self._spark, paths, places=indices))
        return reduce(DataFrame.union, record_dfs).filter("record_no > 0")
