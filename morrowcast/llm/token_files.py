"""Parquet storage for a tokenized corpus, laid out for column pruning and data skipping.

``tokens/`` has one row per document in ascending ``doc_id`` order: ``doc_id``, ``part`` (its file), ``part_start``
(its token offset in that file), ``n_tokens`` and the list ``ids``. ``index/`` has one row per file with its document
range and its offset in the token stream. Metadata reads skip the ``ids`` column. Reads by document or token position
skip files using their statistics, and pages using Parquet's column and offset indexes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from morrowcast.llm.frames import broadcast_if_small, map_arrow_partitions, select_texts
from morrowcast.llm.tokenizing import TokenizerSpec

_TOKEN_ROW_SCHEMA = (
    "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
)


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings for token files.

    The 'dictionary' encoding packs each id into as many bits as the vocabulary needs; 'delta' suits ids that are close
    in value.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def options(self) -> dict[str, object]:
        # The v2 writer stores non-dictionary integers as bit-packed deltas, which suits the ascending metadata columns.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 256,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the token files under ``path``, on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: TokenizerSpec,
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Tokenize and write every row of ``docs`` to a new path. The index is written last and marks success.

        A null or empty text produces only the end-of-document id. Rows with duplicate ids are all written, ordered by
        text hash, and null ids sort last. Other columns are ignored. Empty input produces an empty, readable dataset.
        """

        def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            for batch in batches:
                ids = vocabulary.encode(batch["text"])
                yield batch["doc_id"], np.full(
                    len(ids), partition_id
                ), token_offset + ids.offsets[:-1], ids.lengths, ids.to_lists()
                token_offset += len(ids.values)

        sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
        ordered = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        map_arrow_partitions(
            ordered, tokenize_partition, _TOKEN_ROW_SCHEMA
        ).write.options(**layout.options()).parquet(f"{self.path}/tokens")

        part_stats = (
            self._rows()
            .groupBy("part")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        # An unpartitioned window is safe here because there is only one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        part_stats.withColumn("start", start_offset).write.parquet(f"{self.path}/index")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_ROW_SCHEMA).parquet(f"{self.path}/tokens")

    def index(self) -> DataFrame:
        """Return ``part``, ``first_doc_id``, ``last_doc_id``, ``n_documents``, ``n_tokens`` and ``start`` per file."""
        return self.spark.read.parquet(f"{self.path}/index")

    def _placed(self, rows: DataFrame) -> DataFrame:
        part_offsets = broadcast_if_small(self.index().select("part", "start"))
        return rows.join(part_offsets, "part").selectExpr(
            "doc_id", "start + part_start AS start", "n_tokens", "ids"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the offset in the token stream), ``n_tokens`` and ``ids`` per document."""
        return self._placed(self._rows())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens in ``[start, end)`` as ``doc_id``, ``start`` and ``ids`` for each overlapping document."""
        overlapping_parts = self.index().filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        first_part, last_part, last_part_start = overlapping_parts.agg(
            F.min("part"), F.max("part"), F.max("start")
        ).first()
        starts_before_end = (col("part") < last_part) | (
            col("part_start") < end - (last_part_start or 0)
        )
        rows = self._placed(
            self._rows().filter(
                col("part").between(first_part, last_part) & starts_before_end
            )
        )
        low = f"greatest(start, {start})"
        high = f"least(start + n_tokens, {end})"
        ids_expr = f"slice(ids, int({low} - start + 1), int({high} - {low})) AS ids"
        return rows.filter(f"{low} < {high}").selectExpr(
            "doc_id", f"{low} AS start", ids_expr
        )
