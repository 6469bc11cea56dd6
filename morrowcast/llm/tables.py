"""Required columns and a reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.sources.tables import require_columns

TABLE_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a directory, and check its required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_COLUMNS[name], name
    )
