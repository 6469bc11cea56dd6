"""Helpers for streaming Parquet files from a landing directory and backfilling from a stored table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from morrowcast.sources.tables import TABLE_SCHEMAS, to_ddl
from morrowcast.sources.workspace import Workspace

StreamJob = Callable[[Workspace, DataFrame], DataStreamWriter]


def read_inbox(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the declared schema of ``table_name``."""
    return spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``handler(batch_df, tag)``. Tagged writes are idempotent on replay."""
    writer = stream.writeStream.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{name}-{batch_id}")
    )


def backfill(
    workspace: Workspace,
    table_name: str,
    arrival: str,
    job: StreamJob,
    n_chunks: int = 3,
) -> None:
    """Backfill a streaming job from an input table, in ``n_chunks`` chunks ordered by the ``arrival`` column.

    The job stops after each chunk and resumes from its checkpoint, as it does when run on a schedule.
    """
    source_df = workspace.source(table_name)
    inbox_path = workspace.path(f"inbox/{table_name}")
    quantiles = percentile_approx(
        arrival, [i / n_chunks for i in range(1, n_chunks + 1)], 100
    )
    (upper_bounds,) = source_df.agg(quantiles.cast("array<string>")).first()
    bound_filters = [
        col(arrival) > lit(bound).cast(TABLE_SCHEMAS[table_name][arrival])
        for bound in (upper_bounds or [])[:-1]
    ]
    for after_start, after_end in pairwise([lit(True), *bound_filters, lit(False)]):
        source_df.filter(after_start & ~after_end).write.mode("append").parquet(
            inbox_path
        )
        job(workspace, read_inbox(workspace.spark, inbox_path, table_name)).trigger(
            availableNow=True
        ).start().awaitTermination()
