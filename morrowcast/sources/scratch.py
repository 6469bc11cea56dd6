"""Scratch storage for intermediate tables in the directory shared by all executors."""

from __future__ import annotations

import itertools
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from morrowcast.runtime import get_shared_dir
from morrowcast.sources.folders import RunOwnedFolder


class ScratchSpace:
    """A temporary folder for intermediate Parquet tables, which survive executor loss and support column pruning.

    The folder is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._numbers = itertools.count()
        self._folder = RunOwnedFolder(
            spark, f"{get_shared_dir(spark).rstrip('/')}/morrowcast", prefix
        )
        self._folder.remove_on_exit()
        self.path = self._folder.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the result."""
        path = f"{self.path}/table-{next(self._numbers)}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application exits."""
    return ScratchSpace(df.sparkSession, prefix).store(df)
