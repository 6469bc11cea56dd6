"""Access to a job's input and output tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morrowcast.runtime import new_scratch_path, run_concurrently
from morrowcast.sources.exports import export_files
from morrowcast.sources.folders import Folder
from morrowcast.sources.store import Table
from morrowcast.sources.tables import (
    TABLE_SCHEMAS,
    MODEL_LINEAGE_FIELDS,
    MODEL_PARAMETER_FIELDS,
    to_ddl,
    read_table,
)


def _infer_format(name: str) -> str:
    suffix = name.rpartition(".")[2]
    return suffix if suffix in ("json", "csv") else "parquet"


@dataclass(frozen=True)
class Workspace:
    """A read-only ``data_dir`` of input tables and a ``work_dir`` for all job output.

    Growing inputs are never copied: live prices and the registry each union an input table with an append-only log.
    A running job deletes its own output ``keep_versions`` versions after superseding it; None retains all versions.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    keep_versions: int | None = 32
    _tables: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, data_dir, new_scratch_path(spark, "work"))

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def after_source(self, name: str, appended_df: DataFrame) -> DataFrame:
        """Union the input table ``name``, if it exists, with ``appended_df``."""
        if not Folder(self.spark, self.data_dir).has(f"{name}.parquet"):
            return appended_df
        return self.source(name).unionByName(appended_df, allowMissingColumns=True)

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def within(self, name: str) -> Workspace:
        """Return a workspace with the same inputs that writes to the subdirectory ``name``."""
        return replace(self, work_dir=self.path(name))

    def table(self, name: str) -> Table:
        """Return the output table ``name``: JSON Lines for a ``.json`` suffix, CSV for ``.csv``, otherwise Parquet."""
        return self._tables.setdefault(
            name,
            Table(self.spark, self.path(name), _infer_format(name), self.keep_versions),
        )

    def export(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Export tables as plain directories at fixed paths for external tools, and return the re-read DataFrames."""
        writes = (
            partial(export_files, df, self.path(name), _infer_format(name))
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def publish(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several output tables concurrently and return the re-read DataFrames."""
        return run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    @property
    def live_prices(self) -> Table:
        """The daily prices ingested since the snapshot."""
        return self.table("live/price_days")

    def prices(self, live: bool = True) -> DataFrame:
        """Return the price snapshot, unioned with any prices ingested since then if ``live`` is set."""
        snapshot = self.source("price_days")
        if live and self.live_prices.exists:
            return snapshot.unionByName(
                self.live_prices.read(), allowMissingColumns=True
            )
        return snapshot

    @property
    def registry_log(self) -> Table:
        """The model versions registered in this workspace."""
        return self.table("registry/versions")

    def registry(self) -> DataFrame:
        """Return all model versions from this workspace and from the input table, if it exists."""
        local_versions = self.registry_log.read(
            to_ddl(
                {
                    **TABLE_SCHEMAS["model_versions"],
                    **MODEL_PARAMETER_FIELDS,
                    **MODEL_LINEAGE_FIELDS,
                }
            )
        )
        return self.after_source("model_versions", local_versions)
