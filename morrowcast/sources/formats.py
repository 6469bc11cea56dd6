"""File formats for output tables, with read and write options that let values round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_ISO_TIME_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": _ISO_TIME_FORMATS,
    "csv": {"header": "true", "escape": '"', **_ISO_TIME_FORMATS},
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])


def load(
    spark: SparkSession, paths: list[str], file_format: str, schema: StructType | str
) -> DataFrame:
    df = (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
        .schema(schema)
        .load(paths)
    )
    return df if paths else df.limit(0)
