"""Storage for models shared across all series, and the append-only registry of deployed models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowcast.columns import FEATURES
from morrowcast.functions.expressions import utc_now
from morrowcast.learners.model import deserialize_models
from morrowcast.operators.dedupe import keep_latest
from morrowcast.operators.forecasts import kind
from morrowcast.provenance import code_version
from morrowcast.sources.store import Table
from morrowcast.sources.tables import (
    MODEL_LINEAGE_FIELDS,
    MODEL_PARAMETER_FIELDS,
    to_ddl,
)

_MODEL_VERSION_SCHEMA = {
    "version_no": "bigint",
    "model_alias": "string",
    "candidate": "string",
    "registered_at": "timestamp_ntz",
    **MODEL_LINEAGE_FIELDS,
    "code_version": "string",
    "settings": "string",
    "n_train": "bigint",
    **MODEL_PARAMETER_FIELDS,
    "node_table": "string",
}
