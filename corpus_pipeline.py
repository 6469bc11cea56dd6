"""Pipeline that turns raw documents into packed training sequences.

Toxic, near-duplicate and benchmark-contaminated documents are dropped, PII is redacted, and the rest are packed.
Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve their input columns. Null and empty texts pass
every filter and are packed as a single EOS token; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from morrowcast.llm.decontamination import drop_contaminated
from morrowcast.llm.near_duplicates import drop_near_duplicates
from morrowcast.llm.packing import chunk_documents, pack
from morrowcast.llm.pii import redact_documents
from morrowcast.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, toxicity_model
from morrowcast.llm.tables import read_corpus
from morrowcast.llm.tokenizing import TokenizerSpec
from morrowcast.llm.toxicity import drop_toxic
from morrowcast.sources.scratch import ScratchSpace, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity classifier trained on the corpus's labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping each cluster's smallest id and all null-id rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text covers at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``<EMAIL>`` and update ``n_chars``. No rows are dropped."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum, ``sequence_id`` and ``offset``."""
    chunks_df = chunk_documents(
        docs, TokenizerSpec.load(PACKING_TOKENIZER, EOS_TOKEN_ID)
    )
    return pack(chunks_df).pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each result is written as Parquet and read by the next stage."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_name)
