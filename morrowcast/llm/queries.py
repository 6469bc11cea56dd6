"""Queries that run the corpus operators with production settings, given a SparkSession and a corpus directory."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from morrowcast.llm import packing, pii, toxicity
from morrowcast.llm.chat import format_conversations
from morrowcast.llm.chat_audit import conversation_digests
from morrowcast.llm.decontamination import detect_contamination
from morrowcast.llm.embedding_duplicates import group_duplicate_embeddings
from morrowcast.llm.frames import map_arrow_batches, select_texts
from morrowcast.llm.hard_negatives import mine_hard_negatives
from morrowcast.llm.minhash import MinHash
from morrowcast.llm.near_duplicates import group_near_duplicates
from morrowcast.llm.ragged import RaggedArray
from morrowcast.llm.sharding import shuffle_into_shards
from morrowcast.llm.tables import read_corpus
from morrowcast.llm.token_files import TokenFiles
from morrowcast.llm.tokenizing import TokenizerSpec
from morrowcast.llm.url_filter import classify_urls, create_rules_df
from morrowcast.llm.vectors import FixedPoint
from morrowcast.llm.whitening import whiten
from morrowcast.sources.scratch import ScratchSpace

EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 8
CONTACT_KINDS = ("email", "ip", "card", "phone")
IS_ANCHOR_SQL = "vec_id % 50 = 0"
WHITENING_QUANTIZER = FixedPoint(scale=1024, offset=100_000)

# Hold out one document in five from training, to evaluate the classifier.
IS_HOLDOUT_SQL = "crc32(string(doc_id)) % 5 = 0"

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict ('allow' if none matches)."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids.

    ``optimality_gap`` is an upper bound on the fraction of sequences a better plan could save before any splitting.
    """
    chunks = packing.chunk_documents(
        read_corpus(spark, data_dir, "documents"),
        TokenizerSpec.load(PACKING_TOKENIZER, EOS_TOKEN_ID),
    )
    packed, layout = packing.pack(chunks)
    columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return packed.selectExpr(*columns).withColumn(
        "optimality_gap", lit(layout.plan.gap)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return counts and digests of the content parsed back from the formatted text."""
    return conversation_digests(format_conversations(turns))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the corpus's labelled documents, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(f"NOT ({IS_HOLDOUT_SQL})")
    return toxicity.train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its prediction at a 0.5 threshold, and its holdout flag."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_corpus(spark, data_dir, "documents").select(
        "doc_id", expr(IS_HOLDOUT_SQL).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's stream offset, length and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> tuple:
        ids = RaggedArray.of_lists(batch["ids"])
        return (
            batch["doc_id"],
            batch["start"],
            ids.lengths,
            [zlib.crc32(row.astype("<u4")) for row in ids],
        )

    files = TokenFiles(spark, ScratchSpace(spark, "token-files").path)
    files.write(
        read_corpus(spark, data_dir, "documents"),
        TokenizerSpec.load(FILE_TOKENIZER, EOS_TOKEN_ID),
    )
    return map_arrow_batches(
        files.documents(),
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``CONTACT_KINDS`` spans, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    doc_spans = read_corpus(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans(col("text")).alias("found")
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CONTACT_KINDS
        ),
        sha2(format_spans(filter_spans(*CONTACT_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, with the number of such items and the top coverage."""
    contamination = detect_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    metrics = (
        "coalesce(coverage, 0) AS coverage",
        "coalesce(array_size(tiles), 0) AS n_tiles",
    )
    return contamination.selectExpr(
        "doc_id", "contaminated", "n_items", "item_id", *metrics
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into eight shards balanced by row count."""
    return shuffle_into_shards(
        select_texts(read_corpus(spark, data_dir, "documents")), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) + 1 AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine up to five positives per anchor (every fiftieth id), each with up to three hard negatives, from all rows."""
    return mine_hard_negatives(embeddings, expr(IS_ANCHOR_SQL))


_IS_USABLE_SQL = "len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)"

TRAINING_TRIPLETS_SQL = f"""
WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda c: floor(256 * c::DOUBLE)) AS x
    FROM embeddings WHERE label IS NOT NULL AND {_IS_USABLE_SQL}),
scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_dot_product(a.x, b.x)::BIGINT AS score
    FROM (FROM points WHERE {IS_ANCHOR_SQL}) a JOIN points b ON a.vec_id != b.vec_id),
positives AS (
    FROM scored WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and its number of neighbours at a cosine similarity of 0.9 or more."""
    return group_duplicate_embeddings(read_corpus(spark, data_dir, "embeddings"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each valid vector, with its deviation and the fit statistics.

    Beyond a few million vectors, ``deviation`` overflows 64 bits and is null; ``deviation_digits`` always holds the value.
    """
    rows, model, identity_error = whiten(
        read_corpus(spark, data_dir, "embeddings"), grid=WHITENING_QUANTIZER
    )
    deviation_exprs = (
        "try_cast(deviation AS bigint) AS deviation",
        "string(deviation) AS deviation_digits",
    )
    return (
        rows.selectExpr("vec_id", "whitened", *deviation_exprs)
        .select("*", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            col("col").alias("whitened"),
            lit(model.explained.tolist())
            .cast("array<double>")[col("pos")]
            .alias("explained"),
            lit(identity_error).alias("identity_error"),
            "deviation_digits",
        )
    )
