"""Parse and hash formatted conversations to verify that their turns and loss masks match the input."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from morrowcast.llm.chat import ChatTemplate
from morrowcast.llm.frames import map_arrow_partitions

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation from only the text and spans returned by ``format_conversations``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    are the length and hash of the unescaped text in the loss spans. Unsplit conversations are processed without a
    shuffle. SHA-256 is sequential, so all parts of a split conversation stream through one task, a batch at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            (conv_id, *_digest_conversation(parts, template))
            for conv_id, parts in conversations
        )
        return (list(zip(*rows)) for rows in batched(digests, 4096))

    parts = (
        formatted.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_arrow_partitions(
        formatted.filter("whole"), digest_partition, _DIGEST_SCHEMA
    ).union(map_arrow_partitions(parts, digest_partition, _DIGEST_SCHEMA))
