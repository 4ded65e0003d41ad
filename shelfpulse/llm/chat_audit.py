"""Digests for verifying that formatted conversations preserve their original turns."""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse.llm.chat_format import extract_loss_text, parse_turns

_ROWS_PER_BATCH = 4096


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute digests per conversation from only the text and loss mask of ``format_chats``.

    n_turns counts the turns, and turns_sha256 hashes each as role, newline, text, newline.
    loss_chars and loss_sha256 cover the unescaped text in the loss spans. formatted_chars is the
    total length of all segments. Single-segment conversations are hashed without a shuffle.
    Partial digests cannot be merged, so longer conversations are hashed incrementally in segment
    order, without holding all their segments in memory.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    segments = chats.withColumn("turns", parse_turns("formatted")).select(
        "conv_id",
        "segment",
        "n_segments",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("transcript"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    single_segment_digests = segments.where("n_segments = 1").select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    arrow_schema = to_arrow_schema(single_segment_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    multi_segment_df = segments.where("n_segments > 1").repartition("conv_id")
    sorted_df = multi_segment_df.sortWithinPartitions("conv_id", "segment")
    return single_segment_digests.union(
        sorted_df.mapInArrow(digest_partition, single_segment_digests.schema)
    )


def _digest_conversation(conv_id: object, segments: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        transcript_hash.update(segment["transcript"])
        loss_hash.update(segment["loss"].encode())
        n_turns += segment["n_turns"]
        loss_chars += len(segment["loss"])
        formatted_chars += segment["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
