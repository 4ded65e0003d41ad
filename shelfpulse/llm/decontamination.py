"""Benchmark decontamination: find documents containing an exact or fuzzy match of a test item.

Texts and items are compared as normalized UTF-8 bytes: lowercased, with each run of ASCII
punctuation and whitespace collapsed to one space. The items are broadcast in blocks of bounded
size, and the corpus is scanned once per block without a shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse.llm.documents import document_key, unwrapped, wrap_in_struct
from shelfpulse.llm.edit_search import EditDistanceIndex
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.llm.texts import iter_text_chunks

_SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class MatchConfig(NamedTuple):
    """Settings for matching benchmark items.

    An item of n bytes matches within ``floor(error_rate * n)`` edits. Items shorter than
    ``min_bytes``, such as "yes", are not evidence of contamination and are skipped. A block holds
    ``block_bytes`` of items plus at most one more; this bounds memory without affecting the result.
    """

    error_rate: float = 0.08
    min_bytes: int = 16
    block_bytes: int = 1 << 20


def normalize_text(text: bytes) -> bytes:
    """Lowercase and trim text, collapsing ASCII punctuation and whitespace to single spaces."""
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join(lowered.translate(_SEPARATORS_TO_SPACE).split())


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a contaminated flag and a leaks array of (distance, item_id) matches, closest first.

    ``benchmark`` has item_id and text columns. Null and empty texts never match, and an empty
    benchmark flags nothing. Ids on either side may be null or non-unique; duplicate documents get
    identical results, and duplicate items are listed once.
    """
    leaks = collect_set(struct("distance", "item_id")).alias("leaks")
    leaks_by_key = _find_matches(docs, benchmark, matching).groupBy("key").agg(leaks)
    return unwrapped(
        wrap_in_struct(docs, document_key()).join(leaks_by_key, "key", "left"),
        {
            "contaminated": col("leaks").isNotNull(),
            "leaks": sort_array(coalesce("leaks", array())),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated."""
    matches = _find_matches(docs, benchmark, matching)
    return (
        wrap_in_struct(docs, document_key())
        .join(matches, "key", "left_anti")
        .select("document.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return key, item_id and distance for each benchmark item found in each document."""
    if not 0 <= matching.error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    spark = docs.sparkSession
    texts = docs.select(document_key(), col("text").cast("binary"))
    item_id_type = benchmark.select("item_id").schema[0].dataType
    schema = (
        texts.select("key").schema.add("item_id", item_id_type).add("distance", "long")
    )
    results = []
    for block in _iter_benchmark_blocks(benchmark, matching):
        broadcast_block = spark.sparkContext.broadcast(block)
        scan = partial(
            _scan,
            block=broadcast_block,
            matching=matching,
            schema=to_arrow_schema(schema),
        )
        results.append(checkpoint_to_parquet(texts.mapInArrow(scan, schema)))
        broadcast_block.unpersist()
    return reduce(DataFrame.union, results or [spark.createDataFrame([], schema)])


def _iter_benchmark_blocks(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[list[tuple[Any, bytes]]]:
    items = benchmark.select("item_id", col("text").cast("binary"))
    block, size_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item = normalize_text(text or b"")
        if len(item) >= max(matching.min_bytes, 1):
            block.append((item_id, item))
            size_bytes += len(item)
        if block and size_bytes >= matching.block_bytes:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


def _scan(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    matching: MatchConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    ids, items = zip(*block.value)
    index = EditDistanceIndex(
        items, [int(matching.error_rate * len(item)) for item in items]
    )
    for batch in batches:
        for row_slice in iter_text_chunks(batch["text"]):
            texts = [
                normalize_text(text or b"")
                for text in batch["text"][row_slice].to_pylist()
            ]
            if matches := index.search(texts):
                doc_indices, item_indices, distances = map(list, zip(*matches))
                keys = batch["key"][row_slice].take(doc_indices)
                item_ids = [ids[i] for i in item_indices]
                yield pa.record_batch([keys, item_ids, distances], schema=schema)
