"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bits each.

Based on Talbot and Osborne, "Smoothed Bloom filter language models" (2007). A key with count c is
inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes successive levels until
the first miss, so the level is never underestimated and rarely overestimated.

The filter is range-partitioned by key into blocks, each built by one task and sized to its
contents. Nothing is pruned: more keys produce a larger filter with the same false positive rate.
All bits of an entry are in one 64-bit word, so a probe costs one memory access.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.llm.texts import GOLDEN_RATIO_64, mix64

BITS_PER_ENTRY = 10
KEY_COUNTS_SCHEMA = "block int, keys binary, counts binary"

# Estimated count for each level: the mean of its range under Zipf's law. The midpoint of the
# range would overestimate, and probabilities would sum to more than 1.
LEVEL_COUNTS = np.concatenate([[0, 1], np.log(2) * 2.0 ** np.arange(2, 65) - 0.5])

_NUM_HASHES = 5
_SORT_BUFFER_KEYS = 1 << 22
_CHUNK_KEYS = 1 << 18


class BloomCounts:
    """A log-frequency Bloom filter stored as a table with one row per block."""

    def __init__(
        self, key_counts: DataFrame, blocks: int, bits_per_entry: int = BITS_PER_ENTRY
    ):
        """Build the filter from ``count_keys`` output computed with the same number of blocks."""
        self.blocks = blocks
        # Partition by block id, since hash partitioning would skew the number of blocks per task.
        num_partitions = min(
            blocks,
            int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        by_block = key_counts.repartitionById(num_partitions, "block").groupBy("block")
        self.table = checkpoint_to_parquet(
            by_block.applyInArrow(
                lambda group: _build_block(group, bits_per_entry),
                "block int, size bigint, words binary",
            )
        )
        self.size_bytes = 8 * (self.table.agg(F.sum("size")).first()[0] or 0)

    def broadcast(self) -> Broadcast:
        """Broadcast the filter as the ``(words, offsets)`` arguments of ``read_levels``.

        The caller must check ``size_bytes`` first.
        """
        sizes = np.ones(self.blocks, np.int64)
        for block, size in self.table.select("block", "size").collect():
            sizes[block] = size
        offsets = lengths_to_offsets(sizes)
        words = np.zeros(offsets[-1], np.uint64)
        for block, size, block_bytes in self.table.toLocalIterator():
            words[offsets[block] : offsets[block] + size] = np.frombuffer(
                block_bytes, np.uint64
            )
        return self.table.sparkSession.sparkContext.broadcast((words, offsets))

    def answer(self, queries: DataFrame) -> DataFrame:
        """Look up keys via a shuffle, mapping (asker, block, keys) to (asker, block, levels)."""
        return (
            queries.unionByName(self.table.drop("size"), allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", col("words").isNull())
            .mapInArrow(_probe_blocks, "asker bigint, block int, levels binary")
        )


def count_keys(
    key_arrays: Iterable[np.ndarray], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate keys, millions at a time, into partial counts with ``KEY_COUNTS_SCHEMA``."""
    for keys in _iter_sorted_chunks(key_arrays):
        run_bounds = run_offsets(keys)
        block_ids, keys_by_block = partition_keys(keys[run_bounds[:-1]], blocks)
        counts = Ragged(np.diff(run_bounds).astype(np.uint32), keys_by_block.offsets)
        yield pa.record_batch(
            {
                "block": block_ids,
                "keys": keys_by_block.to_arrow(),
                "counts": counts.to_arrow(),
            }
        )


def partition_keys(sorted_keys: np.ndarray, blocks: int) -> tuple[np.ndarray, Ragged]:
    """Range-partition sorted keys, returning the ids of non-empty blocks and the keys in each."""
    block_ids = _scale_to_range(sorted_keys, blocks)
    offsets = run_offsets(block_ids)
    return block_ids[offsets[:-1]].astype(np.int32), Ragged(sorted_keys, offsets)


def read_levels(words: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's number of consecutive probe hits, an index into ``LEVEL_COUNTS``."""
    block_ids = _scale_to_range(keys, len(offsets) - 1)
    block_starts = offsets[block_ids]
    sizes = np.diff(offsets).astype(np.uint64)[block_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(64):
        word_indices, masks = _entry(keys[active_indices], level, sizes[active_indices])
        active_indices = active_indices[
            words[block_starts[active_indices] + word_indices] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level + 1
    return levels


def _iter_sorted_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer and sort keys so duplicates are adjacent, then yield them in small chunks."""
    arrays = iter(arrays)
    for first_array in arrays:
        buffer = [first_array]
        while (
            sum(map(len, buffer)) < _SORT_BUFFER_KEYS
            and (next_array := next(arrays, None)) is not None
        ):
            buffer.append(next_array)
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        yield from np.array_split(keys, len(keys) // _CHUNK_KEYS + 1)


def _scale_to_range(keys: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Scale the upper 32 bits of each key to ``[0, limit)``, preserving order."""
    return ((keys >> 32) * limit >> 32).view(np.int64)


def _entry(
    keys: np.ndarray, level: int, sizes: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its block and its bitmask for the given level."""
    hashes = mix64(keys + np.uint64((level + 1) * GOLDEN_RATIO_64 % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return _scale_to_range(hashes, sizes), masks


def _build_block(key_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys = Ragged.from_arrow(key_counts["keys"], np.uint64).values
    order = np.argsort(keys, kind="stable")
    runs = Ragged(keys[order], run_offsets(keys[order]))
    counts = runs.sums(Ragged.from_arrow(key_counts["counts"], np.uint32).values[order])
    keys = runs.values[runs.firsts()]
    levels = np.frexp(counts)[1]
    size = int(levels.sum()) * bits_per_entry // 64 + 1
    words = np.zeros(size, np.uint64)
    for level in range(levels.max()):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_entry(keys, level, size))
    return pa.table(
        {"block": key_counts["block"][:1], "size": [size], "words": [words.tobytes()]}
    )


def _probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up key levels. A block's row must precede its queries; missing blocks count as empty."""
    current_block, lookup_levels = None, None
    for batch in batches:
        run_bounds = run_offsets(batch["block"].to_numpy()).tolist()
        for block_rows in (
            batch[start:end] for start, end in zip(run_bounds, run_bounds[1:])
        ):
            if block_rows["block"][0].as_py() != current_block:
                current_block = block_rows["block"][0].as_py()
                words = np.frombuffer(
                    block_rows["words"][0].as_py() or bytes(8), np.uint64
                )
                lookup_levels = partial(read_levels, words, np.array([0, len(words)]))
            queries = block_rows.filter(block_rows["keys"].is_valid())
            keys = Ragged.from_arrow(queries["keys"], np.uint64)
            levels = Ragged(lookup_levels(keys.values), keys.offsets).to_arrow()
            yield queries.select(["asker", "block"]).append_column("levels", levels)
