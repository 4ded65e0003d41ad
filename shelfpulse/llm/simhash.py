"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints match if their Hamming distance is small. To find all such pairs, each distinct
fingerprint is bucketed in several hash tables, keyed by the bits that the table's mask selects. The
masks form a covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016):
whichever bits differ, some mask excludes them all, so no match is missed. The search shuffles only
fingerprints, never texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    struct,
)

from shelfpulse.llm.documents import document_key, join_results, wrap_in_struct
from shelfpulse.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from shelfpulse.llm.steps import checkpoint_to_parquet, workspace
from shelfpulse.llm.texts import hash_ranges, split_words, make_text_udf
from shelfpulse.operators.graphs import find_component_roots
from shelfpulse.operators.groups import with_group_totals

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2048

_CHUNK_BYTES = 1 << 18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined by spaces
    and hashed with XXH64. A bit is set if it is set in more than half of the hashes. A text with
    fewer words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return make_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "bigint", _CHUNK_BYTES
    )(text)


def with_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add fingerprint and component_id, the minimum doc_id in the row's connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null texts and texts
    with no words all match each other. Duplicate rows get identical results. Rows with null IDs
    are still matched, but component_id is null only if every ID in the component is null.
    """
    components = _groups(docs, shingle_words, max_distance)
    return join_results(
        docs,
        components.select(
            "key", "fingerprint", col("leader.doc_id").alias("component_id")
        ),
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the minimum ID, per ``with_near_duplicates`` component."""
    representatives = _groups(docs, shingle_words, max_distance).filter(
        col("key") == col("leader")
    )
    # One aggregation both selects representatives and deduplicates rows, so texts are shuffled once.
    return (
        wrap_in_struct(docs, document_key())
        .unionByName(
            representatives.select("key", lit(True).alias("leads")),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            any_value("document", True).alias("document"),
            bool_or("leads").alias("leads"),
        )
        .filter("leads")
        .select("document.*")
    )


def build_covering_masks(max_distance: int, allowed_bits: int = -1) -> list[int]:
    """Build masks over ``allowed_bits`` so that any ``max_distance`` bits are excluded by some mask.

    Each bit is assigned a binary vector of length ``max_distance + 1``. Each non-zero vector of
    that length defines a mask of the bits whose vectors are not orthogonal to it. The vectors of
    the differing bits are too few to span the space, so some vector is orthogonal to them all. Each
    mask selects about half of the bits. Masks are signed, like fingerprints.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7; each step doubles the tables"
        )
    vectors = range(1, 2 ** (max_distance + 1))
    bits = [1 << position for position in range(64) if allowed_bits >> position & 1]
    # A prime stride spreads the bits over the whole space when there are more vectors than bits.
    bit_vectors = [
        (bit, vectors[index * 37 % len(vectors)]) for index, bit in enumerate(bits)
    ]
    masks = [
        sum(
            bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return a sparse edge set with the same connected components as the full match graph.

    A bucket with more than ``max_bucket`` distinct fingerprints is split once more, using covering
    masks over the bits in which its members may still differ. This leaves about 16 free bits, which
    caps buckets at roughly 2**16 members regardless of the data.
    """
    masks = build_covering_masks(max_distance)
    with workspace(fingerprints.sparkSession) as save:
        distinct_fingerprints = save(fingerprints.select("fingerprint").distinct())
        bucketed = _assign_buckets(
            distinct_fingerprints, lit(masks).cast("array<bigint>")
        )
        bucket_sizes = save(
            bucketed.groupBy("mask", "bits").count().filter(col("count") > 1)
        )
        candidates = save(bucketed.join(bucket_sizes, ["mask", "bits"]))
        is_oversized = col("count") > max_bucket
        members = candidates.filter(~is_oversized).drop("count")
        if not bucket_sizes.filter(is_oversized).isEmpty():
            rebucketed = _assign_buckets(
                candidates.filter(is_oversized), _refine_masks("mask", max_distance)
            )
            members = members.unionByName(rebucketed)
        return checkpoint_to_parquet(
            members.groupBy("mask", "bits")
            .agg(collect_set("fingerprint").alias("members"))
            .filter(size("members") > 1)
            .mapInArrow(
                partial(_build_star_edges, max_distance=max_distance),
                "node bigint, root bigint",
            )
        )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return (key, fingerprint, leader), where leader is the key with the component's minimum ID."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    nulls_last_key = struct(col("key.doc_id").isNull(), "key")
    with workspace(docs.sparkSession) as save:
        fingerprints = save(docs.select(document_key(), fingerprint).distinct())
        roots = find_component_roots(
            find_spanning_edges(fingerprints, max_distance)
        ).toDF("fingerprint", "root")
        # Plain joins would send all copies of a text to one partition, so salt both steps by key.
        combined = fingerprints.unionByName(roots, allowMissingColumns=True)
        components = save(
            with_group_totals(combined, "fingerprint", "key", minima={"least": "root"})
            .filter(col("key").isNotNull())
            .select(
                "key", "fingerprint", coalesce("least", "fingerprint").alias("root")
            )
        )
        with_representative = with_group_totals(
            components, "root", "key", minima={"first": nulls_last_key}
        )
        return checkpoint_to_parquet(
            with_representative.select(
                "key", "fingerprint", col("first.key").alias("leader")
            )
        )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    # Narrow rows fit in few files, so repartition for parallelism before exploding them.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.repartition(num_partitions, "fingerprint")
        .select("fingerprint", explode(masks).alias("mask"))
        .withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    )


def _refine_masks(mask_col: str, max_distance: int) -> Column:
    refined_masks = {
        mask: [
            mask | extra_bits
            for extra_bits in build_covering_masks(max_distance, ~mask)
        ]
        for mask in build_covering_masks(max_distance)
    }

    def get_refined_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [refined_masks[mask] for mask in masks.to_pylist()], pa.list_(pa.int64())
        )

    return arrow_udf(get_refined_masks, "array<bigint>")(mask_col)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    delimited_words = Ragged.from_arrow(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    offsets = words.offsets.to_numpy()
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    hashes = hash_ranges(
        delimited_words.values,
        delimited_words.offsets[starts],
        delimited_words.offsets[ends] - 1,
    )
    shingles = Ragged(hashes.view(np.int64), lengths_to_offsets(shingle_counts))
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = shingles.sums(shingles.values >> bit & 1)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise and link each to its component's minimum within the batch."""
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths()
        members = batch["members"].flatten().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        active, offset = np.arange(len(members)), 1
        while len(active := active[active + offset < bucket_ends[active]]):
            differing_bits = (members[active] ^ members[active + offset]).view(
                np.uint64
            )
            matches = active[np.bitwise_count(differing_bits) <= max_distance]
            _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
            offset += 1
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
