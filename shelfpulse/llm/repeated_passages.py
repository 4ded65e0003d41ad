"""Suffix-array deduplication: find and remove every long passage that occurs more than once.

A window is a substring of ``min_bytes`` bytes. Equal windows are adjacent in the suffix array of
the corpus, but that array is far too large to shuffle. Prefix-free parsing avoids building it:

1. Count all phrases. A window containing a phrase that occurs only once cannot repeat. This prunes
   most of a typical corpus, and the remainder is highly repetitive.
2. Partition the remaining windows by anchor, the minimum hash of their substrings, which equal
   windows share. Consecutive windows usually share it too and are shuffled as one segment (called
   a "stretch" in column and parameter names). Segments are deduplicated before the shuffle, so
   heavily duplicated text does not cause skew.
3. In each task, parse the segments, sort their windows using the suffix arrays of the dictionary
   and the parse, and compare adjacent windows byte by byte.

Anchors and phrase hashes are used only for partitioning and pruning; collisions add work but do not
change the result.

Repeated word n-grams can also be detected. They share step 1, and go through steps 2 and 3 encoded
as one fixed-width code per word.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfpulse.functions.columns import evaluate_once
from shelfpulse.llm.documents import document_key, unwrapped, wrap_in_struct
from shelfpulse.llm.prefix_free import PrefixFreeParse, parse, sort_suffixes
from shelfpulse.llm.ragged import (
    Ragged,
    is_run_start,
    find,
    lists,
    lengths_to_offsets,
    records,
    concat_ranges,
)
from shelfpulse.llm.steps import CheckpointFn, checkpoint_to_parquet, workspace
from shelfpulse.llm.texts import (
    iter_chunks,
    hash_ranges,
    rolling_hashes,
    iter_text_chunks,
    make_text_udf,
)
from shelfpulse.llm.word_codes import (
    CODE_BYTES,
    encode_regions,
    encoded_width,
    decode_ranges,
)

MIN_BYTES = 400
MAX_ANCHOR_BYTES = 1 << 20

# Shorter phrases often repeat by chance, so counting them would prune little.
_MIN_PHRASE_BYTES = 40
_ANCHOR_BYTES = 64
_SEGMENT_WINDOWS = 4096
_PARSE_BYTES = 1 << 19
_SORT_BYTES = 1 << 17
_SEGMENT_SCHEMA = "coded boolean, start bigint, anchor bigint, content binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class _ByteWindows(NamedTuple):
    """Sliding windows of ``width`` bytes with a stride of ``step`` bytes."""

    width: int
    step: int = 1

    def counts(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths - self.width) // self.step + 1

    def starts(self, range_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the window start offsets in each range. Ranges must be at least one window long."""
        counts = self.counts(lengths)
        return np.repeat(range_starts, counts) + self.step * concat_ranges(
            np.zeros_like(counts), counts
        )


def with_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Add repeated_spans and kept_bytes, the text's UTF-8 bytes outside those spans.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, including an overlapping one in the same text. Spans are the maximal runs of such
    bytes, as sorted half-open ``[start, end)`` ranges. Every occurrence counts, including the first.

    With ``min_words``, a sequence of that many whole words also counts, regardless of byte length,
    if the same words with the same whitespace between them occur elsewhere. Set ``cut_words`` to
    False to report these matches in repeated_spans without removing them. This adds removed_spans,
    the spans found by ``min_bytes`` alone, and only those are excluded from kept_bytes.

    Null text is treated as empty, and a text too short to contain a passage has no spans. Duplicate
    rows count as repeats of each other. IDs may be null or non-unique. Memory use scales only with
    the longest text.

    A skewed anchor, one with more than ``max_anchor_bytes`` of distinct segments, is not sorted in
    a single task. Its windows are compared by SHA-256 across the cluster instead. This can happen
    at the boundary of a passage shared by many documents.
    """
    docs_with_spans = _attach_spans(docs, min_bytes, min_words, max_anchor_bytes)
    removed_spans = col("spans" if cut_words else "byte_spans")
    retained_bytes = make_text_udf(_extract_retained_bytes, "binary")(
        "document.text", removed_spans
    )
    result_columns = {"repeated_spans": col("spans"), "kept_bytes": retained_bytes}
    return unwrapped(
        docs_with_spans,
        (
            result_columns
            if cut_words
            else result_columns | {"removed_spans": removed_spans}
        ),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by ``with_repeated_passages`` and drop rows left with no words.

    A multi-byte character split by a span boundary is removed entirely. Texts with no spans,
    including null, empty and blank ones, are returned unchanged.
    """
    text = col("document.text")
    has_spans = size("spans") > 0
    retained_text = make_text_udf(_extract_retained_text, "string")(
        when(has_spans, text), "spans"
    )
    docs_with_spans = _attach_spans(docs, min_bytes, min_words, MAX_ANCHOR_BYTES)
    return unwrapped(
        docs_with_spans.withColumn("kept", evaluate_once(retained_text)).filter(
            ~has_spans | col("kept").rlike(r"\S")
        ),
        {"text": when(has_spans, col("kept")).otherwise(text)},
    )


def _attach_spans(
    docs: DataFrame, width: int, min_words: int | None, max_anchor_bytes: int
) -> DataFrame:
    if width < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be positive")
    min_text_bytes = min(width, 2 * min_words - 1) if min_words else width
    texts = docs.select(document_key(), "text").filter(
        octet_length("text") >= min_text_bytes
    )
    schema = f"{texts.select('key').schema.toDDL()}, {_SEGMENT_SCHEMA}"
    with workspace(docs.sparkSession) as save:
        segments = save(
            texts.withColumn("owner", xxhash64("key"))
            .join(_find_repeated_phrases(texts, width, save), "owner", "left")
            .mapInArrow(
                partial(_iter_segment_batches, width=width, min_words=min_words), schema
            )
        )
        find_spans = partial(
            _find_repeated_spans, max_anchor_bytes=max_anchor_bytes, save=save
        )
        spans_by_key = find_spans(segments.filter("NOT coded"), _ByteWindows(width))
        if min_words:
            word_spans = find_spans(segments.filter("coded"), _word_windows(min_words))
            spans_by_key = spans_by_key.join(
                word_spans.withColumnRenamed("spans", "runs"), "key", "full"
            )
        docs_with_spans = wrap_in_struct(docs, document_key()).join(
            checkpoint_to_parquet(spans_by_key), "key", "left"
        )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    docs_with_spans = docs_with_spans.withColumn("byte_spans", spans)
    if min_words:
        text = when(col("runs").isNotNull(), col("document.text"))
        spans = evaluate_once(
            make_text_udf(_union_byte_and_word_spans, _SPANS_TYPE)(text, spans, "runs")
        )
    return docs_with_spans.withColumn("spans", spans)


def _word_windows(num_words: int) -> _ByteWindows:
    return _ByteWindows(encoded_width(num_words), CODE_BYTES)


def _find_repeated_spans(
    stretches: DataFrame,
    sought: _ByteWindows,
    max_anchor_bytes: int,
    save: CheckpointFn,
) -> DataFrame:
    """Return (key, spans) for each text that contains a repeated window."""
    with workspace(stretches.sparkSession) as save_temp:
        covered_ranges = save(
            _find_covered_ranges(stretches, sought, max_anchor_bytes, save_temp)
        )
    doc_ranges = stretches.withColumn("stretch", _digest("content")).join(
        covered_ranges, "stretch"
    )
    return _aggregate_spans(doc_ranges, "key", "start + first", "start + last")


def _find_repeated_phrases(
    texts: DataFrame, width: int, save: CheckpointFn
) -> DataFrame:
    """Return (owner, recurring): a document's key hash and the hashes of its repeated phrases."""
    hash_udf = make_text_udf(
        partial(_hash_phrases, width=width), "array<bigint>", _PARSE_BYTES
    )
    with workspace(texts.sparkSession) as save_temp:
        phrases = save_temp(
            texts.select(
                xxhash64("key").alias("owner"), hash_udf("text").alias("phrases")
            )
        ).select("owner", explode("phrases").alias("phrase"))
        repeated_phrases = save_temp(
            phrases.groupBy("phrase").count().filter(col("count") > 1).select("phrase")
        )
        return save(
            phrases.join(repeated_phrases, "phrase", "left_semi")
            .groupBy("owner")
            .agg(collect_set("phrase").alias("recurring"))
        )


def _is_informative_phrase(phrases: PrefixFreeParse, width: int) -> np.ndarray:
    lengths = phrases.ends - phrases.starts
    return (lengths >= _MIN_PHRASE_BYTES) & (lengths <= width)


def _hash_phrases(column: pa.Array, width: int) -> pa.Array:
    texts = Ragged.from_arrow(column)
    phrases = parse(texts)
    is_informative = _is_informative_phrase(phrases, width)
    hashes = hash_ranges(
        texts.values, phrases.starts[is_informative], phrases.ends[is_informative]
    )
    return lists(
        hashes.view(np.int64), lengths_to_offsets(is_informative)[phrases.offsets]
    )


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch], width: int, min_words: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _PARSE_BYTES):
            keys = batch["key"][chunk]
            texts = Ragged.from_arrow(batch["text"][chunk])
            regions = _find_candidate_regions(
                texts, batch["recurring"][chunk].flatten().to_numpy(), width
            )
            yield _build_segment_batch(
                keys, texts, regions, _ByteWindows(width), coded=False
            )
            if min_words:
                codes, *regions = encode_regions(texts, *regions, min_words)
                yield _build_segment_batch(
                    keys, codes, regions, _word_windows(min_words), coded=True
                )


def _build_segment_batch(
    keys: pa.Array,
    texts: Ragged,
    regions: Sequence[np.ndarray],
    sought: _ByteWindows,
    coded: bool,
) -> pa.RecordBatch:
    starts, ends, anchors = _split_into_segments(texts, *regions, sought)
    text_indices = texts.owners_at(starts)
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "coded": np.full(len(starts), coded),
            "start": starts - texts.offsets[text_indices],
            "anchor": anchors.view(np.int64),
            "content": texts.cut(starts, ends).to_arrow(),
        }
    )


def _find_candidate_regions(
    texts: Ragged, repeated_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the maximal ranges containing no complete unique phrase. Every repeat lies in one."""
    phrases = parse(texts)
    text_indices = texts.owners_at(phrases.starts)
    # Only a phrase with a trigger at both ends is parsed the same way wherever its bytes occur.
    is_interior = (phrases.starts > texts.offsets[text_indices]) & (
        phrases.ends < texts.offsets[text_indices + 1]
    )
    is_eligible = is_interior & _is_informative_phrase(phrases, width)
    starts = phrases.starts[is_eligible]
    ends = phrases.ends[is_eligible]
    is_repeated, _ = find(
        np.sort(repeated_hashes), hash_ranges(texts.values, starts, ends).view(np.int64)
    )
    region_starts = np.sort(
        np.concatenate([texts.offsets[:-1], starts[~is_repeated] + 1])
    )
    region_ends = np.sort(np.concatenate([ends[~is_repeated] - 1, texts.offsets[1:]]))
    return region_starts, region_ends


def _split_into_segments(
    texts: Ragged,
    region_starts: np.ndarray,
    region_ends: np.ndarray,
    sought: _ByteWindows,
) -> tuple[np.ndarray, ...]:
    """Return (starts, ends, anchors) of segments that contain each window of the regions exactly once."""
    fits_window = region_ends - region_starts >= sought.width
    anchor_width = min(_ANCHOR_BYTES, (sought.width + 1) // 2)
    regions = texts.cut(region_starts[fits_window], region_ends[fits_window])
    hashes = rolling_hashes(regions.values, anchor_width)
    minima = _sliding_minima(hashes, sought.width - anchor_width + 1)
    anchors = minima[sought.starts(regions.offsets[:-1], regions.lengths)]
    counts = sought.counts(regions.lengths)
    is_boundary = is_run_start(anchors) | (
        concat_ranges(np.zeros_like(counts), counts) % _SEGMENT_WINDOWS == 0
    )
    starts = sought.starts(region_starts[fits_window], regions.lengths)
    return (
        starts[is_boundary],
        starts[np.roll(is_boundary, -1)] + sought.width,
        anchors[is_boundary],
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_covered_ranges(
    stretches: DataFrame,
    sought: _ByteWindows,
    max_anchor_bytes: int,
    save: CheckpointFn,
) -> DataFrame:
    """Return (stretch, first, last): the ranges of each distinct segment covered by repeated windows."""
    distinct_segments = save(
        stretches.groupBy("anchor", "content").agg(count("*").alias("copies"))
    )
    skewed_anchors = save(
        distinct_segments.groupBy("anchor")
        .agg(F.sum(octet_length("content")).alias("bytes"))
        .filter(col("bytes") > max_anchor_bytes)
    )
    covered_ranges = (
        distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        .groupBy("anchor")
        .agg(collect_list(struct("content", "copies")).alias("stretches"))
        .mapInArrow(
            partial(_find_repeats_by_suffix_sort, sought=sought),
            "stretch binary, first bigint, last bigint",
        )
    )
    if skewed_anchors.isEmpty():
        return covered_ranges
    return covered_ranges.union(
        _find_repeats_by_digest(
            distinct_segments.join(skewed_anchors, "anchor", "left_semi"), sought, save
        )
    )


def _find_repeats_by_suffix_sort(
    batches: Iterator[pa.RecordBatch], sought: _ByteWindows
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["stretches"]
        group_offsets = Ragged.from_arrow(groups.values.field("content")).offsets[
            groups.offsets.to_numpy()
        ]
        for chunk in iter_chunks(np.diff(group_offsets), _SORT_BYTES):
            content, copy_counts = groups[chunk].flatten().flatten()
            segments = Ragged.from_arrow(content)
            repeat_starts = _find_repeated_windows(
                segments, copy_counts.to_numpy(), sought
            )
            segment_indices, starts, ends = _merge_ranges(
                segments.owners_at(repeat_starts),
                repeat_starts,
                repeat_starts + sought.width,
            )
            digests = [
                hashlib.sha256(segment).digest()
                for segment in content.take(segment_indices).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "stretch": pa.array(digests, pa.binary()),
                    "first": starts - segments.offsets[segment_indices],
                    "last": ends - segments.offsets[segment_indices],
                }
            )


def _find_repeated_windows(
    stretches: Ragged, copy_counts: np.ndarray, sought: _ByteWindows
) -> np.ndarray:
    """Return the starts of windows that are in a duplicated segment or equal a suffix-order neighbour."""
    window_starts = sought.starts(stretches.offsets[:-1], stretches.lengths)
    width = sought.width
    suffix_order = sort_suffixes(stretches, window_starts)
    left, right = suffix_order[:-1], suffix_order[1:]
    block_size = min(width, 32)
    blocks = sliding_window_view(stretches.values, block_size).view(f"V{block_size}")[
        :, 0
    ]
    # Adjacent suffixes share prefixes, so comparing from the end finds mismatches soonest.
    for offset in (*range(width - block_size, 0, -block_size), 0):
        is_equal = blocks[left + offset] == blocks[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.repeat(copy_counts > 1, stretches.lengths)
    is_repeated[left] = is_repeated[right] = True
    return window_starts[is_repeated[window_starts]]


def _find_repeats_by_digest(
    stretches: DataFrame, sought: _ByteWindows, save: CheckpointFn
) -> DataFrame:
    width, step = sought
    window_starts = sequence(lit(0), octet_length("content") - width, lit(step))
    digests = transform(
        window_starts, lambda start: _digest(substring("content", start + 1, width))
    )
    windows = (
        stretches.withColumn("stretch", _digest("content"))
        .repartition("stretch")
        .select("stretch", "copies", posexplode(digests).alias("number", "window"))
    )
    repeated_digests = save(
        windows.groupBy("window")
        .agg(F.sum("copies").alias("seen"))
        .filter(col("seen") > 1)
    )
    repeated_windows = windows.join(repeated_digests, "window", "left_semi")
    return _aggregate_spans(
        repeated_windows, "stretch", f"number * {step}", f"number * {step} + {width}"
    ).select("stretch", inline("spans").alias("first", "last"))


def _aggregate_spans(
    ranges: DataFrame, group_col: str, start_expr: str, end_expr: str
) -> DataFrame:
    """Group ranges by ``group_col`` and merge them into maximal spans."""
    span = expr(
        f"named_struct('start', bigint({start_expr}), 'end', bigint({end_expr}))"
    )
    grouped_spans = ranges.groupBy(group_col).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    return grouped_spans.withColumn(
        "spans", arrow_udf(_merge_spans, _SPANS_TYPE)("spans")
    )


def _digest(content: Column | str) -> Column:
    return unhex(sha2(content, 256))


def _merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges per group. Starts and ends must be sorted in each group."""
    is_new_range = is_run_start(group_ids)
    is_new_range[1:] |= starts[1:] > ends[:-1]
    return (
        group_ids[is_new_range],
        starts[is_new_range],
        ends[np.roll(is_new_range, -1)],
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    return _ranges_to_spans(len(spans), *_spans_to_ranges(spans))


def _union_byte_and_word_spans(
    texts: pa.Array, spans: pa.Array, runs: pa.Array
) -> pa.Array:
    """Convert the word-code spans in ``runs`` to text offsets and union them with ``spans``."""
    encoded_ranges = _spans_to_ranges(runs)
    decoded_ranges = encoded_ranges[0], *decode_ranges(
        Ragged.from_arrow(texts), *encoded_ranges
    )
    row_indices, *bounds = map(
        np.concatenate, zip(_spans_to_ranges(spans), decoded_ranges)
    )
    # Sorting starts and ends independently removes nesting but covers the same bytes.
    starts, ends = (bound[np.lexsort((bound, row_indices))] for bound in bounds)
    return _ranges_to_spans(len(spans), np.sort(row_indices), starts, ends)


def _spans_to_ranges(spans: pa.Array) -> tuple[np.ndarray, ...]:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0)),
        starts,
        ends,
    )


def _ranges_to_spans(num_rows: int, *ranges: np.ndarray) -> pa.Array:
    row_indices, starts, ends = _merge_ranges(*ranges)
    return lists(
        records(start=starts, end=ends),
        np.searchsorted(row_indices, range(num_rows + 1)),
    )


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _extract_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts, spans)], pa.binary()
    )


def _extract_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    return pa.array(
        ["".join(map(decode, parts)) for parts in _iter_retained_parts(texts, spans)]
    )
