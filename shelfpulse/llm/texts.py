"""Tokenization, hashing and memory-bounded chunking for Arrow text columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfpulse.llm.ragged import lists, lengths_to_offsets, run_offsets

CHUNK_BYTES = 1 << 21
HASH_SEED = 42

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def iter_chunks(sizes: np.ndarray, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices whose total size is at most ``chunk_size`` plus the size of one row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_size).tolist()
    return map(slice, bounds, bounds[1:])


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts, keeping working memory independent of Spark's batch size."""
    return iter_chunks(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns.

    Null texts are passed as empty strings.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        extra_columns = columns[1:]
        return pa.concat_arrays(
            [
                func(texts[chunk], *(column[chunk] for column in extra_columns))
                for chunk in iter_text_chunks(texts, chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, result_type)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace (space, tab, LF, VT, FF, CR), dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    if is_word.all():
        return tokens
    return lists(
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string. Matches Spark's ``xxhash64``, read as unsigned."""
    hash_fn = xxhash.xxh64_intdigest
    items = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array([hash_fn(item, HASH_SEED) for item in items], np.uint64)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range."""
    hash_fn = xxhash.xxh64_intdigest
    raw_bytes = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist())
    return np.array(
        [hash_fn(raw_bytes[start:end], HASH_SEED) for start, end in ranges], np.uint64
    )


def rolling_hashes(data: np.ndarray, width: int, dtype: type = np.uint64) -> np.ndarray:
    """Return the Karp-Rabin hash of every ``width``-byte window. The high bits are the best mixed.

    Windows are doubled and extended following the binary digits of ``width``, so only a few array
    passes are needed.
    """
    if len(data) < width:
        return np.empty(0, dtype)
    modulus = int(np.iinfo(dtype).max) + 1
    base = dtype(GOLDEN_RATIO_64 % modulus)
    byte_hashes = (data.astype(dtype) + dtype(1)) * base
    hashes, current_width = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * dtype(pow(GOLDEN_RATIO_64, current_width, modulus))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + byte_hashes[current_width:]
            current_width += 1
    return hashes


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit keys, with its standard constants."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
