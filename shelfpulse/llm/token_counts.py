"""Token counts for a byte-level BPE vocabulary, computed with vectorized merges.

Each chunk of texts is split into pre-tokens, which are deduplicated and stored as one ragged array
of symbols. Each iteration merges every occurrence of each sequence's lowest-rank pair, across all
sequences at once. A sequence is finished when it has no mergeable pair, and its remaining symbols
are its tokens. No shuffle is needed, and token ids are not retained.
"""

import json
import os
import re
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import pre_tokenizers

from shelfpulse.llm.ragged import Ragged, encode, lengths_to_offsets
from shelfpulse.llm.texts import make_text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 1 << 22
_NO_MERGE = np.iinfo(np.int32).max
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that, with a leading apostrophe, the byte-level regex matches as separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class BpeMerges(NamedTuple):
    """BPE lookup tables: each byte's symbol id, and the merge pairs and results indexed by rank.

    ``is_seam[256 * left + right]`` is true if no merge ever joins those two adjacent bytes.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    is_seam: np.ndarray
    added_tokens: list[bytes]


def with_token_counts(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Add n_tokens, matching ``tokenizers`` on the full text with no special tokens inserted.

    The tokenizer file is read once on the driver and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. A special token in the text counts as one. A null or empty text has 0
    tokens, and invalid UTF-8 bytes count as U+FFFD. Each row is counted independently.
    """
    merges = load_merges(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    merges_bc = docs.sparkSession.sparkContext.broadcast(tuple(merges))
    count_udf = make_text_udf(
        partial(_count_tokens_arrow, merges=merges_bc), "bigint", _CHUNK_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(make_valid_utf8("text")))


def load_merges(tokenizer_file: str | Path) -> BpeMerges:
    """Load a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
    spec = json.loads(Path(tokenizer_file).read_bytes())
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    vocab = spec["model"]["vocab"]
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    ]
    # The format maps printable Latin-1 bytes to themselves and the rest to U+0100 and up.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    byte_to_char = [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    is_boundary = np.ones(256 * 256, bool)
    is_boundary[
        [char_to_byte[left[-1]] * 256 + char_to_byte[right[0]] for left, right in rules]
    ] = False
    added_tokens = [token["content"].encode() for token in spec["added_tokens"]]
    return BpeMerges(
        byte_symbols=np.array([vocab[char] for char in byte_to_char], np.int64),
        pairs=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        ),
        results=np.array([vocab[left + right] for left, right in rules], np.int64),
        is_seam=is_boundary,
        added_tokens=sorted(added_tokens, key=len, reverse=True),
    )


def count_tokens(texts: Ragged, merges: BpeMerges) -> np.ndarray:
    """Return the number of tokens in each UTF-8 text."""
    added_starts, added_ends = _find_added_tokens(texts, merges.added_tokens)
    boundaries = np.sort(np.concatenate([texts.offsets, added_starts, added_ends]))
    is_start = _is_pre_token_start(Ragged(texts.values, boundaries))
    for start, end in zip(added_starts, added_ends):
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    indices, distinct = encode(
        Ragged(texts.values, np.append(starts, len(is_start))).to_arrow()
    )
    counts = _count_bpe_tokens(Ragged.from_arrow(distinct), merges)[indices]
    counts[np.searchsorted(starts, added_starts)] = 1
    return Ragged(counts, np.searchsorted(starts, texts.offsets)).sums(counts)


def _count_tokens_arrow(texts: pa.Array, merges: Broadcast) -> pa.Array:
    return pa.array(count_tokens(Ragged.from_arrow(texts), BpeMerges(*merges.value)))


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _count_bpe_tokens(pre_tokens: Ragged, merges: BpeMerges) -> np.ndarray:
    """Count the BPE tokens in each pre-token.

    A sequence needs one iteration per merge rank it uses, so pre-tokens are first split at
    boundaries that no merge crosses, which shortens very long ones.
    """
    data = pre_tokens.values
    is_start = np.zeros(len(pre_tokens.values) + 1, bool)
    is_start[1:-1] = merges.is_seam[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[pre_tokens.offsets] = True
    segments = Ragged(data, np.flatnonzero(is_start))
    counts = _count_symbols_after_merges(segments, merges)
    return Ragged(counts, np.searchsorted(segments.offsets, pre_tokens.offsets)).sums(
        counts
    )


def _count_symbols_after_merges(segments: Ragged, merges: BpeMerges) -> np.ndarray:
    counts = segments.lengths
    active = np.arange(segments.size)
    sequences = Ragged(merges.byte_symbols[segments.values], segments.offsets)
    while len(active):
        symbols = sequences.values
        lengths = sequences.lengths
        ranks = merges.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
        ranks[ranks < 0] = ranks[sequences.offsets[1:] - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, sequences.offsets[:-1])
        has_merge = min_ranks != _NO_MERGE
        keep_mask = np.repeat(has_merge, lengths)
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_idx] = merges.results[ranks[merge_idx]]
        keep_mask[merge_idx + 1] = False
        active = active[has_merge]
        counts[active] = sequences.sums(keep_mask)[has_merge]
        sequences = Ragged(symbols[keep_mask], lengths_to_offsets(counts[active]))
    return counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (as in "aaaa"), from the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


def _find_added_tokens(texts: Ragged, tokens: list[bytes]) -> np.ndarray:
    """Return the start and end byte offsets of the added tokens in the texts."""
    raw, spans = texts.values.tobytes(), []
    if any(token in raw for token in tokens):
        pattern = re.compile(b"|".join(map(re.escape, tokens)))
        offsets = texts.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(raw, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _is_pre_token_start(texts: Ragged) -> np.ndarray:
    """Mark the bytes that start a pre-token, using a vectorized form of the byte-level regex.

    Pre-tokens are runs of letters, numbers, whitespace or other characters. The last whitespace
    character before other text is split off, and is prefixed to that text if it is a plain space.
    """
    data = texts.values
    classes = _classify_bytes(texts.values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
        256
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    indices, distinct = encode(code_points)
    class_lookup = np.array(
        [_classify_character(chr(point)) for point in distinct.to_pylist()], np.uint8
    )
    classes[non_ascii] = class_lookup[indices][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def _classify_character(char: str) -> int:
    """Classify a character by probing ``tokenizers``, as classes depend on the Unicode version."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenize(example + char)) == 1:
            return char_class
    return _SPACE
