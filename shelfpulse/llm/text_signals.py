"""Per-document text quality signals: length, symbol counts and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.llm.documents import with_struct_fields
from shelfpulse.llm.ragged import Ragged, encode, records
from shelfpulse.llm.texts import split_words, make_text_udf

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_CHUNK_BYTES = 1 << 17
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add quality signals computed over each full text. Null is treated as empty; IDs are ignored.

    - n_words: the number of words
    - word_chars: the number of code points in those words
    - n_symbols: the number of characters that are one of ``#*$%&|<>``
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line
    - n_repeat_words: the number of words covered by trigrams that occur more than once in the text
    - base_failed: true if there are fewer than 50 words, or over half are in repeated trigrams
    """
    result_type = (
        "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
        " n_repeat_words: bigint, base_failed: boolean>"
    )
    return with_struct_fields(
        docs, make_text_udf(_compute_signals, result_type, _CHUNK_BYTES)("text")
    )


def _compute_signals(column: pa.Array) -> pa.Array:
    texts = Ragged.from_arrow(column)
    lines_by_text = pc.split_pattern(column, "\n")
    lines = Ragged(encode(lines_by_text.values)[0], lines_by_text.offsets.to_numpy())
    words_by_line = split_words(lines_by_text.values)
    word_ids, vocabulary = encode(words_by_line.values)
    words = Ragged(word_ids, words_by_line.offsets.to_numpy()[lines.offsets])

    is_duplicate = words_by_line.value_lengths().to_numpy() > 0
    is_duplicate[
        np.unique(_factorize_pairs(lines.owners(), lines.values), return_index=True)[1]
    ] = False
    n_words = words.lengths
    n_repeat_words = words.sums(_in_repeated_trigram(words))
    return records(
        n_words=n_words,
        word_chars=words.sums(pc.utf8_length(vocabulary).to_numpy()[word_ids]),
        n_symbols=texts.sums(
            np.frombuffer(texts.values.tobytes().translate(_IS_SYMBOL), bool)
        ),
        n_dup_lines=lines.sums(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=(n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def _in_repeated_trigram(words: Ragged) -> np.ndarray:
    # Scope word IDs to each text so that trigrams can only match within the same text.
    word_ids = _factorize_pairs(words.owners(), words.values)
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:])
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[starts], word_ids[starts + 1]), word_ids[starts + 2]
    )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct (left, right) pair. Values must be small integers."""
    return encode(left * (right.max(initial=0) + 1) + right)[0]
