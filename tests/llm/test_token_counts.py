"""Test token counts against the tokenizers library on synthetic texts."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfpulse.llm.ragged import Ragged
from shelfpulse.llm.token_counts import count_tokens, load_merges, with_token_counts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)

FRAGMENTS = (
    *" \t\n\r\x1c\x85 　'sStdm1²!.é中😀́꟎",
    *("re", "ll", "ve", "aaa", "  ", "the", "<|endoftext|>", "<|endof", "text|>"),
)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library_count(folder):
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def merges(folder):
    return load_merges(folder / "byte_bpe_50k.json")


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_counts_match_tokenizers_library(merges, library_count, texts):
    counts = count_tokens(Ragged.from_arrow(pa.array(texts)), merges)
    assert counts.tolist() == list(map(library_count, texts))


def test_handles_edge_case_rows_and_very_long_pre_tokens(spark, library_count):
    long_texts = [
        "a" * 50_001,
        " " * 9000 + "x",
        generate_text(1, 1000).replace(" ", ""),
        "-=" * 3000,
    ]
    corpus = [*edge_case_rows(), *enumerate(long_texts)]
    docs = documents(spark, corpus).withColumn("n_tokens", lit("stale"))
    actual = with_token_counts(docs).collect()
    assert_extra_columns_preserved(actual)
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        (doc_id, library_count(text)) for doc_id, text in corpus
    )


def test_invalid_utf8_counts_as_replacement_character(spark, library_count):
    # Synthetic corrupt text: 0xff is not valid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert with_token_counts(docs).first().n_tokens == library_count("a�b")


def test_rejects_non_byte_level_tokenizers(folder):
    with pytest.raises(ValueError, match="byte-level"):
        load_merges(folder / "word_bpe_49k.json")
