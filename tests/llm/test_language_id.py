"""Test PPM code lengths against a reference coder, and predictions on synthetic languages."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm.language_id import LanguageIdentifier
from shelfpulse.llm.ppm import (
    extract_byte_ngrams,
    compute_code_lengths,
    build_context_tree,
)
from shelfpulse.llm.ragged import Ragged
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows

ALPHABETS = {"aa": "aaabcdeefghi", "bb": "abbcddefgghiö", "cc": "абвгдеж"}
TRAINING_TEXTS = [b"abracadabra", b"a banana band", generate_text(1, 80).encode()]


def extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    return extract_byte_ngrams(Ragged.from_arrow(pa.array(texts)), order)


def reference_code_length(text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    for sample in (b"\xff" * order + sample for sample in TRAINING_TEXTS):
        for i in range(order, len(sample)):
            for context_len in range(order + 1):
                context_counts[sample[i - context_len : i]][sample[i]] += 1
    padded, bits = b"\xff" * order + text, 0
    for i in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None, (context_counts[padded[i - n : i]] for n in range(order, -1, -1))
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[padded[i]] or len(counts)))
            if padded[i] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(order):
    tree = build_context_tree(
        *np.unique(extract_ngrams(TRAINING_TEXTS, order), return_counts=True), order
    )
    for text in (b"abracadabra", b"bandana?", generate_text(2, 30).encode(), b"\x00"):
        bits = compute_code_lengths(tree, extract_ngrams([text], order)).sum()
        assert bits == pytest.approx(reference_code_length(text, order))
        successors = extract_ngrams([text], order)[-1] >> 8 << 8 | np.arange(256)
        assert np.exp2(-compute_code_lengths(tree, successors)).sum() == pytest.approx(
            1
        )


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (n, generate_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(100)
    ]
    unusable_rows = [(1, None, "dd"), (2, "", "ee"), *edge_case_rows()]
    return LanguageIdentifier(
        documents(spark, labelled_rows * 2 + unusable_rows), sample_bytes=30_000
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, identifier):
    unseen_rows = [
        (n, generate_text(~n, 25, ALPHABETS[lang]), "cc", lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    actual = identifier.with_languages(documents(spark, unseen_rows)).collect()
    assert identifier.languages == list(ALPHABETS)
    assert all(row.lang_pred == row.source and row.score > 0.99 for row in actual)


def test_texts_without_letters_are_undetermined(spark, identifier):
    corpus = [*edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "中")]
    actual = identifier.with_languages(documents(spark, corpus)).collect()
    assert len(actual) == len(corpus)
    assert_extra_columns_preserved(actual)
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_drops_undetermined_and_unknown_language_texts(spark, identifier):
    corpus = [
        (1, generate_text(-1, 40, ALPHABETS["aa"])),
        (2, None),
        (3, "42"),
        (4, "中文" * 40),
    ]
    assert rows(
        identifier.without_unidentified(documents(spark, corpus)), "doc_id"
    ) == [(1,)]


def test_ties_break_alphabetically_and_tiny_sample_keeps_all_languages(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    predictions_df = LanguageIdentifier(docs, sample_bytes=1).with_languages(docs)
    assert rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "words")])
    assert rows(LanguageIdentifier(docs).with_languages(docs), "lang_pred") == [
        ("und",)
    ]
