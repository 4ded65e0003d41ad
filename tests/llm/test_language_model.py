"""Test base scores, Bloom filter error rates and n-gram model scores on synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm.bloom_counts import (
    LEVEL_COUNTS,
    BloomCounts,
    read_levels,
    count_keys,
)
from shelfpulse.llm.language_model import LanguageModel, Smoothing
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows


def generate_markov_text(seed: int, num_words: int = 120) -> str:
    """Generate a text in which each word has only two possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (state * 7 + rng.randint(1, 2)) % 101
        words.append(f"W{state}")
    return " ".join(words)


TRAINING_ROWS = [*edge_case_rows(), *((i, generate_markov_text(i)) for i in range(200))]
HELD_OUT_TEXT = generate_markov_text(999)
SCORING_ROWS = [
    *TRAINING_ROWS,
    (900, HELD_OUT_TEXT),
    (901, " ".join(reversed(HELD_OUT_TEXT.split()))),
    (902, "new words"),
]


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), " end"]


def reference_trigram_score(text: str, counts: Counter, mass: float) -> float:
    """Apply the model's scoring formula to exact counts, using the same quantisation."""

    def quantise_count(ngram: list[str]) -> float:
        level = counts[tuple(ngram)].bit_length()
        return level if level < 2 else math.log(2) * 2**level - 0.5

    padded = [" start"] * 2 + tokenize(text)
    log_prob = 0
    smoothing = Smoothing()
    for i in range(2, len(padded)):
        prob = (quantise_count(padded[i : i + 1]) + 0.1) / mass
        for n in (1, 2):
            context_count = quantise_count(padded[i - n : i])
            ngram_count = quantise_count(padded[i - n : i + 1])
            weight = (
                smoothing.max_weight
                * context_count
                / (context_count + smoothing.half_count)
            )
            prob = weight * ngram_count / max(context_count, 1) + (1 - weight) * prob
        log_prob += math.log10(prob)
    return log_prob


@pytest.fixture(scope="module")
def model(spark):
    """Train a trigram model with enough Bloom filter bits to avoid errors on this small corpus."""
    return LanguageModel(documents(spark, TRAINING_ROWS), order=3, bits_per_entry=2000)


def test_base_scores_are_exact_for_broadcast_and_joined_words(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    mass = counts.total() + 0.1 * (len(counts) + 1)
    actual = model.vocabulary.with_base_scores(
        documents(spark, SCORING_ROWS), 150
    ).collect()

    assert (model.vocabulary.tokens, model.vocabulary.size) == (
        counts.total(),
        len(counts),
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(SCORING_ROWS)
    assert_extra_columns_preserved(actual)
    for row in actual:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / mass) for c in token_counts)
        )


def test_scores_match_reference_with_and_without_filter_broadcast(spark, model):
    counts = Counter()
    for _, text in TRAINING_ROWS:
        padded = [" start"] * 2 + tokenize(text)
        counts.update([(" start",), (" start",) * 2])
        for i in range(2, len(padded)):
            counts.update(tuple(padded[i - n : i + 1]) for n in range(3))
    docs = documents(spark, SCORING_ROWS)
    actual = rows(model.with_scores(docs), "doc_id", "text", "score")

    assert_same_rows(
        rows(model.with_scores(docs, 0), "doc_id", "text", "score"), actual
    )
    for _, text, score in actual:
        assert score == pytest.approx(
            reference_trigram_score(text, counts, model.vocabulary.mass), rel=1e-3
        )
    scores = {doc_id: score for doc_id, _, score in actual}
    assert scores[900] > scores[901] / 3


def test_bloom_counts_never_underestimate_and_rarely_overestimate(spark):
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(2, len(keys)), 5000)
    partitions = np.array_split(rng.permutation(keys.repeat(counts)), 2)
    partial_counts = pa.Table.from_batches(
        [batch for part in partitions for batch in count_keys([part], 7)]
    )
    bloom = BloomCounts(spark.createDataFrame(partial_counts), blocks=7)
    filter_data = bloom.broadcast().value

    estimates = LEVEL_COUNTS[read_levels(*filter_data, keys)]
    level_errors = np.floor(np.log2(estimates)) - np.floor(np.log2(counts))
    assert (level_errors >= 0).all()
    assert (level_errors > 0).mean() < 0.03
    assert estimates.sum() == pytest.approx(counts.sum(), rel=0.06)
    assert (read_levels(*filter_data, absent_keys) > 0).mean() < 0.03
    assert bloom.size_bytes < 3 * len(keys)


def test_empty_model_returns_zero_log_probability(spark):
    empty_model = LanguageModel(documents(spark, []))
    docs = documents(spark, [(1, "a b")])
    scored_df = empty_model.vocabulary.with_base_scores(empty_model.with_scores(docs))
    assert rows(scored_df, "n_known", "base_score", "score") == [(0, 0.0, 0.0)]
