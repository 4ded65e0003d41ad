"""Text scoring with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. Tokens and
n-grams are identified by 64-bit hashes. A token's probability starts from its add-0.1 unigram
estimate and is interpolated with its relative frequency in each longer context. The interpolation
weight grows with the context count, which limits the impact of rare contexts and Bloom filter
false positives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.llm.bloom_counts import (
    BITS_PER_ENTRY,
    LEVEL_COUNTS,
    KEY_COUNTS_SCHEMA,
    BloomCounts,
    partition_keys,
    read_levels,
    count_keys,
)
from shelfpulse.llm.documents import document_key, join_results
from shelfpulse.llm.ragged import Ragged, is_run_start
from shelfpulse.llm.steps import checkpoint_to_parquet, workspace
from shelfpulse.llm.texts import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    mix64,
    iter_text_chunks,
    make_text_udf,
)
from shelfpulse.llm.vocabulary import PSEUDO_COUNT, Vocabulary, tokenize

MAX_BROADCAST_BYTES = 1 << 27

_NGRAMS_PER_BLOCK = 1 << 21

# Returns the quantized count level of each key.
_Probe = Callable[[np.ndarray], np.ndarray]


class Smoothing(NamedTuple):
    """Interpolation parameters.

    A context with count c has weight ``max_weight * c / (c + half_count)``.
    """

    max_weight: float = 0.6
    half_count: float = 50.0


class LanguageModel:
    """A model of all n-grams of up to ``order`` tokens in the texts of ``training_df``.

    A null text is treated as empty and contains only the end token. Duplicate rows are each
    counted. If the training table is empty, every token has probability 1.
    """

    def __init__(
        self,
        training_df: DataFrame,
        order: int = 2,
        smoothing: Smoothing = Smoothing(),
        bits_per_entry: int = BITS_PER_ENTRY,
    ):
        if order < 1:
            raise ValueError("order must be positive")
        self.vocabulary = Vocabulary(training_df)
        n_blocks = order * self.vocabulary.tokens // _NGRAMS_PER_BLOCK + 1
        key_counts_df = training_df.select("text").mapInArrow(
            lambda batches: count_keys(_iter_training_keys(batches, order), n_blocks),
            KEY_COUNTS_SCHEMA,
        )
        self.counts = BloomCounts(key_counts_df, n_blocks, bits_per_entry)
        self._scorer = _Scorer(order, self.vocabulary.mass, smoothing)

    def with_scores(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add score, the log10 probability of the full text. Ids may be null or duplicated.

        A filter of at most ``max_broadcast_bytes`` is broadcast, so scoring needs no shuffle. A
        larger filter stays distributed and lookups are shuffled to it, with identical results.
        """
        if self.counts.size_bytes > max_broadcast_bytes:
            return join_results(docs, self._scores_by_shuffle(docs))
        scorer = self._scorer
        broadcast_filter = self.counts.broadcast()
        score_udf = make_text_udf(
            lambda texts: scorer.scores(
                texts, partial(read_levels, *broadcast_filter.value)
            ),
            "double",
        )
        return docs.withColumn("score", score_udf("text"))

    def _scores_by_shuffle(self, docs: DataFrame) -> DataFrame:
        scorer = self._scorer
        n_blocks = self.counts.blocks

        def get_lookup_keys(rows: pa.Table) -> np.ndarray:
            keys = np.sort(
                _all_keys(tokenize(rows["text"].combine_chunks()), scorer.order)
            )
            return keys[is_run_start(keys)]

        def build_requests(rows: pa.Table) -> pa.Table:
            block_ids, block_keys = partition_keys(get_lookup_keys(rows), n_blocks)
            group_ids = np.full(len(block_ids), rows["asker"][0].as_py())
            return pa.table(
                {"asker": group_ids, "block": block_ids, "keys": block_keys.to_arrow()}
            )

        def score_group(rows: pa.Table, responses: pa.Table) -> pa.Table:
            # Blocks are key ranges, so sorting by block aligns the responses with the sorted keys.
            keys = get_lookup_keys(rows)
            levels = Ragged.from_arrow(responses.sort_by("block")["levels"]).values
            scores = scorer.scores(
                rows["text"].combine_chunks(),
                lambda probes: levels[np.searchsorted(keys, probes)],
            )
            return rows.select(["key"]).append_column("score", scores)

        with workspace(docs.sparkSession) as save:
            texts_df = save(docs.select(document_key(), "text").distinct())
            n_bytes = (
                texts_df.agg(F.sum(coalesce_zero(octet_length("text")) + 1)).first()[0]
                or 0
            )
            group_id = pmod(xxhash64("key"), lit(n_bytes // CHUNK_BYTES + 1))
            text_groups = texts_df.withColumn("asker", group_id).groupBy("asker")
            requests_df = text_groups.applyInArrow(
                build_requests, "asker bigint, block int, keys binary"
            )
            responses = save(self.counts.answer(requests_df)).groupBy("asker")
            schema = texts_df.select("key").schema.add("score", "double")
            return checkpoint_to_parquet(
                text_groups.cogroup(responses).applyInArrow(score_group, schema)
            )


class _Scorer(NamedTuple):
    order: int
    unigram_mass: float
    smoothing: Smoothing

    def scores(self, texts: pa.Array, probe: _Probe) -> pa.Array:
        tokens = tokenize(texts)
        counts_by_order = (
            _lookup_counts(probe, keys) for keys in _ngram_keys(tokens, self.order)
        )
        counts = next(counts_by_order)
        probs = (counts + PSEUDO_COUNT) / self.unigram_mass
        for raw_counts, initial_count in zip(
            counts_by_order, _lookup_counts(probe, _initial_context_keys(self.order))
        ):
            context_counts = _lag_values(counts, tokens, initial_count)
            # An n-gram's count cannot exceed that of its prefix or suffix, so capping it corrects
            # many false positives.
            counts = np.minimum(raw_counts, np.minimum(context_counts, counts))
            weight = (
                self.smoothing.max_weight
                * context_counts
                / (context_counts + self.smoothing.half_count)
            )
            probs = (
                weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probs
            )
        return pa.array(tokens.sums(np.log10(np.minimum(probs, 1))))


def _lookup_counts(probe: _Probe, keys: np.ndarray) -> np.ndarray:
    """Look up counts, probing distinct keys in sorted order to read filter blocks sequentially."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return LEVEL_COUNTS[probe(unique_keys)][inverse]


def _initial_context_keys(order: int) -> np.ndarray:
    """Return the start-of-text context key for each context length."""
    return mix64(np.arange(1, order, dtype=np.uint64))


def _lag_values(
    values: np.ndarray, tokens: Ragged, fill_value: np.generic
) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[tokens.firsts()] = fill_value
    return lagged


def _ngram_keys(tokens: Ragged, order: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n from 1 to ``order``."""
    keys = tokens.values
    yield keys
    for initial_key in _initial_context_keys(order):
        keys = mix64(
            _lag_values(keys, tokens, initial_key) * np.uint64(GOLDEN_RATIO_64)
            + tokens.values
        )
        yield keys


def _all_keys(tokens: Ragged, order: int) -> np.ndarray:
    return np.concatenate(
        [*_ngram_keys(tokens, order), _initial_context_keys(order).repeat(tokens.size)]
    )


def _iter_training_keys(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            yield _all_keys(tokenize(batch["text"][chunk]), order)
