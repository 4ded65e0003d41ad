"""Exact corpus word counts, and the unigram score that other models use as a baseline."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    first,
    floor,
    lit,
    log10,
    log2,
    when,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.llm.documents import document_key, join_results
from shelfpulse.llm.ragged import (
    Ragged,
    encode,
    find,
    lists,
    lengths_to_offsets,
    records,
    run_offsets,
)
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.llm.texts import (
    split_words,
    hash_strings,
    iter_text_chunks,
    make_text_udf,
)

PSEUDO_COUNT = 0.1
MAX_BROADCAST_WORDS = 1 << 20

# Words never contain a newline, so its hash can serve as the end-of-text token.
_END_TOKEN = hash_strings(pa.array(["\n"]))[0]


def tokenize(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's ASCII-lowercased words, followed by the end token."""
    words = split_words(pc.ascii_lower(texts))
    indices, distinct = encode(words.values)
    offsets = words.offsets.to_numpy()
    tokens = np.insert(hash_strings(distinct)[indices], offsets[1:], _END_TOKEN)
    return Ragged(tokens, offsets + np.arange(len(offsets)))


class Vocabulary:
    """Token frequencies over the texts in ``train_docs``. Null texts are treated as empty.

    ``tokens`` is the sum of all counts and ``size`` the number of distinct tokens.
    """

    def __init__(self, train_docs: DataFrame):
        partial_counts = train_docs.select("text").mapInArrow(
            lambda batches: map(_count_token_frequencies, batches),
            "token bigint, count bigint",
        )
        self.table = checkpoint_to_parquet(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        # Frequency histogram with one bucket per power of two, most frequent tokens first.
        self._bands = (
            self.table.groupBy(floor(log2("count")))
            .agg(
                F.min("count").alias("least"),
                count("*").alias("size"),
                F.sum("count").alias("tokens"),
            )
            .collect()
        )
        self._bands.sort(key=lambda bucket: -bucket.least)
        self.size = sum(bucket.size for bucket in self._bands)
        self.tokens = sum(bucket.tokens for bucket in self._bands)

    @property
    def mass(self) -> float:
        """Sum of all counts and pseudo-counts, with one extra pseudo-count for unknown tokens."""
        return self.tokens + PSEUDO_COUNT * (self.size + 1)

    def with_base_scores(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Add n_tokens, n_known and base_score, the text's unigram log10 probability.

        At most ``max_broadcast_words`` of the most frequent tokens are broadcast. Only the others
        are joined, and they are too rare to cause skew. Ids may be null or duplicated.
        """
        score_udf = make_text_udf(
            partial(
                _score_frequent_tokens,
                frequent=self._most_frequent(max_broadcast_words),
            ),
            "struct<n_tokens: bigint, known: bigint, total: double, rest: array<bigint>>",
        )
        partial_scores = docs.select(document_key(), score_udf("text").alias("part"))
        rare_tokens = partial_scores.dropDuplicates(["key"]).select(
            "key",
            "part.n_tokens",
            "part.known",
            "part.total",
            explode_outer("part.rest").alias("token"),
        )
        log_count = when(
            col("token").isNotNull(), log10(coalesce_zero("count") + PSEUDO_COUNT)
        )
        total = first("total") + coalesce_zero(F.sum(log_count))
        scores = (
            rare_tokens.join(self.table, "token", "left")
            .groupBy("key", "n_tokens")
            .agg(
                (first("known") + count("count")).alias("n_known"),
                (total - col("n_tokens") * log10(lit(self.mass))).alias("base_score"),
            )
        )
        return join_results(docs, checkpoint_to_parquet(scores))

    def _most_frequent(self, limit: int) -> Broadcast:
        n_buckets = np.searchsorted(
            np.cumsum([bucket.size for bucket in self._bands]), limit, "right"
        )
        min_count = self._bands[n_buckets - 1].least if n_buckets else self.tokens + 1
        rows = self.table.filter(col("count") >= min_count).toArrow()
        tokens = rows["token"].to_numpy().view(np.uint64)
        order = np.argsort(tokens)
        sc = self.table.sparkSession.sparkContext
        return sc.broadcast((tokens[order], rows["count"].to_numpy()[order]))


def _count_token_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"]
    tokens = np.concatenate(
        [tokenize(texts[chunk]).values for chunk in iter_text_chunks(texts)]
    )
    tokens.sort()
    offsets = run_offsets(tokens)
    return pa.record_batch(
        {"token": tokens[offsets[:-1]].view(np.int64), "count": np.diff(offsets)}
    )


def _score_frequent_tokens(texts: pa.Array, frequent: Broadcast) -> pa.Array:
    """Count and score the frequent tokens of each text, and list the remaining tokens."""
    known_tokens, known_counts = frequent.value
    tokens = tokenize(texts)
    distinct, indices = np.unique(tokens.values, return_inverse=True)
    is_found, positions = find(known_tokens, distinct)
    log_counts = np.zeros(len(distinct))
    log_counts[is_found] = np.log10(known_counts[positions] + PSEUDO_COUNT)
    is_known = is_found[indices]
    n_known = tokens.sums(is_known)
    return records(
        n_tokens=tokens.lengths,
        known=n_known,
        total=tokens.sums(log_counts[indices]),
        rest=lists(
            tokens.values[~is_known].view(np.int64),
            lengths_to_offsets(tokens.lengths - n_known),
        ),
    )
