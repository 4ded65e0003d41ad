"""Language identification: predict the language whose PPM model best compresses the text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, octet_length, xxhash64

from shelfpulse.llm.documents import with_struct_fields
from shelfpulse.llm.ppm import (
    MAX_ORDER,
    ContextLevel,
    extract_byte_ngrams,
    compute_code_lengths,
    build_context_tree,
)
from shelfpulse.llm.ragged import Ragged, encode, records
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.llm.texts import iter_text_chunks, make_text_udf

UNDETERMINED = "und"
SAMPLE_BYTES = 1 << 23
MAX_LANGUAGES = 1024


class LanguageIdentifier:
    """One PPM model per lang value in ``labelled_df``, with contexts of up to ``order`` bytes.

    Training uses a deterministic random sample of whole, distinct texts. ``sample_bytes`` is split
    evenly across languages, and each may exceed its quota by one text. This bounds the size of the
    broadcast models. Rows with a null lang, or a null or empty text, are ignored.
    """

    def __init__(
        self, labelled_df: DataFrame, order: int = 3, sample_bytes: int = SAMPLE_BYTES
    ):
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        counts = (
            _sample_training_texts(labelled_df, sample_bytes)
            .mapInArrow(
                partial(_count_ngrams, order=order),
                "lang string, gram long, count long",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        self.languages = sorted(counts["lang"].unique().to_pylist())
        trees = {}
        for language in self.languages:
            ngrams = counts.filter(pc.equal(counts["lang"], language))
            tree = build_context_tree(
                ngrams["gram"].to_numpy(), ngrams["count"].to_numpy(), order
            )
            trees[language] = [tuple(level) for level in tree]
        self._predict = partial(
            _predict_languages,
            trees=labelled_df.sparkSession.sparkContext.broadcast(trees),
            order=order,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of lang_pred, score and bits_per_byte, based only on the full text.

        lang_pred is the language with the shortest code length, with ties broken by name. score is
        its posterior probability among the trained languages. A text that is null or has no letters
        gets ``und``, score 0 and null bits_per_byte, as does every text if no language was trained.
        """
        return_type = "struct<lang_pred: string, score: double, bits_per_byte: double>"
        return make_text_udf(self._predict, return_type)(text)

    def with_languages(self, docs: DataFrame) -> DataFrame:
        """Add the ``predict`` fields as columns. Rows are scored independently; ids are ignored."""
        return with_struct_fields(docs, self.predict("text"))

    def without_unidentified(
        self, docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Drop rows that are ``und``, score below ``min_score`` or exceed ``max_bits_per_byte``."""
        prediction = self.predict("text")
        return docs.filter(
            (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    valid_df = labelled_df.filter(col("lang").isNotNull() & (col("text") != "")).select(
        col("lang").cast("string"),
        "text",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    text_bytes = octet_length("text")
    lang_stats_df = checkpoint_to_parquet(
        valid_df.groupBy("lang").agg(
            F.sum(text_bytes).alias("bytes"), F.min("draw").alias("first_draw")
        )
    )
    n_languages = lang_stats_df.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} are supported"
        )
    quota_bytes = sample_bytes / max(n_languages, 1)
    # Downsample to about twice the quota first to keep the shuffle and the window small.
    is_sampled = col("draw") <= greatest(2 * quota_bytes / col("bytes"), "first_draw")
    cumulative_window = Window.partitionBy("lang").orderBy("draw", "text")
    return (
        valid_df.join(broadcast(lang_stats_df), "lang")
        .filter(is_sampled)
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn("before", F.sum(text_bytes).over(cumulative_window) - text_bytes)
        .filter(col("before") < quota_bytes)
        .select("lang", "text")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                ngrams = extract_byte_ngrams(Ragged.from_arrow(texts[chunk]), order)
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _predict_languages(column: pa.Array, trees: Broadcast, order: int) -> pa.Array:
    models = {
        lang: [ContextLevel(*level) for level in tree]
        for lang, tree in trees.value.items()
    }
    lang_indices = np.full(len(column), len(models))
    scores = np.zeros(len(column))
    bits_per_byte = np.full(len(column), np.nan)
    has_letter = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
    if models:
        texts = Ragged.from_arrow(column.filter(has_letter))
        indices, ngrams = encode(extract_byte_ngrams(texts, order))
        bits = np.array(
            [
                texts.sums(compute_code_lengths(tree, ngrams.to_numpy())[indices])
                for tree in models.values()
            ]
        )
        min_bits = bits.min(axis=0)
        lang_indices[has_letter] = bits.argmin(axis=0)
        scores[has_letter] = 1 / np.exp2(min_bits - bits).sum(axis=0)
        bits_per_byte[has_letter] = min_bits / texts.lengths
    return records(
        lang_pred=pa.array([*models, UNDETERMINED]).take(lang_indices),
        score=scores,
        bits_per_byte=pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
    )
