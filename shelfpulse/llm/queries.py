"""Queries that run each operator with its production settings on ``<table>.parquet`` tables.

The input directory contains documents (doc_id, text, lang, source, n_chars), benchmark (item_id,
text) and conversations (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.llm.decontamination import with_contamination
from shelfpulse.llm.documents import in_fold
from shelfpulse.llm.language_id import LanguageIdentifier
from shelfpulse.llm.language_model import LanguageModel
from shelfpulse.llm.length_buckets import batch_by_length
from shelfpulse.llm.line_frequency import with_boilerplate
from shelfpulse.llm.repeated_passages import with_repeated_passages
from shelfpulse.llm.sharding import with_shards
from shelfpulse.llm.simhash import with_near_duplicates
from shelfpulse.llm.text_signals import with_text_signals
from shelfpulse.llm.token_counts import with_token_counts
from shelfpulse.sources.warehouse import table_path


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the documents, benchmark or conversations table."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with unigram and bigram models trained on a 90% split."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    held_out = in_fold(0, 10)
    model = LanguageModel(docs.filter(~held_out))
    return model.vocabulary.with_base_scores(model.with_scores(docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return with_near_duplicates(read_corpus_table(spark, sf_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    return with_token_counts(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 512).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum for eight shards of equal row count.

    grown_shard is null because adding a shard would recompute every shard boundary.
    """
    entries_df = read_corpus_table(spark, sf_dir).select(
        "doc_id",
        "source",
        (_text_bytes() + 1).alias("size"),
        coalesce_zero(crc32(col("text").cast("binary"))).alias("text_crc32"),
    )
    return with_shards(entries_df, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents as kept if they pass text quality checks and are not mostly boilerplate."""
    return with_boilerplate(with_text_signals(read_corpus_table(spark, sf_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        size("boilerplate_lines").cast("bigint").alias("n_boilerplate_lines"),
        "words_left",
    )


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and batch them in 16 length buckets."""
    return batch_by_length(with_token_counts(read_corpus_table(spark, sf_dir)))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: match count, closest item and edit distance."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    closest_match = get("leaks", 0)
    return with_contamination(read_corpus_table(spark, sf_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's bytes removed in repeats of 400+ bytes, and a digest of the remainder.

    A repeat of more than 50 words is often below the byte threshold and so is not removed.
    n_repeated counts the bytes in repeats of either kind, and has_repeats flags whether any exist.
    """
    docs = with_repeated_passages(
        read_corpus_table(spark, sf_dir), min_words=51, cut_words=False
    )
    repeated_bytes = aggregate(
        "repeated_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return docs.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        repeated_bytes.alias("n_repeated"),
        (size("repeated_spans") > 0).alias("has_repeats"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents with models trained on a 75% split."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier(docs.filter(~held_out)).with_languages(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _text_bytes() -> Column:
    return coalesce_zero(octet_length("text")).cast("bigint")
