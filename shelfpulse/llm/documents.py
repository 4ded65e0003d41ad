"""Helpers for joining results computed on narrow projections back to their source documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct, xxhash64


def document_key(*extra_key_cols: str) -> Column:
    """Build the join key: a struct of doc_id and a hash of text and ``extra_key_cols``.

    The struct makes joins null-safe. The hash distinguishes different texts with the same id, and
    the id spreads duplicate texts across partitions. Only duplicate rows share a key.
    """
    return struct("doc_id", xxhash64("text", *extra_key_cols).alias("content")).alias(
        "key"
    )


def wrap_in_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a document struct to avoid name collisions with ``extra_cols``."""
    return docs.select(struct("*").alias("document"), *extra_cols)


def unwrapped(wrapped_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the document struct; ``results`` replace same-named columns or are appended."""
    field_names = wrapped_df.schema["document"].dataType.names
    document_cols = {
        name.lower(): col("document")[name].alias(name) for name in field_names
    }
    result_cols = {name.lower(): result.alias(name) for name, result in results.items()}
    return wrapped_df.select(*(document_cols | result_cols).values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    wrapped_df = wrap_in_struct(docs, struct_col.alias("result"))
    field_names = wrapped_df.schema["result"].dataType.names
    return unwrapped(wrapped_df, {name: col("result")[name] for name in field_names})


def join_results(
    docs: DataFrame, results: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, onto the documents."""
    joined_df = wrap_in_struct(docs, document_key(*extra_key_cols)).join(
        results, "key", "left"
    )
    return unwrapped(
        joined_df, {name: col(name) for name in results.columns if name != "key"}
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``num_folds``, equals ``fold``.

    Returns false for a null id.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
