"""Turn raw documents into training batches using the ``shelfpulse.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
accepts an empty DataFrame, and ids may be null or duplicated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfpulse.llm.decontamination import drop_contaminated
from shelfpulse.llm.language_id import LanguageIdentifier
from shelfpulse.llm.length_buckets import batch_by_length
from shelfpulse.llm.queries import read_corpus_table
from shelfpulse.llm.repeated_passages import remove_repeated_passages
from shelfpulse.llm.simhash import remove_near_duplicates
from shelfpulse.llm.steps import checkpoint_to_parquet, workspace
from shelfpulse.llm.token_counts import with_token_counts
from shelfpulse.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as a language learned from the labeled documents.

    Texts that are null or contain no letters are dropped. A null lang alone does not exclude a
    document. If no document is labeled, there is no training data and all documents are kept.
    """
    identifier = LanguageIdentifier(docs)
    return identifier.without_unidentified(docs) if identifier.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping each group's lowest id."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes or over 50 words, and recompute n_chars.

    Documents made up entirely of such passages are dropped. Null and empty texts are kept.
    """
    return remove_repeated_passages(docs, min_bytes=400, min_words=51).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a batch. A null or empty text counts as one EOS token."""
    return batch_by_length(with_token_counts(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on the documents table, materializing each result as Parquet.

    The batches reference the processed texts. To retain those, pass an ``output`` directory, where
    each stage writes a new table. Otherwise only the batches persist after the call.
    """
    docs = read_corpus_table(spark, sf_dir)
    with workspace(spark) as save:
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            if output:
                result.write.parquet(f"{output}/{name}")
                docs = spark.read.parquet(f"{output}/{name}")
            else:
                docs = (
                    checkpoint_to_parquet(result)
                    if stage is form_batches
                    else save(result)
                )
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = ArgumentParser(description="Turn raw documents into training batches.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a new table for each stage"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
