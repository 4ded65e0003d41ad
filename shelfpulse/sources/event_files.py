"""CSV event files, read line by line so that every line can be accounted for.

Spark's CSV source drops empty lines and discards the raw text of parsed ones. The files are
therefore read as text, and ``operators.event_lines`` applies the declared schema with ``from_csv``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substring_index,
    try_url_decode,
)

from shelfpulse.sources.paths import Location, SharedPath

# Maximum number of files per micro-batch; any remaining files go to later batches.
FILES_PER_BATCH = 50_000

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true", "maxFileAge": "36500d"}


def stream_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Stream file_path, file_block_start and line_text from a file, directory tree or glob.

    Each new file is read once, regardless of its modification time.
    """
    if not SharedPath(spark, location).matches_anything():
        raise FileNotFoundError(f"There are no event files at {location}")
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.text(str(location)).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add whole_file (shared by all parts of a restored file) and place (the line sort key)."""
    line_position = struct(
        col("file_path").alias("piece"),
        col("file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    logical_path = regexp_replace("file_path", r"(/file_name=[^/]+)/[^/]+\z", "$1")
    return lines_df.withColumns({"whole_file": logical_path, "place": line_position})


def restore_files(archive_df: DataFrame, output_dir: Location) -> None:
    """Write a table of file_name, line_no and line_text back out as text files.

    Each file becomes a partition directory ``file_name=<name>``. A large file is written in
    parallel as several part files, whose names sort in line order.
    """
    (
        archive_df.orderBy("file_name", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(str(output_dir), lineSep="\n")
    )


def file_name(path: Column) -> Column:
    """Extract the file name from a URL, using the original name for parts of a restored file."""
    restored_name = regexp_substr(path, lit(r"(?<=/file_name=)[^/]+(?=/[^/]+\z)"))
    return _unescape(coalesce(_unescape(restored_name), substring_index(path, "/", -1)))


def _unescape(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
