"""Event ingestion from CSV files, topic messages and the raw event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from shelfpulse.jobs import ingest
from shelfpulse.jobs.chain import run_pipeline
from shelfpulse.jobs.publish import publish_views
from shelfpulse.operators.event_lines import line_classes_per_file
from shelfpulse.operators.messages import decode_messages, compute_partition_stats
from shelfpulse.plans import inputs
from shelfpulse.schemas import CONSUMED_MESSAGE, PUBLISHED_MESSAGE
from shelfpulse.scratch import scratch_path
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.sources.warehouse import read_table


def publish_view_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish view events from the CSV exports and read the messages back from the topic.

    A line is published if it has nine fields, event type 'view' and three integer ids. Its
    timestamp is passed through without validation.
    """
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    csv_dir = inputs.restore_csv_files(spark, tables, "export_lines")
    publish_views(csv_dir, topic, rejects=scratch_path(spark, "rejected-lines"))
    message = col("msg_value").cast("string")
    fields = inline(array(from_json(message, PUBLISHED_MESSAGE)))
    return topic.records().select(fields, message.alias("message"))


def files_to_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Run the end-to-end pipeline (CSV, topic, stream, snapshot) and return the top products."""
    csv_dir = inputs.restore_csv_files(spark, tables, "export_lines")
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    leaderboard = run_pipeline(
        csv_dir, topic, inputs.create_empty_store(spark), inputs.catalog(spark, tables)
    )
    return leaderboard.drop("share")


def csv_event_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the CSV exports into a typed table, quarantining lines that violate the schema.

    All event types are kept. A line with a non-numeric id or price is rejected, while an invalid
    timestamp is set to null.
    """
    table = ingest.EventTable(spark, scratch_path(spark, "events"))
    table.load(inputs.restore_csv_files(spark, tables, "export_lines"))
    return table.events()


def damaged_csv_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Recover typed events from files where a spreadsheet quoted lines and reformatted dates.

    Lines are unquoted and timestamps parsed as day-first, then the standard validation applies.
    """
    table = ingest.EventTable(spark, scratch_path(spark, "events"))
    table.load(inputs.restore_csv_files(spark, tables, "damaged_lines"), damaged=True)
    return table.events()


def file_ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines of each exported file by category, including publishable views.

    Each line is assigned to the first matching category, so the counts sum to line_count.
    """
    return line_classes_per_file(read_table(spark, tables, "export_lines"))


def clean_view_events(spark: SparkSession, tables: str) -> DataFrame:
    """Write valid views from the raw log to a typed table, partitioned by day for recomputation."""
    table = ingest.view_table(spark, scratch_path(spark, "views"))
    ingest.store_views(inputs.event_log(spark, tables), table)
    return table.read()


def message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each topic record into a typed event, returning null for unparseable values.

    Ids are read as strings, so 7 and "7" are the same product, while "07" is a different one.
    """
    decoded = decode_messages(inputs.records(spark, tables))
    return decoded.select("msg_partition", "msg_offset", *CONSUMED_MESSAGE.names)


def message_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count dropped messages by arrival date and reason, and quarantine the invalid ones.

    Each message is assigned to the first matching category. bad_json includes missing event types.
    """
    quarantine = ingest.message_quarantine(
        spark, scratch_path(spark, "faulty-messages")
    )
    return ingest.validate_messages(inputs.records(spark, tables), quarantine)


def topic_partition_load(spark: SparkSession, tables: str) -> DataFrame:
    """Compute topic partition statistics to detect skew, stalled partitions and missing offsets."""
    return compute_partition_stats(inputs.records(spark, tables))
