"""The main job: count views per product and hour from a topic into the store's snapshot."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.audits import LATENESS_SECONDS
from shelfpulse.operators.views import window_counts
from shelfpulse.scratch import cached
from shelfpulse.sources.store import Store, to_snapshot_rows
from shelfpulse.sources.table import MicroBatch
from shelfpulse.sources.topics import EARLIEST, Topic
from shelfpulse.streaming.lateness import compute_with_watermark
from shelfpulse.streaming.progress import ProgressLog
from shelfpulse.streaming.runs import (
    UNTIL_STOPPED,
    StreamOptions,
    StreamRun,
    list_checkpointed_streams,
)
from shelfpulse.streaming.sums import add_stored_counts

MODES = ("add", "complete", "update", "append")


def start_count_stream(
    topic: Topic,
    store: Store,
    mode: str = "complete",
    options: StreamOptions = UNTIL_STOPPED,
    lateness_seconds: int = LATENESS_SECONDS,
    progress: ProgressLog | None = None,
) -> StreamingQuery:
    """Start or resume the counting stream. ``mode`` controls what each batch writes.

    add
        The batch's views are added to the stored counts, including daily ones. Late views are never
        dropped. The store is the only state, so this mode can run indefinitely, and the store may
        be rolled up or repaired between runs.
    complete
        The full result overwrites the snapshot. Late views are never dropped, so both the state and
        each write grow for as long as the stream runs.
    update
        Only changed rows are upserted. An hourly window is evicted from the state, and its further
        views are dropped, once a view ``lateness_seconds`` past its end has been seen. Views for
        days already rolled up to daily grain are also dropped.
    append
        Like update, but each window is written only once, when it is evicted.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    existing_modes = list_checkpointed_streams(store.snapshot)
    if (
        mode == "add"
        and options.start == EARLIEST
        and existing_modes
        and mode not in existing_modes
    ):
        raise ValueError(
            f"This store was counted in {existing_modes[0]} mode, so adding the whole topic would count "
            "its views twice. Keep that mode, or name a start position."
        )
    store.create_snapshot()
    run = StreamRun(store.snapshot, options, name=mode)

    result_df = run.views(topic)
    if progress:
        result_df = progress.measure_views(result_df)
    if mode != "add":
        watermark_delay = None if mode == "complete" else lateness_seconds
        result_df = compute_with_watermark(result_df, window_counts, watermark_delay)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts = window_counts(batch_df) if mode == "add" else batch_df
        if mode in ("update", "append"):
            counts = counts.filter(store.is_hourly())
        with (
            progress.measuring(counts, batch, mode, run) if progress else nullcontext()
        ):
            save_batch(store, mode, counts, batch)

    return run.start(result_df, "update" if mode == "add" else mode, write_batch)


def save_batch(store: Store, mode: str, counts: DataFrame, batch: MicroBatch) -> None:
    """Write a micro-batch's hourly counts to the snapshot. The write is idempotent."""
    table = store.snapshot
    lineage = {name: lit(value) for name, value in batch._asdict().items()}
    if mode == "add":
        with cached(store.at_stored_grain(counts)) as new_counts:
            totals_df = to_snapshot_rows(
                add_stored_counts(table, new_counts), "streamed", col("grain")
            )
            table.upsert(totals_df.withColumns(lineage), batch)
        return
    snapshot_df = to_snapshot_rows(counts, "streamed").withColumns(lineage)
    if mode == "complete":
        table.replace(snapshot_df, batch)
    else:
        table.upsert(snapshot_df, batch)
