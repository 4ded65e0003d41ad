"""End-to-end pipelines: from event files to top products, and from a topic to reports."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame

from shelfpulse.jobs.publish import publish_views
from shelfpulse.jobs.report_set import ReportSet
from shelfpulse.operators.ranking import TOP_N
from shelfpulse.operators.reports import get_top_products
from shelfpulse.sources.paths import Location
from shelfpulse.sources.store import Store
from shelfpulse.sources.topics import Topic
from shelfpulse.sources.versions import Version
from shelfpulse.streaming.runs import UNTIL_DRAINED, StreamOptions
from shelfpulse.streaming.snapshot import start_count_stream


def run_pipeline(
    input_path: Location,
    topic: Topic,
    store: Store,
    catalog: DataFrame | None = None,
    n: int = TOP_N,
) -> DataFrame:
    """Publish view events, aggregate the topic into the store, and return the store's top products.

    Product names come from ``catalog`` if given, otherwise from the store. Rejected lines are saved
    under the store's root. Reruns are idempotent: each file is counted only once.
    """
    publish_views(input_path, topic, store.root / "rejected_lines")
    start_count_stream(topic, store, options=UNTIL_DRAINED).awaitTermination()
    return get_top_products(
        store.counts(), store.names() if catalog is None else catalog, n
    )


def count_and_report(
    topic: Topic, store: Store, reports: ReportSet, mode: str, options: StreamOptions
) -> Iterator[Version]:
    """Stream view counts into the store and refresh the reports, yielding each new version.

    If ``options.drain`` is set, the reports are refreshed once, after the stream terminates.
    """
    stream = start_count_stream(topic, store, mode, options)
    stop_event = Event()
    with ThreadPoolExecutor(1) as executor:
        stream_future = executor.submit(stream.awaitTermination)
        stream_future.add_done_callback(lambda _: stop_event.set())
        try:
            if options.drain:
                stream_future.result()
            yield from reports.follow(stop_event)
        finally:
            stream.stop()
        stream_future.result()
