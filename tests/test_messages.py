"""Tests for message encoding, decoding and topics. All malformed messages are synthetic."""

import json
from datetime import UTC
from types import SimpleNamespace

import pytest
from pyspark.sql.types import DataType

from shelfpulse.jobs.ingest import validate_messages, message_quarantine
from shelfpulse.operators.messages import decode_messages, encode_messages
from shelfpulse.schemas import CONSUMED_MESSAGE, TOPIC_RECORD
from shelfpulse.sources.topics import FolderTopic, to_topic_records, open_topic
from tests.support import (
    at,
    make_event,
    create_df,
    create_events_df,
    message,
    rows,
    format_event_time,
)

NULL_ROW = (None, None, None, None)


def create_topic_records_df(spark, values):
    records = [(offset, 0, at("12:00"), value) for offset, value in enumerate(values)]
    return create_df(spark, records, TOPIC_RECORD)


def test_decoding_tolerates_malformed_messages(spark):
    valid_message = message("08:00", 7)
    expected = {
        valid_message: (at("08:00"), "view", "7", "1"),
        message("08:00", "07 ", ""): (at("08:00"), "view", "07 ", ""),
        message("08:00", {"id": 7}, [1, True]): (
            at("08:00"),
            "view",
            '{"id":7}',
            "[1,true]",
        ),
        message("08:00", 10**25, None): (at("08:00"), "view", str(10**25), None),
        valid_message.replace(b" UTC", b""): (None, "view", "7", "1"),
        b'{"from":{"product_id":1},\n "Event_Type":"view","user_id":2}': (
            None,
            None,
            None,
            "2",
        ),
        valid_message[:-1]: NULL_ROW,
        valid_message + b"}": NULL_ROW,
        valid_message + b"," + valid_message: NULL_ROW,
        valid_message + b",{}] junk": NULL_ROW,
        valid_message + b',{"user_id":"0"}]': NULL_ROW,
        b"[" + valid_message + b"]": NULL_ROW,
        valid_message.replace(b'"', b"'"): NULL_ROW,
        valid_message.replace(b"view", b"\xff"): NULL_ROW,
        b"7": NULL_ROW,
        b"": NULL_ROW,
        None: NULL_ROW,
    }
    decoded_df = decode_messages(create_topic_records_df(spark, expected))
    actual = rows(decoded_df, "msg_offset", *CONSUMED_MESSAGE.names)
    assert [row[1:] for row in actual] == list(expected.values())


def test_encoding_emits_five_ordered_fields_without_precision_loss(spark):
    view = make_event("08:00", 7, category_id=2**63 - 1, user_id=3, brand="unused")
    encoded = rows(
        encode_messages(create_events_df(spark, [view, view | {"event_time": None}]))
    )
    common_fields = [
        ("event_type", "view"),
        ("product_id", 7),
        ("category_id", 2**63 - 1),
        ("user_id", 3),
    ]
    assert [list(json.loads(value).items()) for (value,) in encoded] == [
        [("event_time", format_event_time("08:00")), *common_fields],
        [("event_time", "nan"), *common_fields],
    ]


def test_invalid_messages_are_quarantined_once_with_raw_bytes(spark, tmp_path):
    bad_timestamp_message = message("08:00", 1).replace(b"UTC", b"CET")
    valid_messages = [message("08:00", 1), message("08:00", 1, event_type="cart")]
    records_df = create_topic_records_df(
        spark,
        [
            b"\xff{",
            None,
            bad_timestamp_message,
            message("08:00", None),
            *valid_messages,
        ],
    )
    quarantine = message_quarantine(spark, tmp_path)
    validate_messages(records_df, quarantine)
    metrics_df = validate_messages(records_df, quarantine)

    assert rows(metrics_df) == [(at("12:00").date(), 6, 2, 1, 1, 1, 1)]
    assert rows(
        quarantine.read(), "msg_partition", "msg_offset", "msg_value", "reason"
    ) == [
        (0, 0, b"\xff{", "bad_json"),
        (0, 1, None, "bad_json"),
        (0, 2, bad_timestamp_message, "bad_time"),
        (0, 3, message("08:00", None), "null_key"),
    ]


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    assert isinstance(topic, FolderTopic)
    topic.publish(
        create_topic_records_df(spark, [b"early"] * 7).repartition(3), "early"
    )
    end_offsets = topic.resolve("latest")
    topic.publish(create_topic_records_df(spark, [b"late"] * 5).repartition(2), "late")
    topic.publish(create_topic_records_df(spark, [b"again"]), "early")

    records = rows(topic.records(), "msg_partition", "msg_offset", "msg_value")
    assert len({record[:2] for record in records}) == 12
    assert all(
        (offset >= end_offsets[partition]) == (value == b"late")
        for partition, offset, value in records
    )


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/clicks?maxOffsetsPerTrigger=500"
    )
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }
    offsets = topic.source_options({0: 5, 1: 9})["startingOffsets"]
    assert json.loads(offsets) == {"clicks": {"0": 5, "1": 9}}
    latest_offsets = json.dumps({"clicks": {0: 6, 1: 9, 2: 3}})
    progress = SimpleNamespace(endOffset=offsets, latestOffset=latest_offsets)
    assert topic.backlog(progress, records_read=0) == 4
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_rows_are_converted_to_topic_records(spark):
    schema_ddl = "value binary, partition int, offset bigint, timestamp timestamp"
    row = (b"{}", 2, 40, at("08:00").replace(tzinfo=UTC))
    records_df = to_topic_records(create_df(spark, [row], DataType.fromDDL(schema_ddl)))
    assert records_df.schema.simpleString() == TOPIC_RECORD.simpleString()
    assert rows(records_df) == [(40, 2, at("08:00"), b"{}")]
