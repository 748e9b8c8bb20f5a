"""Tests for the database sink on embedded Derby and Kafka connector code that needs no broker.

The hostnames and edge-case symbols are synthetic test data.
"""

import json
from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows
from tests.market import create_df
from tickloom.sources import kafka
from tickloom.sources.dataset import ENVELOPE_SCHEMA
from tickloom.streaming.refresh import RefreshJob

TIME = datetime(2024, 3, 10, 2, 30, 0, 1)
SYMBOLS = ["AB", "AB ", "ab", " AB", "", " ", "𝔸𝔹ℂ𝔻𝔼𝔽", "'; --"]


@pytest.fixture
def pairs(spark):
    rows = [(n, symbol, TIME, 0.1 * n or None) for n, symbol in enumerate(SYMBOLS)]
    return create_df(
        spark, "id BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE", rows
    )


def test_kafka_records_convert_to_envelopes_with_utc_timestamps(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP"
    records = create_df(
        spark, schema, [(None, b"{}", "t", 3, 9, TIME.replace(tzinfo=UTC))]
    )
    assert_same_rows(
        kafka.to_envelope(records),
        create_df(spark, ENVELOPE_SCHEMA, [("t", 3, 9, None, b"{}", TIME)]),
    )


def test_kafka_options_are_read_from_spark_conf(spark, configure):
    assert not kafka.is_configured(spark)
    configure("spark.tickloom.kafka.bootstrap.servers", "broker.example:9092")
    options = kafka.source_options(spark, messages_per_batch=20_000)
    assert kafka.is_configured(spark)
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert options["subscribe"] == "stock_prices,stock_volumes"
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "20000",
    )
    resume_options = kafka.source_options(spark, start={"stock_prices": {0: 17}})
    assert json.loads(resume_options["startingOffsets"]) == {"stock_prices": {"0": 17}}
