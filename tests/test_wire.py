"""Test the decoder against Python's JSON parser. The malformed payloads are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.market import START, create_df
from tickloom.feeds import FEEDS, MEASURES, VOLUMES
from tickloom.operators.messages import (
    classify_messages,
    mark_decodable,
    message_id,
    profile_schema_drift,
)
from tickloom.sources.dataset import ENVELOPE_SCHEMA

TIME = '"2024-03-10T02:30:00"'
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def volume(symbol='"ABC"', size="12", time=TIME, more=""):
    return (
        f'{{"symbol": {symbol}, "volume": {size}, "timestamp": {time}{more}}}'.encode()
    )


CASES = {
    None: [
        volume(),
        b" \n" + volume() + b"\t\r\n",
        volume(symbol='""'),
        volume(symbol='"\\u00c4 ~\\"\\ud835\\udd38z"'),
        volume(size="null"),
        volume(size="NaN"),
        volume(size="-Infinity"),
        volume(size="1e999"),
        volume(size="1.5E+3"),
        volume(size="123456789012345678901234567890"),
        volume(size='"n/a"', more=', "volume": 3'),
        volume(size="3", more=', "volume": null'),
        volume(
            more=', "\\u0076olume": 4, "Volume": "x", "price": "x", "end": "", "": 1'
        ),
        volume(more=', "old": {"symbol": 7, "a": 1, "a": 2}, "note": "+INF }{ ]"'),
        volume(more=', "note": "' + '\\"x' * 20_000 + '"'),
        volume(time='"2024-02-29T23:59:59.9"'),
        b'{"timestamp":' + TIME.encode() + b',"symbol":"A"}',
    ],
    "no_payload": [None, b""],
    "bad_utf8": [
        b"\xff",
        volume(more=', "v": "ü"').decode().encode("latin-1"),
        b'"\xed\xa0\x80"',
    ],
    "bad_json": [
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[" + volume() + b"]",
        volume()[:-1],
        volume() * 2,
        volume() + b"," + volume(),
        volume() + b" x",
        volume() + b"]",
        volume() + b',{"end":""}]',
        volume().replace(b'"', b"'"),
        b"\xef\xbb\xbf" + volume(),
        volume(more=","),
        volume(symbol='"A\nB"'),
        *[
            volume(size=size)
            for size in ("+INF", "-INF", "+Infinity", "nan", "012", "1.", "+1")
        ],
    ],
    "bad_measure": [
        *[volume(size=size) for size in ('"12"', '"NaN"', '""', "true", "[]", "{}")],
        volume(symbol="7", size='"x"', time="null"),
    ],
    "bad_symbol": [
        b"{}",
        *[volume(symbol=s) for s in ("null", "7", "true", '"TOOLONG"', '["A"]')],
    ],
    "bad_timestamp": [
        volume(time=time)
        for time in (
            "null",
            "1710055749",
            '"2024"',
            '"2024-03-10"',
            '"2024-03-10 02:30:00"',
            '"2024-03-10T02:30:00Z"',
            '"2024-03-10T02:30:00+02:00"',
            '"2024-03-10T02:30:00."',
            '"2024-03-10T02:30:00.1234567"',
            '"2024-03-10T02:30:00\\n"',
            '"2023-02-29T00:00:00"',
            '"2024-03-10T24:00:00"',
            '"2024-03-10T23:59:60"',
            '"0000-01-01T00:00:00"',
        )
    ],
}


def parse_json_object(payload):
    try:
        value = json.loads(payload.decode())
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def expected_tick(payload, feed):
    """Return the payload's symbol, event time and measures, or None if it is malformed."""
    fields = parse_json_object(payload) or {}
    symbol = fields.get("symbol")
    timestamp = fields.get("timestamp")
    values = {name: fields.get(name) for name in feed.measures}
    if any(
        JSON_TYPES[type(value)] not in ("number", "null") for value in values.values()
    ):
        return None
    if not isinstance(symbol, str) or len(symbol) > 6 or not isinstance(timestamp, str):
        return None
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", timestamp
    ):
        return None
    try:
        event_time = datetime.fromisoformat(timestamp)
    except ValueError:
        return None
    finite_values = {
        name: float(v)
        for name, v in values.items()
        if v is not None and math.isfinite(v)
    }
    return (symbol, event_time, *[finite_values.get(name) for name in MEASURES])


def make_messages_df(spark, messages):
    rows = [
        (topic, 0, offset, None, payload, START)
        for offset, (topic, payload) in enumerate(messages)
    ]
    return create_df(spark, ENVELOPE_SCHEMA, rows)


@pytest.fixture(scope="module")
def mutants():
    """Return the test cases plus fuzzed payloads with a few bytes inserted, replaced or removed."""
    rng = random.Random(3)
    price_tick = {
        "symbol": "AB",
        **dict.fromkeys(FEEDS[0].measures, 10.25),
        "timestamp": TIME[1:-1],
    }
    seeds = [p for p in CASES[None] if len(p) < 999] + [
        json.dumps(price_tick).encode(),
        volume(),
    ] * 6
    fragments = [bytes([byte]) for byte in b'"\\,:{}[] 0.9-+eEIN~\n\xc3'] + [
        b"",
        b"null",
        b'"a":1,',
    ]
    payloads = [payload for group in CASES.values() for payload in group]
    for _ in range(8000):
        payload = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.randrange(2) :]
            )
        # Skip unpaired surrogates, which have no UTF-8 encoding to compare against.
        if not re.search(
            "[\ud800-\udfff]",
            json.dumps(parse_json_object(payload), ensure_ascii=False),
        ):
            payloads.append(payload)
    return [(feed, payload) for payload in payloads for feed in FEEDS]


@pytest.fixture
def mutant_log(spark, mutants):
    return make_messages_df(spark, [(feed.topic, payload) for feed, payload in mutants])


@pytest.mark.parametrize("reason", CASES)
def test_rejection_reason_is_first_failed_check(spark, reason):
    messages_df = make_messages_df(
        spark, [(VOLUMES.topic, payload) for payload in CASES[reason]]
    )
    rows = classify_messages(messages_df).orderBy("msg_offset").collect()
    assert [row.reason for row in rows] == [reason] * len(CASES[reason])
    if reason:
        assert [row.payload for row in rows] == CASES[reason]


def test_decoded_ticks_match_python_parser(mutants, mutant_log):
    rows = classify_messages(mutant_log).orderBy("msg_offset").collect()
    for (feed, payload), row in zip(mutants, rows, strict=True):
        tick = (
            None
            if row.reason
            else tuple(row[n] for n in ("symbol", "event_time", *MEASURES))
        )
        assert tick == expected_tick(payload, feed), payload


def test_decodable_flag_matches_python_parser(mutants, mutant_log):
    actual = dict(
        mark_decodable(mutant_log).select("msg_offset", "decodable").collect()
    )
    assert actual == {
        i: parse_json_object(payload) is not None
        for i, (_, payload) in enumerate(mutants)
    }


def test_schema_drift_matches_python_parser(mutants, mutant_log):
    expected = Counter(
        (feed.topic, key, JSON_TYPES[type(value)], key in feed.wire_keys)
        for feed, payload in mutants
        for key, value in (parse_json_object(payload) or {}).items()
    )
    assert {
        row[:4]: row.message_count for row in profile_schema_drift(mutant_log).collect()
    } == expected


def test_message_id_is_unique_and_rejects_out_of_range_positions(spark):
    boundary_values = [-1, 0, 1, 2**19 - 1, 2**19, 2**44 - 1, 2**44, 2**63 - 1]
    positions = [
        (partition, offset)
        for partition in boundary_values
        for offset in boundary_values
    ]
    offset_limits = {0: 2**58, 1: 2**58, 2**19 - 1: 2**40, 2**19: 2**39}
    in_range = [
        (part, offset)
        for part, offset in positions
        if 0 <= offset < offset_limits.get(part, 0)
    ]
    schema = "partition_id BIGINT, msg_offset BIGINT"
    assert (
        len(set(create_df(spark, schema, in_range).select(message_id()).collect()))
        == 20
    )
    for position in set(positions) - set(in_range):
        with pytest.raises(SparkRuntimeException, match="does not fit an id"):
            create_df(spark, schema, [position]).select(message_id()).collect()
