"""A small synthetic market dataset with a high proportion of edge cases.

Timestamps fall on coarse intervals, so ties and exact boundaries are common. One hot symbol has a
third of the ticks, one tick has dozens of duplicates, and the dates span a month end and a DST gap.
"""

import json
import math
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.feeds import FEEDS, Feed
from tickloom.sources.dataset import SCHEMAS

START = datetime(2024, 3, 10, 1, 58)

_DAYS = [
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 9),
    datetime(2024, 3, 10),
]
_SYMBOLS = (
    ["HOT"] * 8
    + ["AAA", "BBB", "FLAT"] * 3
    + ["AAA ", "aaa", "", "𝔸𝔹ℂ𝔻𝔼𝔽", 'Q"\\', "ｚ"]
)
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 1e7]
_DELAYS = [0] * 6 + [1, 119, 120, 121, 240, 3600, 3601, 90_000, -2]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff{}",
    b"{}",
    b"[{}]",
    b'{"symbol": 7}',
    b'{"price": "1", "volume": []}',
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def price_series(spark: SparkSession, **prices: Sequence[float | None]) -> DataFrame:
    """Create one tick per minute for each symbol, assigning ``seq`` in input order."""
    ticks = [
        (symbol, START + timedelta(minutes=minute), price)
        for symbol, values in prices.items()
        for minute, price in enumerate(values)
    ]
    schema = "seq BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE"
    return create_df(spark, schema, [(seq, *tick) for seq, tick in enumerate(ticks)])


def collect_column(df: DataFrame, column: str, order_by: str = "seq") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def make_message(
    topic: str, offset: int, payload: bytes | dict | None, second: float = 0
) -> dict:
    """Build a message in partition 0 with a broker timestamp ``second`` seconds after ``START``."""
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": offset,
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "received_at": START + timedelta(seconds=second),
    }


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append one Parquet file to each of the given input tables."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
        (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def build_market(seed: int = 7, num_ticks: int = 1500) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ticks = _ticks(rng, num_ticks)
    records_by_feed = {feed: _generate_records(rng, ticks, feed) for feed in FEEDS}
    messages = _generate_messages(rng, records_by_feed)
    source_ticks = [
        {
            **tick,
            "tick_id": index,
            "base_volume": rng.choice([None, 0, 1000, 4321, 9999]),
        }
        | {
            "price": _maybe_corrupt(
                rng, tick["price"] + rng.choice([0, 0.005, 0.125, 0.0049])
            )
        }
        for index, tick in enumerate(ticks)
    ]
    return_values = (
        [0.01, -0.02, 0.003] * 60 + [None, math.nan, math.inf, 0.0, -1.5] * 3 + [-1.0]
    )
    return {
        "price_ticks": records_by_feed[FEEDS[0]],
        "volume_ticks": records_by_feed[FEEDS[1]],
        "feed_messages": messages,
        "offset_commits": _generate_commits(rng, messages),
        "source_ticks": source_ticks + rng.sample(source_ticks, 40),
        "tick_returns": [
            {**tick, "return_id": index, "tick_return": rng.choice(return_values)}
            for index, tick in enumerate(ticks)
        ],
        "listings": [
            {"symbol": s, "base_price": 50.0} for s in ("HOT", "AAA", "FLAT", "IDLE")
        ],
    }


def _ticks(rng: random.Random, num_ticks: int) -> list[dict]:
    def sample_event_time() -> datetime:
        slot = timedelta(
            hours=rng.choice([*range(8), 23]), minutes=rng.randrange(24) * 2.5
        )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]))
        return rng.choice(_DAYS) + slot + jitter

    price_level, ticks = 100.0, []
    for event_time in sorted(sample_event_time() for _ in range(num_ticks)):
        price_level *= 1 + rng.gauss(0, 0.004)
        symbol = (
            rng.choice(_SYMBOLS)
            if rng.random() < 0.98
            else rng.choice([None, "TOOLONG"])
        )
        price = (
            20.0
            if symbol == "FLAT"
            else round(price_level * (1 + rng.gauss(0, 0.002)), 1)
        )
        ticks.append(
            {
                "symbol": symbol,
                "event_time": event_time if rng.random() < 0.99 else None,
                "sent_at": event_time,
                "price": price,
                "open_price": 100.0,
                "high_price": price + rng.choice([5, 0, -1]),
                "low_price": price - rng.choice([5, 0]),
                "volume": float(round(rng.lognormvariate(7, 0.9))),
            }
        )
    return ticks


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return value if rng.random() < 0.94 else rng.choice(_EDGE_CASE_NUMBERS)


def _generate_records(rng: random.Random, ticks: list[dict], feed: Feed) -> list[dict]:
    sent_ticks = [
        tick for tick in ticks for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    sent_ticks += [
        next(t for t in ticks[700:] if t["symbol"] == "HOT" and t["event_time"])
    ] * 90
    rng.shuffle(sent_ticks)
    records = []
    for seq, tick in enumerate(sent_ticks):
        received_at = tick["sent_at"] + timedelta(seconds=rng.choice(_DELAYS))
        measures = {name: tick[name] for name in feed.measures}
        if tick["symbol"] not in ("FLAT", "AAA", "BBB"):
            measures = {
                name: _maybe_corrupt(rng, value) for name, value in measures.items()
            }
        batch_id = (received_at - _DAYS[0]) // timedelta(minutes=2)
        records.append(
            tick | measures | dict(seq=seq, received_at=received_at, batch_id=batch_id)
        )
    return records


def _generate_messages(
    rng: random.Random, records_by_feed: Mapping[Feed, list[dict]]
) -> list[dict]:
    messages = [
        make_message("feed_status", 3, {"state": "up"}),
        make_message("other", 0, b"?"),
    ]
    for feed, feed_records in records_by_feed.items():
        offsets = [0, 500, 2**50]
        for record in sorted(feed_records, key=lambda record: record["received_at"]):
            event_time = record["event_time"]
            fields = record | {"timestamp": event_time and event_time.isoformat()}
            payload = json.dumps({key: fields[key] for key in feed.wire_keys}).encode()
            if rng.random() < 0.04:
                payload = rng.choice([*_MALFORMED_PAYLOADS, payload[:-1], payload * 2])
            partition = rng.randrange(len(offsets))
            offsets[partition] += rng.choice([1] * 30 + [2, 9])
            metadata = {"partition_id": partition, "received_at": record["received_at"]}
            messages.append(
                make_message(feed.topic, offsets[partition], payload) | metadata
            )
    return messages


def _generate_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    commits = [
        message
        | {
            "group_id": group,
            "next_offset": message["msg_offset"] + rng.choice([1, 1, 0, -20, 50]),
            "committed_at": message["received_at"]
            - timedelta(days=rng.choice([0] * 9 + [30])),
        }
        for group in ("loader", "audit", "Audit")
        for message in rng.choices(messages, k=300)
        if group == "loader"
        or (message["topic"] == "stock_prices" and message["partition_id"] != 1)
    ]
    return commits + commits[:30]
