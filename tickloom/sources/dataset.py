"""Read and write input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.feeds import FEEDS, TICK_KEY, Feed
from tickloom.session import get_setting

TRIGGER_BYTES_PER_CORE = 128 << 20

ENVELOPE_SCHEMA = (
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, payload BINARY,"
    " received_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "feed_messages": ENVELOPE_SCHEMA,
    "offset_commits": (
        "group_id STRING, topic STRING, partition_id BIGINT, next_offset BIGINT,"
        " committed_at TIMESTAMP_NTZ"
    ),
    "price_ticks": (
        "seq BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE, open_price DOUBLE,"
        " high_price DOUBLE, low_price DOUBLE, received_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    "volume_ticks": (
        "seq BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, volume DOUBLE,"
        " received_at TIMESTAMP_NTZ, batch_id BIGINT"
    ),
    "source_ticks": (
        "tick_id BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE, base_volume BIGINT"
    ),
    "tick_returns": "return_id BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, tick_return DOUBLE",
    "listings": "symbol STRING, base_price DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a DataFrame as an input table. The table must not already exist."""
    df.select(StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the decoded price and volume records."""
    return tuple(read_table(spark, data_dir, feed.records) for feed in FEEDS)


def read_measure(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Read a feed, selecting only seq, symbol, event time, ``extra_cols`` and its main measure."""
    ticks = read_table(spark, data_dir, feed.records)
    return ticks.select("seq", *TICK_KEY, *extra_cols, feed.measure)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new files, oldest first."""
    # By default Spark would silently skip a file that is added with a week-old modification time.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_messages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the archived message log in bounded micro-batches that commit separately."""
    default_bytes = TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    bytes_per_batch = int(get_setting(spark, "triggerBytes") or default_bytes)
    return stream_table(
        spark, data_dir, "feed_messages", files_per_batch, bytes_per_batch
    )


def stream_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the decoded price and volume records as two streams."""
    return tuple(stream_table(spark, data_dir, feed.records) for feed in FEEDS)
