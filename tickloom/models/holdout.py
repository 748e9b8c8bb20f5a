"""Time-based train/test split that prevents the evaluation day from leaking into training."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


class TimeSplit(NamedTuple):
    training: DataFrame
    held_out: DataFrame
    day: date | None


def hold_out_last_day(df: DataFrame) -> TimeSplit:
    """Hold out the latest ``trade_date`` and use all earlier rows for training."""
    max_date = df.agg(F.max("trade_date")).first()[0]
    cutoff = lit(max_date).cast("date")
    return TimeSplit(
        df.where(col("trade_date") < cutoff),
        df.where(col("trade_date") == cutoff),
        max_date,
    )
