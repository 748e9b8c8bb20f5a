"""Time range predicates that let Parquet scans skip files and pages."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import Grain, timestamp_ntz_lit

MAX_SPANS = 24


def build_time_range_filter(df: DataFrame, time_col: str = "event_time") -> Column:
    """Build a predicate of at most ``MAX_SPANS`` time ranges covering all timestamps in ``df``.

    Ranges are split at the largest gaps, so a tick that arrives days late gets its own range
    without including the days in between. Collects one row per distinct hour to the driver.
    """
    by_hour = df.dropna(subset=time_col).groupBy(Grain.HOUR.floor(time_col))
    ranges = sorted(
        row[1:] for row in by_hour.agg(F.min(time_col), F.max(time_col)).collect()
    )
    if not ranges:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    index_pairs = pairwise([0, *sorted(indices_by_gap[: MAX_SPANS - 1]), len(ranges)])
    merged_ranges = [
        (timestamp_ntz_lit(ranges[start][0]), timestamp_ntz_lit(ranges[end - 1][1]))
        for start, end in index_pairs
    ]
    return reduce(or_, (col(time_col).between(*bounds) for bounds in merged_ranges))
