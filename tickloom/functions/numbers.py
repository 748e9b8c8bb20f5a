"""Arithmetic on measures that may be null, NaN, infinite or zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, rint, signum, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return (_to_column(value) > -math.inf) & (_to_column(value) < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (_to_column(value) > 0) & (_to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, _to_column(value))


def price_volume_ratio(
    price: Column | str = "price",
    volume: Column | str = "volume",
    *,
    infinite: bool = False
) -> Column:
    """Divide price by volume. Zero volume gives null, or signed infinity if ``infinite`` is set."""
    ratio = try_divide(price, volume)
    if not infinite:
        return ratio
    is_unbounded = (_to_column(volume) == 0) & (_to_column(price) != 0)
    return when(is_unbounded, _to_column(price) * math.inf).otherwise(ratio)


def absolute_change(price: Column | str, base_price: Column | str) -> Column:
    """Return the absolute difference between a price and a base price."""
    return F.abs(_to_column(price) - _to_column(base_price))


def relative_change(price: Column | str, base_price: Column | str) -> Column:
    """Return the absolute change as a fraction of the base price, or null if the base is zero."""
    return try_divide(absolute_change(price, base_price), base_price)


def log_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute the natural log return between two positive prices."""
    return log(_to_column(price) / _to_column(previous_price))


def round_to_cents(price: Column | str) -> Column:
    """Round the exact binary value to two decimal places using round-half-to-even.

    ``bround`` uses the decimal representation instead, so it treats 2.675 (stored as
    2.67499...) as a tie. This function recovers the rounding error of multiplying by 100 from
    100 = 128 - 32 + 4, where every step is exact, and uses its sign to break apparent ties.
    """
    price = _to_column(price)
    cents = price * 100
    error = price * 128 - cents - price * 32 + price * 4
    is_halfway = F.abs(cents - rint(cents)) == 0.5
    rounded = rint(when(is_halfway, cents + signum(error) / 2).otherwise(cents)) / 100
    return when(F.abs(cents) < 2.0**53, rounded).otherwise(price)
