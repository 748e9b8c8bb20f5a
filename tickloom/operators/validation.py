"""Validation rules for storing ticks, and common filters for selecting valid ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from tickloom.feeds import MEASURES, SYMBOL_LENGTH
from tickloom.functions.numbers import finite_or_null, is_finite, is_positive


def reject_reason() -> Column:
    """Return the first validation rule that a tick fails, or null if it is valid."""
    return (
        when(col("symbol").isNull(), "missing_symbol")
        .when(length("symbol") > SYMBOL_LENGTH, "symbol_too_long")
        .when(col("event_time").isNull(), "missing_time")
    )


def accepted(ticks: DataFrame) -> DataFrame:
    """Return ticks with an event time and a symbol of at most ``SYMBOL_LENGTH`` characters."""
    return ticks.where(
        col("event_time").isNotNull() & (length("symbol") <= SYMBOL_LENGTH)
    )


def rejected(ticks: DataFrame) -> DataFrame:
    """Return ticks that fail validation, each with its ``reject_reason``."""
    flagged_df = ticks.withColumn("reject_reason", reject_reason())
    return flagged_df.where(col("reject_reason").isNotNull())


def cleaned(ticks: DataFrame) -> DataFrame:
    """Return valid ticks, replacing NaN and infinite measures with null."""
    input_cols = set(ticks.columns)
    return accepted(ticks).withColumns(
        {name: finite_or_null(name) for name in MEASURES if name in input_cols}
    )


def filter_finite(ticks: DataFrame, measure: str) -> DataFrame:
    """Return valid ticks whose measure is finite, including zero and negative values."""
    return accepted(ticks).where(is_finite(measure))


def filter_positive(ticks: DataFrame, measure: str) -> DataFrame:
    """Return valid ticks whose measure is finite and greater than zero."""
    return accepted(ticks).where(is_positive(measure))
