"""Linear regression of traded volume on price moves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_r2, regr_slope, when

from tickloom.functions.numbers import is_positive, relative_change


def regress_volume_on_move(trades: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares regression of volume on the relative move from the open, per symbol.

    The fit is one aggregation of mergeable moments. Symbols whose move is constant are excluded.
    """
    valid_trades = trades.where(is_positive("open_price"))
    moves = valid_trades.withColumn("move", relative_change("price", "open_price"))
    fits = moves.groupBy("symbol").agg(
        count("*").alias("pair_count"),
        regr_intercept("volume", "move").alias("intercept"),
        regr_slope("volume", "move").alias("slope"),
        when(_has_variance("volume"), regr_r2("volume", "move")).alias("r_squared"),
        ((count("*") >= min_pairs) & _has_variance("move")).alias("has_line"),
    )
    return fits.where("has_line").drop("has_line")


def _has_variance(col_name: str) -> Column:
    """Check whether a column varies within a group.

    Compares min and max, as merged moments can give a non-zero variance for identical values.
    """
    return F.min(col_name) < F.max(col_name)
