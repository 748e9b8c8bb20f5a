"""Extract the leading common factor (first principal component) from hourly returns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    inline,
    lit,
    size,
    sqrt,
    transform,
)

from tickloom.functions.evaluation import evaluate_once
from tickloom.operators.correlation import (
    MIN_SHARED_HOURS,
    as_matrix,
    build_return_vectors,
)
from tickloom.session import materialize

# Matrix entries exchanged with the tasks per iteration: hours times trial vectors.
BLOCK_CELLS = 65_536

_RESULT_SCHEMA = (
    "symbol STRING, return_count BIGINT, loading DOUBLE, explained_share DOUBLE"
)


def compute_leading_factor(
    returns: DataFrame,
    min_returns: int = MIN_SHARED_HOURS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each symbol's loading in the leading singular vector of the standardised returns.

    The hours-by-symbols matrix stays on the executors, partitioned by symbol. Only vectors indexed
    by hour are collected to the driver; their size depends on the time span, not the data volume.
    """
    has_variance = array_min("returns") < array_max("returns")
    eligible = build_return_vectors(returns).where(
        (size("returns") >= min_returns) & has_variance
    )
    vectors = materialize(_standardise_returns(eligible))
    cells = vectors.select(inline(arrays_zip("hours", "returns")))
    per_hour = (
        cells.groupBy("hours")
        .agg(F.sum("returns"), F.sum(col("returns") ** 2))
        .collect()
    )
    if not per_hour:
        return returns.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    hours, sums, sum_squares = map(np.array, zip(*sorted(per_hour)))

    eigenvalue, eigenvector = _leading_eigenpair(vectors, hours, block_cells)
    weights = eigenvector / np.sqrt(eigenvalue) * (1 if eigenvector @ sums >= 0 else -1)
    # Each symbol's vector has unit norm, so the total sum of squares equals the symbol count.
    explained_share = eigenvalue / round(sum_squares.sum())

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["symbol"]].assign(
                return_count=batch["hours"].map(len),
                loading=as_matrix(batch, hours, 0.0) @ weights,
                explained_share=explained_share,
            )

    return vectors.mapInPandas(compute_loadings, _RESULT_SCHEMA)


def _standardise_returns(vectors: DataFrame) -> DataFrame:
    """Mean-centre each symbol's returns and scale them to unit L2 norm."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    mean = array_sum(col("returns")) / size("returns")
    norm = sqrt(array_sum(transform("returns", lambda x: (x - col("mean")) ** 2)))
    scaled = transform("returns", lambda x: (x - col("mean")) / col("length"))
    return (
        vectors.withColumn("mean", evaluate_once(mean))
        .withColumn("length", evaluate_once(norm))
        .select("symbol", "hours", scaled.alias("returns"))
    )


def _leading_eigenpair(
    vectors: DataFrame, hours: np.ndarray, block_cells: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of the hours-by-hours Gram matrix by block Krylov iteration.

    Each iteration extends the basis by one block, so a short history is solved exactly in one pass.
    """
    block_size = min(len(hours), max(4, block_cells // len(hours)))
    basis = products = np.empty((len(hours), 0))
    product = np.random.default_rng(0).standard_normal((len(hours), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]
        product = _multiply_gram_matrix(vectors, hours, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        ritz_values, ritz_coeffs = np.linalg.eigh(basis.T @ products)
        eigenvalue = ritz_values[-1]
        eigenvector = basis @ ritz_coeffs[:, -1]
        residual = np.linalg.norm(
            products @ ritz_coeffs[:, -1] - eigenvalue * eigenvector
        )
        if residual <= 1e-11 * eigenvalue or basis.shape[1] == len(hours):
            return eigenvalue, eigenvector


def _multiply_gram_matrix(
    vectors: DataFrame, hours: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the hours-by-hours Gram matrix by a block of vectors, summing over all symbols."""

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros(block.shape)
        for batch in batches:
            matrix = as_matrix(batch, hours, 0.0)
            product += matrix.T @ (matrix @ block)
        yield pd.DataFrame({"cell": np.arange(product.size), "value": product.ravel()})

    partials = vectors.mapInPandas(compute_partial_product, "cell BIGINT, value DOUBLE")
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(block.shape)
