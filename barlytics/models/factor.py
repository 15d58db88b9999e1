"""Compute the market factor: the first principal component of all tickers' daily returns.

Let Z be the dates-by-tickers matrix of standardized returns. The component is derived from the Gram
matrix ZZ', whose size depends only on the number of dates. Block Krylov iteration needs only
products with ZZ', and each task computes a partial sum over its own tickers. No tickers-by-tickers
matrix is ever materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.correlation import (
    MIN_OVERLAP_DAYS,
    return_matrix,
    return_vectors,
)
from barlytics.operators.daily import daily_returns
from barlytics.scratch import stage

TICKERS_PER_BATCH = 1024
TOLERANCE = 1e-10


def market_factor(
    bars: DataFrame, min_days: int = MIN_OVERLAP_DAYS, width: int = 96
) -> DataFrame:
    """Return each ticker's factor ``loading`` and the factor's explained variance ratio.

    Missing returns are imputed as 0 after standardization. The loading vector has unit norm and a
    non-negative sum. ``width`` is the block size: the number of basis vectors added per pass.
    """
    vectors = stage(return_vectors(daily_returns(bars), min_days))
    date_counts = (
        vectors.select(F.explode("days").alias("day")).groupBy("day").count().toArrow()
    )
    dates = np.sort(date_counts["day"])
    total_variance = int(np.sum(date_counts["count"].to_numpy()))
    variance, factor = (
        _leading_eigenpair(vectors, dates, width) if len(dates) else (1.0, dates)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _standardize_batches(batches, dates):
            loading = pa.array(matrix @ factor / np.sqrt(variance))
            day_count = chunk["days"].value_lengths().cast(pa.int64())
            columns = {
                "ticker": chunk["ticker"],
                "day_count": day_count,
                "loading": loading,
            }
            yield pa.record_batch(columns)

    loadings = stage(
        vectors.mapInArrow(project, "ticker string, day_count bigint, loading double")
    )
    sign = loadings.agg(F.when(F.sum("loading") < 0, -1).otherwise(1)).scalar()
    explained_share = F.lit(variance / max(total_variance, 1))
    return loadings.withColumns(
        {"loading": sign * F.col("loading"), "explained_share": explained_share}
    )


def _leading_eigenpair(
    vectors: DataFrame, dates: np.ndarray, width: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of ZZ' and its eigenvector.

    In the worst case, the basis grows to one vector per date.
    """
    basis = products = np.empty((len(dates), 0))
    block_product = np.random.default_rng(0).standard_normal((len(dates), width))
    while True:
        block = np.linalg.qr(np.hstack([basis, block_product]))[0][:, basis.shape[1] :]
        block_product = _multiply_by_gram_matrix(vectors, dates, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, block_product])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        eigenvector = basis @ coefficients[:, -1]
        residual = np.linalg.norm(
            products @ coefficients[:, -1] - eigenvalue * eigenvector
        )
        if residual <= TOLERANCE * eigenvalue or basis.shape[1] == len(dates):
            return float(eigenvalue), eigenvector


def _multiply_by_gram_matrix(
    vectors: DataFrame, dates: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute the product of ZZ' and ``block``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for _, matrix in _standardize_batches(batches, dates):
            total += matrix.T @ (matrix @ block)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.mapInArrow(multiply, "cell bigint, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(block.shape)


def _standardize_batches(
    batches: Iterator[pa.RecordBatch], dates: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of return vectors with their standardized returns (the matching rows of Z')."""
    for batch in batches:
        for start in range(0, batch.num_rows, TICKERS_PER_BATCH):
            chunk = batch.slice(start, TICKERS_PER_BATCH)
            matrix = return_matrix(chunk["days"], chunk["returns"], dates)
            centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
            yield chunk, np.nan_to_num(
                centred / np.nanstd(matrix, axis=1, keepdims=True)
            )
