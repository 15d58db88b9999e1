"""PCA whitening of embeddings, computed once per distinct vector.

Vectors are quantized to integers and deduplicated. Their weighted mean is exact, and their
covariance is a sum of Gram matrices of centred vectors. Only these aggregates are collected to the
driver. Each distinct vector is whitened once, and the result is joined back to the input rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.frames import restore_input_columns, add_working_columns
from barlytics.paths import Location
from barlytics.scratch import stage
from barlytics.sources.tables import write_table

GRID_SCALE = 256

# A vector is a hot key if it occurs in over 1/N of the rows, so at most N vectors are broadcast.
_MAX_COMMON_VECTORS = 1024
_MAX_LONG = 2**63 - 1
# Number of 64-bit hashes in the join key. Joining on hashes avoids shuffling the vectors again.
_DIGEST_HASH_COUNT = 2
_MODEL_SCHEMA = (
    "weight bigint, sums array<decimal(38, 0)>, axes array<double>, variances array<double>, "
    "total_variance double, scale bigint"
)


@dataclass(frozen=True)
class WeightedMean:
    """A weighted mean stored as the exact fraction ``sums / weight``."""

    weight: int
    sums: tuple[int, ...]

    def scaled_offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``weight * (vector - mean)`` in exact integer arithmetic."""
        dtype = _select_integer_dtype(
            self.weight * _max_abs(vectors) + max(map(abs, self.sums), default=0)
        )
        return vectors.astype(dtype) * self.weight - np.array(self.sums, dtype)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled_offsets(vectors).astype(float) / self.weight


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the mean and the principal components by descending variance."""

    mean: WeightedMean
    axes: np.ndarray
    """One unit column vector per component, with its largest-magnitude entry positive."""
    variances: np.ndarray
    """Variance along each axis, set to zero if it is within floating-point error."""
    total_variance: float
    scale: int
    """Quantization scale (steps per unit) used to fit the model."""

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or zero if the total variance is zero."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """Project centred vectors to unit-variance coordinates, with NaN on zero-variance axes."""
        return (
            centred
            @ self.axes
            / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        )


class WhiteningResult(NamedTuple):
    rows: DataFrame
    model: WhiteningModel
    identity_error: float
    """Maximum absolute difference between the output covariance and the identity matrix."""


def whiten_embeddings(
    embeddings: DataFrame,
    components: int | None = None,
    scale: int = GRID_SCALE,
    count_copies: bool = False,
) -> WhiteningResult:
    """Fit and apply PCA whitening to ``embedding``, quantizing each entry c to ``floor(scale * c)``.

    Unless ``count_copies`` is set, duplicate vectors count once so that heavily duplicated text
    cannot bias the components. Input columns are preserved and two are added, replacing any
    existing columns with the same names:

    - ``whitened``: the first ``components`` coordinates. The default and maximum is one per
      dimension. Zero-variance coordinates are null. Components with equal variance form an
      arbitrary basis of their eigenspace.
    - ``deviation``: the exact squared distance from the mean, multiplied by the squared total
      weight. Null on 64-bit overflow.

    Rows whose vector is null or contains a null or non-finite entry are dropped. Duplicate rows and
    nulls in other columns are preserved. Short vectors are zero-padded, and quantized values are
    clamped to the 64-bit range. Empty input produces no rows and no components.
    """
    if components is not None and components < 1:
        raise ValueError("ask for at least one component")
    quantized_df, width, row_count = _quantize_embeddings(embeddings, scale)
    distinct_df = _deduplicate_vectors(quantized_df, count_copies)
    model = _fit_model(distinct_df.select("vector", "weight"), width, components, scale)
    whitened_df = _whiten_distinct_vectors(distinct_df, model)
    error = _max_covariance_error(whitened_df.select("whitened", "weight"), model)
    return WhiteningResult(
        _join_results(quantized_df, whitened_df, row_count), model, error
    )


def apply_whitening(
    embeddings: DataFrame, model: WhiteningModel, count_copies: bool = False
) -> WhiteningResult:
    """Apply a fitted model to new embeddings, such as queries or a later crawl.

    Invalid rows and column name conflicts are handled as in :func:`whiten_embeddings`, but a vector
    with more dimensions than the model raises an error. ``identity_error`` is measured on the new
    vectors, so a large value indicates drift from the training data.
    """
    quantized_df, width, row_count = _quantize_embeddings(
        embeddings, model.scale, min_width=len(model.mean.sums)
    )
    if width > len(model.mean.sums):
        raise ValueError(
            f"the model has {len(model.mean.sums)} dimensions, not {width}"
        )
    whitened_df = _whiten_distinct_vectors(
        _deduplicate_vectors(quantized_df, count_copies), model
    )
    error = _max_covariance_error(whitened_df.select("whitened", "weight"), model)
    return WhiteningResult(
        _join_results(quantized_df, whitened_df, row_count), model, error
    )


def write_whitening_model(
    spark: SparkSession, model: WhiteningModel, path: str
) -> None:
    """Save a model losslessly as a single-row Parquet table, unless an earlier run has saved it."""
    mean = model.mean.weight, list(map(Decimal, model.mean.sums))
    spectrum = (
        model.axes.ravel().tolist(),
        model.variances.tolist(),
        model.total_variance,
    )
    write_table(
        spark.createDataFrame([(*mean, *spectrum, model.scale)], _MODEL_SCHEMA), path
    )


def read_whitening_model(spark: SparkSession, path: str) -> WhiteningModel:
    (row,) = (
        spark.read.schema(_MODEL_SCHEMA).parquet(Location(spark, path).literal).take(2)
    )
    mean = WeightedMean(row.weight, tuple(map(int, row.sums)))
    axes = np.reshape(row.axes, (len(row.sums), len(row.variances)))
    return WhiteningModel(
        mean, axes, np.array(row.variances), row.total_variance, row.scale
    )


def _quantize_embeddings(
    embeddings: DataFrame, scale: int, min_width: int = 0
) -> tuple[DataFrame, int, int]:
    """Return valid rows wrapped with a quantized, padded ``vector``, its width and the row count."""
    entries = F.col("embedding").cast("array<double>")
    # A null entry makes the predicate null rather than true, so those rows are dropped too.
    valid_df = embeddings.where(
        ~F.arrays_overlap(entries, F.lit([math.nan, math.inf, -math.inf]))
    )
    max_length, row_count = valid_df.agg(
        F.max(F.size("embedding")), F.count("*")
    ).first()
    width = max(max_length or 0, min_width)
    quantized = F.transform(entries, lambda entry: F.floor(entry * scale))
    padding = F.array_repeat(F.lit(0).cast("bigint"), width - F.size("embedding"))
    return (
        add_working_columns(valid_df, F.concat(quantized, padding).alias("vector")),
        width,
        row_count,
    )


def _vector_digest() -> Column:
    return F.array(
        *(F.xxhash64(F.lit(seed), "vector") for seed in range(_DIGEST_HASH_COUNT))
    )


def _deduplicate_vectors(df: DataFrame, count_copies: bool) -> DataFrame:
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    distinct_df = df.groupBy("vector").agg(F.count("*").alias("copies"))
    return stage(
        distinct_df.withColumns({"digest": _vector_digest(), "weight": weight})
    )


def _whiten_distinct_vectors(
    distinct_df: DataFrame, model: WhiteningModel
) -> DataFrame:
    schema = f"{distinct_df.drop('vector').schema.toDDL()}, deviation bigint, whitened array<double>"
    return stage(distinct_df.mapInArrow(partial(_whiten_batches, model), schema))


def _fit_model(
    distinct_df: DataFrame, width: int, components: int | None, scale: int
) -> WhiteningModel:
    weight, *sums = map(
        int, _sum_batch_arrays(distinct_df, _weighted_sums, width + 1, "decimal(38, 0)")
    )
    mean = WeightedMean(weight, tuple(sums))

    def scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return _weighted_gram_matrix(
            mean.centred(_to_matrix(batch["vector"])), batch["weight"]
        )

    covariance = _sum_batch_arrays(distinct_df, scatter_matrix, width**2).reshape(
        width, width
    ) / (weight or 1)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    tolerance = variances.max(initial=0) * width * np.finfo(float).eps
    signs = [np.sign(axis[abs(axis).argmax()]) for axis in axes.T]
    variances = np.where(variances > tolerance, variances, 0)
    return WhiteningModel(
        mean, axes * signs, variances, float(covariance.trace()), scale
    )


def _max_covariance_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    rank = np.count_nonzero(model.variances)
    if not rank:
        return 0.0

    def moment_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(_to_matrix(batch["whitened"])[:, :rank], 0, 1, axis=1)
        return _weighted_gram_matrix(augmented, batch["weight"])

    sums = _sum_batch_arrays(whitened_df, moment_matrix, (rank + 1) ** 2).reshape(
        rank + 1, -1
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(abs(covariance - np.eye(rank)).max())


def _sum_batch_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    sql_type: str = "double",
) -> np.ndarray:
    """Sum the ``size``-element arrays from ``batch_fn`` within each partition, then via a shuffle."""
    arrow_type = pa.float64() if sql_type == "double" else pa.decimal128(38, 0)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch).ravel() for batch in batches if len(batch)),
            np.zeros(size, int),
        )
        values = pa.array(total.tolist() if total.dtype != float else total, arrow_type)
        yield pa.record_batch({"cell": np.arange(size), "value": values})

    partial_sums = df.mapInArrow(sum_partition, f"cell bigint, value {sql_type}")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy() if len(totals) else np.zeros(size)


def _weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
    """Return the total weight followed by each dimension's weighted sum, as Python integers."""
    weights = batch["weight"].to_numpy()
    augmented = np.insert(_to_matrix(batch["vector"]), 0, 1, axis=1)
    dtype = _select_integer_dtype(_max_abs(augmented) * int(weights.sum()))
    return (weights.astype(dtype) @ augmented.astype(dtype)).astype(object)


def _weighted_gram_matrix(vectors: np.ndarray, weights: pa.Array) -> np.ndarray:
    return (vectors.T * weights.to_numpy()) @ vectors


def _whiten_batches(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        scaled_offsets = model.mean.scaled_offsets(_to_matrix(batch["vector"]))
        vectors = model.whiten(scaled_offsets.astype(float) / model.mean.weight)
        list_offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
        whitened = pa.ListArray.from_arrays(
            list_offsets, pa.array(vectors.ravel(), from_pandas=True)
        )
        output = batch.drop_columns("vector").append_column(
            "deviation", _squared_norms(scaled_offsets)
        )
        yield output.append_column("whitened", whitened)


def _squared_norms(vectors: np.ndarray) -> pa.Array:
    """Return exact squared norms, or null on int64 overflow.

    A floating-point estimate selects the rows that can safely be summed as uint64.
    """
    may_fit = np.square(vectors.astype(float)).sum(axis=1) < 1.5 * _MAX_LONG
    sums = np.square(np.where(may_fit[:, None], abs(vectors), 0).astype(np.uint64)).sum(
        axis=1
    )
    return pa.array(sums.astype(np.int64), mask=~may_fit | (sums > _MAX_LONG))


def _join_results(df: DataFrame, whitened_df: DataFrame, row_count: int) -> DataFrame:
    """Join results back to the input rows, broadcasting hot keys so their rows are not shuffled."""
    is_hot_key = F.col("copies") > max(row_count // _MAX_COMMON_VECTORS, 1)
    df = df.withColumn("digest", _vector_digest()).drop("vector")
    hot_results = whitened_df.where(is_hot_key)
    remaining_df = df.join(
        F.broadcast(hot_results.select("digest")), "digest", "left_anti"
    )
    joined_df = df.join(F.broadcast(hot_results), "digest").unionByName(
        remaining_df.join(whitened_df, "digest")
    )
    return restore_input_columns(
        joined_df, whitened=F.col("whitened"), deviation=F.col("deviation")
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _select_integer_dtype(bound: int) -> type:
    return np.int64 if bound <= _MAX_LONG else object
