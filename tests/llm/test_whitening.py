"""Tests for embedding whitening against an in-memory SVD reference."""

import math

import numpy as np
import pytest

from barlytics.llm.whitening import (
    apply_whitening,
    read_whitening_model,
    whiten_embeddings,
    write_whitening_model,
)
from barlytics.session import setting

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_whitening(
    vectors: list[list[float]], components: int, count_copies: bool = False
):
    """Return deviations, whitened coordinates, fitted row count and explained variance ratios."""
    quantized = np.floor(256 * np.array(vectors, float)).astype(int)
    fit_data = quantized if count_copies else np.unique(quantized, axis=0)
    _, singular_values, axes = np.linalg.svd(
        fit_data - fit_data.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(np.take_along_axis(axes, abs(axes).argmax(axis=1)[:, None], axis=1))
    variances = singular_values**2 / len(fit_data)
    coordinates = (
        (quantized - fit_data.mean(axis=0))
        @ axes[:components].T
        / np.sqrt(variances[:components])
    )
    deviations = ((len(fit_data) * quantized - fit_data.sum(axis=0)) ** 2).sum(axis=1)
    return (
        deviations.tolist(),
        coordinates,
        len(fit_data),
        variances[:components] / variances.sum(),
    )


def whitened(spark, vectors: list, **options):
    result = whiten_embeddings(
        spark.createDataFrame(enumerate(vectors), EMBEDDING_SCHEMA), **options
    )
    return result._replace(rows=result.rows.orderBy("vec_id").collect())


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_svd_reference(spark, count_copies):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 10**6).tolist()
    vectors += [vectors[0]] * 200 + vectors[:20]
    rows, model, error = whitened(
        spark, vectors, components=4, count_copies=count_copies
    )
    deviations, coordinates, weight, explained_ratios = reference_whitening(
        vectors, 4, count_copies
    )
    assert model.mean.weight == weight == (520 if count_copies else 300)
    assert [row.deviation for row in rows] == deviations
    np.testing.assert_allclose([row.whitened for row in rows], coordinates, atol=1e-8)
    np.testing.assert_allclose(model.explained, explained_ratios)
    assert error < 1e-12


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, math.inf],
    ]
    rows = [(9, vector) for vector in invalid_vectors]
    rows += [(1, [1.0]), (1, [1.0]), (2, [1.001, -0.0]), (None, [-1.0, 0.0]), (3, [])]
    schema = f"{EMBEDDING_SCHEMA}, whitened string, digest string, weight int"
    embeddings_df = spark.createDataFrame(
        [(*row, "old", None, 7) for row in rows], schema
    )
    result_df, model, _ = whiten_embeddings(embeddings_df, components=4)
    assert result_df.columns == [
        "vec_id",
        "embedding",
        "digest",
        "weight",
        "whitened",
        "deviation",
    ]
    assert (model.mean.weight, model.explained.tolist()) == (3, [1, 0])
    expected_positive = [pytest.approx(math.sqrt(1.5)), None], 768**2
    assert result_df.orderBy("vec_id").select(
        "vec_id", "whitened", "deviation"
    ).collect() == [
        (None, [pytest.approx(-math.sqrt(1.5)), None], 768**2),
        *((vec_id, *expected_positive) for vec_id in (1, 1, 2)),
        (3, [0, None], 0),
    ]


@pytest.mark.parametrize(
    ("entry", "deviation"),
    [(1518500249, 3037000498**2), (1518500250, None), (10**30, None)],
)
def test_overflow_nulls_deviation_but_preserves_coordinates(spark, entry, deviation):
    rows, _, error = whitened(spark, [[entry / 256], [-entry / 256]])
    assert [(row.whitened, row.deviation) for row in rows] == [
        ([1], deviation),
        ([-1], deviation),
    ]
    assert error == 0


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([[]], [[]]), ([[2.0]], [[None]])]
)
def test_too_few_vectors_produce_no_coordinates(spark, vectors, expected):
    rows, model, error = whitened(spark, vectors)
    assert [row.whitened for row in rows] == expected
    assert (model.total_variance, error) == (0, 0)


def test_duplicate_vectors_stay_distributed_across_partitions(spark):
    entry_expr = "CAST(IF(id % 3 = 0, 0, id) AS DOUBLE)"
    embeddings_df = spark.range(0, 3000, 1, 8).selectExpr(
        f"array({entry_expr}) AS embedding"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result_df = whiten_embeddings(embeddings_df).rows.selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_ids = [
            row.task for row in result_df.collect() if row.embedding == [0]
        ]
    assert (len(partition_ids), len(set(partition_ids))) == (1000, 8)


def test_saved_model_whitens_new_vectors_and_reports_drift(spark, tmp_path):
    corners = [[x + 5.0, y] for x in (-2.0, 2.0) for y in (-1.0, 1.0)]
    fit_result = whitened(spark, corners, scale=4)
    write_whitening_model(spark, fit_result.model, str(tmp_path / "model"))
    model = read_whitening_model(spark, str(tmp_path / "model"))

    def apply_model(vectors: list) -> tuple[list, float]:
        result = apply_whitening(
            spark.createDataFrame(enumerate(vectors), EMBEDDING_SCHEMA), model
        )
        return result.rows.orderBy("vec_id").collect(), result.identity_error

    assert apply_model(corners) == (fit_result.rows, 0)
    assert apply_model([]) == ([], 0)
    rows, drift = apply_model([[11.0, 0.5], [-1.0], [-1.0, 0.0], None, [math.nan] * 3])
    assert [row.whitened for row in rows] == [[3, 0.5], [-3, 0], [-3, 0]]
    assert drift == 3**2 - 1
    with pytest.raises(ValueError, match="2 dimensions"):
        apply_model([[1.0, 2.0, 3.0]])
