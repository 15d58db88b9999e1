"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first collapsed into one node. LSH banding of circulant
MinHash signatures then generates candidates, and :mod:`barlytics.llm.jaccard` verifies each edge
against the full sets. Buckets with the same smallest node are merged into one candidate pool, so a
set is not shuffled once per band. Aggregates are staged before they are joined back, which lets
Spark split the skewed keys of those joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import split_batches_by_size
from barlytics.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    restore_input_columns,
    add_working_columns,
)
from barlytics.llm.jaccard import TILE_ELEMENTS, find_similar_components
from barlytics.llm.minhash import CirculantMinHash, required_bands, shingle_sets
from barlytics.scratch import stage, stage_result

_BATCH_BYTES = 2**19
_SKETCH_SCHEMA = (
    "doc_id bigint, doc_order bigint, text_hash bigint, "
    "n_shingles bigint, digest binary, bands array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    """Maximum LSH false negative rate for a pair exactly at the threshold; much lower above it."""
    tile_elements: int = TILE_ELEMENTS
    """Approximate number of shingles a task compares at a time. Does not affect the result."""

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"not a usable measure: {self}")


def near_duplicate_groups(
    documents_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row, ignoring other input columns.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Null or blank ``text`` has no shingles and matches nothing; long text
    is not truncated. The threshold is inclusive. Duplicate rows get the same result, and different
    texts that share an id are separate documents. A null id represents a group only if the group
    has no non-null id.
    """
    component_id = F.col("leader.doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    assignments_df = _assign_representatives(documents_df, similarity)
    return assignments_df.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns."""
    is_representative = F.struct(*DOCUMENT_KEY) == F.col("leader").dropFields("doc_id")
    representatives_df = _assign_representatives(documents_df, similarity).where(
        is_representative
    )
    retained_df = add_working_columns(documents_df, *document_key()).join(
        representatives_df, DOCUMENT_KEY, "left_semi"
    )
    return restore_input_columns(retained_df.dropDuplicates(DOCUMENT_KEY))


def _assign_representatives(
    documents_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's id, key, ``n_shingles`` and ``leader`` (its representative's key and id)."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    texts_df = documents_df.select(
        doc_id, *document_key(), text_or_empty().alias("text")
    )
    document_ref = F.struct(*DOCUMENT_KEY, "doc_id")

    def compute_assignments() -> DataFrame:
        sketches_df = stage(
            texts_df.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        nodes_df = stage(
            sketches_df.where(F.col("n_shingles") > 0)
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min(document_ref).alias("document"), F.first("bands").alias("bands"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components_df = nodes_df.join(
            _find_components(nodes_df, texts_df, similarity), "node", "left"
        ).select("digest", "document", F.coalesce("root", "node").alias("root"))
        representatives_df = stage(
            components_df.groupBy("root").agg(F.min("document").alias("leader"))
        )
        return sketches_df.join(
            components_df.join(representatives_df, "root"), "digest", "left"
        ).select(
            "doc_id",
            *DOCUMENT_KEY,
            "n_shingles",
            F.coalesce("leader", document_ref).alias("leader"),
        )

    return stage_result(documents_df.sparkSession, compute_assignments)


def _find_components(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    node_buckets_df = nodes_df.select(
        "node", "size", F.explode("bands").alias("bucket")
    )
    buckets_df = node_buckets_df.groupBy("bucket").agg(
        F.min("node").alias("pool"), F.count("*").alias("n")
    )
    collisions_df = node_buckets_df.join(
        stage(buckets_df.where(F.col("n") > 1)), "bucket"
    )
    pools_df = stage(collisions_df.select("pool", "node", "size").distinct())

    candidates_df = nodes_df.join(pools_df, "node", "left_semi").select(
        "node", "document.*"
    )
    sets_df = stage(
        texts_df.join(candidates_df, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "node", "text")
        .dropDuplicates(DOCUMENT_KEY)
        .mapInArrow(
            partial(_compute_shingle_sets, similarity), "node bigint, elements binary"
        )
    )
    threshold = Fraction(similarity.threshold).limit_denominator()
    return find_similar_components(
        pools_df, sets_df, threshold, similarity.tile_elements
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(
        required_bands(similarity.threshold, similarity.miss_chance)
    )
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * minhash.bands
        bands = pa.ListArray.from_arrays(offsets, minhash.band_keys(sets).ravel())
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column("bands", bands)
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        elements = pa.array([shingles.tobytes() for shingles in sets], pa.binary())
        yield pa.record_batch({"node": batch["node"], "elements": elements})
