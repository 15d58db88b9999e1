"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm.links import linked_components
from barlytics.llm.minhash import CirculantMinHash, shingle_sets
from barlytics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.plain import DOCUMENT_SCHEMA, generate_text, find_near_duplicate_groups
from tests.support import create_df

LINK_SCHEMA = "node bigint, root bigint"


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    """Synthetic texts near the similarity threshold: a transitive chain, a large cluster and a common passage."""
    rng = random.Random(2)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        *(None, None, "", " ", "Two Words", "two\twords", "two", "É a", "é a"),
        *(
            make_numbered_words(0, 22),
            make_numbered_words(0, 19),
            make_numbered_words(100, 121),
            make_numbered_words(100, 118),
        ),
        *(make_numbered_words(start, start + 100) for start in range(1000, 1150, 7)),
        *(
            apply_random_edits(generate_text(1, 120), rng.randint(1, 5))
            for _ in range(90)
        ),
        *(
            f"{generate_text(2, 100)} {generate_text(10 + n // 2, 4 + n // 3)}"
            for n in range(70)
        ),
        *[generate_text(3, 60)] * 30,
        *(
            apply_random_edits(generate_text(4, 20_000), num_edits)
            for num_edits in (0, 100, 2000)
        ),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("tile_elements", [2**18, 500])
def test_groups_match_all_pairs_reference(spark, texts, tile_elements):
    config = SimilarityConfig(
        shingle_words=3, threshold=0.85, tile_elements=tile_elements
    )
    groups_df = near_duplicate_groups(
        create_df(spark, list(texts.items()), DOCUMENT_SCHEMA), config
    )
    assert sorted(groups_df.collect()) == find_near_duplicate_groups(texts, 3, "0.85")


@pytest.mark.parametrize("links_per_task", [1000, 30])
def test_finds_connected_components_within_and_across_tasks(spark, links_per_task):
    nodes = random.Random(3).sample(range(2**40), 90)
    chains = nodes[:60], nodes[60:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [edges[0], (5, 5)]
    components_df = linked_components(
        create_df(spark, edges, LINK_SCHEMA).repartition(3), links_per_task
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    shingles = shingle_sets(
        pa.array([make_numbered_words(0, 900), make_numbered_words(300, 1200)]), 1
    )
    signature_a, signature_b = map(CirculantMinHash(bands=200).signature, shingles)
    assert np.mean(signature_a == signature_b) == pytest.approx(0.5, abs=0.05)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    input_rows = [
        (None, a),
        (5, a),
        (5, a),
        (7, f"{a} more"),
        (7, b),
        (None, c),
        (8, None),
        (9, None),
    ]
    schema = f"{DOCUMENT_SCHEMA}, leader string, doc_order bigint"
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [(*row, "mine", 0) for row in input_rows], schema)
    )
    expected = [(None, c), (5, a), (7, b), (8, None), (9, None)]
    assert deduplicated_df.orderBy("doc_id").collect() == [
        (*row, "mine", 0) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
