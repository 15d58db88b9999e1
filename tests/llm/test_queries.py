"""Test every corpus query on the sample tables against a reference implementation."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barlytics.llm import queries
from tests.llm import plain
from tests.llm.test_collocations import reference_collocations
from tests.llm.test_search import reference_top_k
from tests.llm.test_tokens import reference_token_ids, packed
from tests.llm.test_whitening import reference_whitening


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected queries concurrently, since each is too small to saturate the cores."""

    def run_query(query_name):
        return sorted(
            getattr(queries, query_name)(spark.newSession(), data_dir).collect()
        )

    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test_name: pool.submit(run_query, test_name.removeprefix("test_"))
            for test_name in test_names
        }


@pytest.fixture
def rows(request, running):
    """Return the result of the query that the current test is named after."""
    return running[request.node.name].result()


def read_column_by_id(
    data_dir: str, table_name: str, id_column: str, value_column: str
) -> dict:
    columns = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(id_column).to_pydict()
    )
    return dict(zip(columns[id_column], columns[value_column]))


@pytest.fixture(scope="module")
def texts(data_dir):
    raw_texts = read_column_by_id(data_dir, "documents", "doc_id", "text")
    return {doc_id: text or "" for doc_id, text in raw_texts.items()}


def test_later_copy_removal(rows, texts):
    positions_by_text = plain.find_repeated_word_positions(list(texts.values()), 20)
    for row, (doc_id, text), removed_positions in zip(
        rows, texts.items(), positions_by_text, strict=True
    ):
        words = plain.words_of(text)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        assert row == (
            doc_id,
            len(words),
            len(removed_positions),
            sha256(kept_text.encode()).hexdigest(),
        )


def test_repeated_byte_removal(rows, texts):
    removed_spans = plain.find_repeated_byte_spans(list(texts.values()), 400)
    for row, (doc_id, text), spans in zip(
        rows, texts.items(), removed_spans, strict=True
    ):
        size = len(text.encode())
        kept_bytes = plain.remove_spans(text.encode(), spans)
        assert row[:5] == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    flagged_spans = plain.find_repeated_byte_spans(list(texts.values()), 250)
    assert [row.n_repeated for row in rows] == [
        sum(stop - start for start, stop in spans) for spans in flagged_spans
    ]


def test_near_duplicate_components(rows, texts):
    assert rows == plain.find_near_duplicate_groups(texts, 3, "0.85")


def test_archive_round_trip(rows, data_dir):
    pages = read_column_by_id(data_dir, "pages", "page_id", "html")
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    latest_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    for row, (page_id, payload) in zip(rows, payloads.items(), strict=True):
        response_id = latest_id_by_payload.get(payload, page_id)
        record_fields = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        assert row == (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)


def test_nearest_embeddings(rows, data_dir):
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in read_column_by_id(
            data_dir, "embeddings", "vec_id", "embedding"
        ).items()
        if vector is not None
    }
    assert rows == reference_top_k(
        {n: v for n, v in vectors.items() if n % 20 == 0}, vectors, 20
    )


def test_document_shards(rows, texts):
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 16, crc32(data), "bytes")
        for doc_id, data in payloads.items()
    ]
    assert [row[:4] for row in rows] == expected
    result_pdf = pd.DataFrame(row.asDict() for row in rows).sort_values("slot")
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result_pdf["size"].max()
    assert (result_pdf["slot"] == result_pdf.groupby("shard").cumcount()).all()


def test_token_round_trip(rows, texts):
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        token_ids = reference_token_ids(queries.BYTE_TOKENIZER, text)
        digests = (
            sha256(data).hexdigest() for data in (packed(token_ids), text.encode())
        )
        assert row == (doc_id, len(token_ids), *digests)


def test_packed_pieces(rows, texts):
    tokens_by_doc = {
        doc_id: [*reference_token_ids(queries.WORD_TOKENIZER, text), 1]
        for doc_id, text in texts.items()
    }
    offsets = dict.fromkeys(texts, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in rows:
        assert (start, doc_tokens) == (offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == crc32(packed(tokens_by_doc[doc_id][start : start + length]))
        offsets[doc_id] += length
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(offsets.values()) > 0.99 * 2048 * len({row.sequence_id for row in rows})


def test_quality_verdicts(rows, texts, data_dir):
    assert [row[:7] for row in rows] == [
        (doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in texts.items()
    ]
    labels = read_column_by_id(data_dir, "labels", "doc_id", "quality")
    for row in rows:
        if labels.get(row.doc_id) is not None:
            assert row.kept == (labels[row.doc_id] == 1 and not row.base_failed)


def test_secret_spans(rows, texts):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (rf"""{key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        ]
        spans = [
            "%s:%d:%d" % span
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        ]
        assert row[:5] == (
            doc_id,
            *map(len, spans_by_kind),
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
    assert any(row.n_assign for row in rows)


def test_strongest_collocations(rows, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert rows and rows == reference_collocations(
        list(zip(documents["lang"], documents["text"])), 30, 2000
    )


def test_whitened_components(rows, data_dir):
    embeddings = read_column_by_id(data_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: vector for vec_id, vector in embeddings.items() if vector is not None
    }
    deviations, whitened, count, explained_variance = reference_whitening(
        list(vectors.values()), 4
    )
    assert [row[:4] for row in rows] == [
        (vec_id, component, count, deviation)
        for vec_id, deviation in zip(vectors, deviations)
        for component in (1, 2, 3, 4)
    ]
    np.testing.assert_allclose(
        [row.whitened for row in rows], whitened.ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        [row.explained for row in rows], np.tile(explained_variance, len(vectors))
    )
    assert max(row.identity_error for row in rows) < 1e-12
