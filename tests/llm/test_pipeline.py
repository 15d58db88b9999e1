"""Test the pipeline on a synthetic corpus with low-quality text, duplicates and a shared passage."""

import pytest

import corpus_pipeline
from barlytics.llm.queries import WORD_TOKENIZER
from barlytics.scratch import stage
from tests.llm.plain import generate_text
from tests.llm.test_tokens import reference_token_ids, packed
from tests.support import create_df

INPUT_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, kept string, given_text string"
)
PASSAGE = generate_text(0, 55)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(10, 50)}
INPUT_TEXTS = [
    *((1, None), (2, ""), (3, " | ".join(generate_text(3, 120).split()))),
    *(
        (10, CLEAN_TEXTS[10]),
        (50, CLEAN_TEXTS[11]),
        (51, f"{CLEAN_TEXTS[12]} more"),
        (None, generate_text(4, 20_000)),
    ),
    *(
        (52, f"{generate_text(52, 90)}\n{PASSAGE}"),
        (53, f"{PASSAGE} {generate_text(53, 90)}"),
    ),
    (54, f"{generate_text(54, 49)}\t{PASSAGE}"),
]
EXPECTED_TEXTS = CLEAN_TEXTS | {
    None: generate_text(4, 20_000),
    52: f"{generate_text(52, 90)}\n",
    53: f" {generate_text(53, 90)}",
}


def make_document_rows(texts) -> list[tuple]:
    return [(doc_id, text, len(text or ""), "mine", None) for doc_id, text in texts]


@pytest.fixture
def corpus(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id in range(10, 30)]
    create_df(
        spark, labels, "doc_id bigint, quality bigint, toxic bigint"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_injected_defects(spark, corpus):
    df, counts = (
        create_df(
            spark,
            make_document_rows([*CLEAN_TEXTS.items(), *INPUT_TEXTS]),
            INPUT_SCHEMA,
        ),
        [],
    )
    *filter_stages, pack_stage = (stage_fn for _, stage_fn in corpus_pipeline.STAGES)
    for stage_fn in filter_stages:
        previous_df, df = df, stage(stage_fn(spark, df, corpus))
        assert df.dtypes == previous_df.dtypes
        counts.append(df.count())
    assert counts == [47, 44, 43]
    assert set(df.collect()) == set(make_document_rows(EXPECTED_TEXTS.items()))
    assert {chunk.doc_id for chunk in pack_stage(spark, df, corpus).collect()} == set(
        EXPECTED_TEXTS
    )


def test_end_to_end_run_packs_only_retained_texts(spark, corpus):
    documents_df = create_df(
        spark, make_document_rows([*CLEAN_TEXTS.items(), *INPUT_TEXTS]), INPUT_SCHEMA
    )
    documents_df.write.parquet(f"{corpus}/documents.parquet")
    token_ids = dict.fromkeys(EXPECTED_TEXTS, b"")
    for chunk in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        token_ids[chunk.doc_id] += chunk.ids
    for doc_id, text in EXPECTED_TEXTS.items():
        assert token_ids[doc_id] == packed(
            [*reference_token_ids(WORD_TOKENIZER, text), 1]
        )


def test_empty_corpus_returns_no_rows(spark, corpus):
    create_df(spark, [], INPUT_SCHEMA).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).collect() == []
