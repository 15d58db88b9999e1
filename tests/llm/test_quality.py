"""Test the quality rules against reference counts, and the model on unlabelled documents."""

import math
import re
from collections import Counter
from itertools import zip_longest
from unittest import mock

import pytest

from barlytics.llm import quality
from tests.llm.plain import DOCUMENT_SCHEMA, generate_text, compute_quality_metrics
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"


def test_rule_metrics_match_reference_on_edge_cases_without_trusted_documents(spark):
    texts = [
        *(
            None,
            "",
            " \n\t",
            "one",
            "a a a",
            "a a a a",
            "a b c x a b c",
            "🙂\xa0é <#> | $5 & 7%*",
        ),
        *(
            "same\nsame\n \n \nsame \n\nsame",
            generate_text(0, 49),
            generate_text(0, 50),
        ),
        # Long enough to cause 32-bit hash collisions between distinct n-grams.
        generate_text(1, 250_000),
        *(
            f"{generate_text(2, 25)} {generate_text(3, num_words)} {generate_text(2, 25)}"
            for num_words in (49, 50)
        ),
    ]
    rows = [
        (index % 2 or None, text, "mine", "old") for index, text in enumerate(texts * 2)
    ]
    documents_df = create_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, trusted string, n_words string"
    )
    ratios = quality.fit_ngram_ratios(documents_df, create_df(spark, [], LABEL_SCHEMA))
    scored_rows = quality.score_documents(documents_df, ratios).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row[2:9] == ("mine", *compute_quality_metrics(row.text))
        assert (row.score, row.kept) == (
            0 if row.n_words else None,
            not row.base_failed,
        )
    filtered_rows = quality.drop_low_quality_documents(documents_df, ratios).collect()
    assert filtered_rows == [
        row for row in rows if not compute_quality_metrics(row[1])[-1]
    ]


def test_drops_unlabelled_low_quality_text_and_keeps_unlabelled_prose(spark):
    # Synthetic low-quality text: a navigation menu, all caps, and decorative symbols.
    corruption_fns = [" | ".join, lambda words: "!! ".join(words).upper(), "*** ".join]
    clean_rows = [(n, generate_text(n, 200)) for n in range(200)]
    low_quality_rows = [
        (n, corruption_fns[n % 3](generate_text(n, 200).split()))
        for n in range(200, 230)
    ]
    documents_df = create_df(spark, clean_rows + low_quality_rows, DOCUMENT_SCHEMA)
    ratios = quality.fit_ngram_ratios(documents_df, documents_df.where("doc_id < 80"))
    filtered_df = quality.drop_low_quality_documents(documents_df, ratios)
    assert sorted(filtered_df.collect()) == clean_rows
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_score_is_mean_smoothed_log_ratio(spark):
    documents_df = create_df(
        spark, [(1, "good"), (2, "bad"), (3, "bad"), (4, "good")], DOCUMENT_SCHEMA
    )
    ratios = quality.fit_ngram_ratios(documents_df, documents_df.where("doc_id = 1"))
    scores = dict(
        quality.score_documents(documents_df, ratios).select("text", "score").collect()
    )
    # A quarter of the text is trusted: log((1 + 2) / (2/4 + 2)) and log((0 + 2) / (2/4 + 2)).
    assert scores == pytest.approx({"good": 0.182, "bad": -0.223})


def test_scores_match_reference_model_without_feature_hashing(spark):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        return [
            *words,
            *zip_longest(words, words[1:]),
            *(word.encode()[-2:] for word in words),
        ]

    texts = [
        "the cat sat on the mat",
        "the mat sat on the cat",
        "BUY now!! BUY now!!",
        "on the ça",
    ]
    raw_counts = Counter(sum(map(extract_ngrams, texts), []))
    trusted_counts = Counter(extract_ngrams(texts[0]))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    weights = {
        ngram: math.log(
            (trusted_counts[ngram] + 2) / (trusted_fraction * raw_counts[ngram] + 2)
        )
        for ngram in raw_counts
    }
    expected = [
        sum(map(weights.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]

    documents_df = create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
    ratios = quality.fit_ngram_ratios(documents_df, documents_df.where("doc_id = 0"))
    scored_rows = sorted(quality.score_documents(documents_df, ratios).collect())
    assert [row.score for row in scored_rows] == pytest.approx(expected, abs=0.0005)


def test_samples_large_trusted_set_to_avoid_shuffling_texts(spark, capsys):
    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    documents_df = session.range(1000).selectExpr(
        "id AS doc_id", "IF(id < 500, 'yes', 'no') AS text"
    )
    original_collect = type(documents_df).collect
    with mock.patch.object(type(documents_df), "collect", explain_and_collect):
        ratios = quality.fit_ngram_ratios(
            documents_df, documents_df.where("doc_id < 500"), max_trusted=8
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "bucket"
    ]
    # Eight trusted texts: log((8 + 2) / (4 + 2)) and log((0 + 2) / (4 + 2)).
    assert set(ratios.weights) == {511, -1099, 0}


def test_trusted_ids_exclude_toxic_conflicting_and_null_quality_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    assert sorted(
        quality.select_trusted_ids(create_df(spark, rows, LABEL_SCHEMA)).collect()
    ) == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    documents_df = create_df(spark, [], DOCUMENT_SCHEMA)
    ratios = quality.fit_ngram_ratios(documents_df, documents_df)
    assert quality.score_documents(documents_df, ratios).collect() == []
