"""Tests for secret scanning and its automata against Python's ``re``. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.arrays import RaggedArray
from barlytics.llm.automata import MatchStartFinder, compile_anchored
from barlytics.llm.secrets import (
    RULES,
    Rule,
    Scanner,
    find_secrets,
    summarize_leaked_secrets,
    mask_secrets,
)
from tests.llm.plain import DOCUMENT_SCHEMA
from tests.support import create_df

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "to\N{KELVIN SIGN}en",
    ),
    *("=", ":", " ", '"', "'", "=", " ", "\n", ".", "@", "é", "𝒳", "-", "_"),
    *("AKIA", "ABCD1234", "abcdef01", "short", HEX, HEX[1:], "Z" * 30),
    *("ghp_", "AIza", "xoxb-", "sk_live_", "eyJ", ".eyJ", "Bearer ", "://user:"),
    "-----BEGIN RSA PRIVATE KEY-----\n",
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\x41", "(?i:a)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=4,
)


def reference_find_secrets(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, *match.span("value"))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.context})(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"].encode()) >= rule.min_bytes
    ]
    return [
        (kind, start, value_start, end)
        for start, _, kind, value_start, end in sorted(matches)
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(PATTERNS, min_size=1, max_size=3), st.lists(st.text("abA\n", max_size=7))
)
def test_automata_match_python_regex(patterns, texts):
    encoded_texts = [text.encode() for text in texts]
    actual_starts = MatchStartFinder(patterns).find(
        RaggedArray.of(pa.array(encoded_texts, pa.binary()))
    )
    expected_starts = []
    for pattern_index, pattern in enumerate(patterns):
        automaton, regex = compile_anchored(pattern), re.compile(pattern.encode())
        for row_index, text in enumerate(encoded_texts):
            for start in range(len(text) + 1):
                candidate_ends = range(start, len(text) + 1)
                expected_ends = [
                    end for end in candidate_ends if regex.fullmatch(text, start, end)
                ]
                assert list(automaton.match_ends(text, start)) == expected_ends
                expected_starts += [(pattern_index, row_index, start)] * bool(
                    expected_ends
                )
    assert list(zip(*actual_starts)) == expected_starts


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    assert len(compile_anchored("(a|b)*abb").transitions) == 5
    assert np.array_equal(
        compile_anchored("a+").transitions,
        compile_anchored("(a|aa)a*(aaa)?").transitions,
    )


def test_automaton_state_propagates_across_lanes():
    texts = pa.array(
        [b"x" + b"ab" * 2000 + b"y", b"x" + b"ab" * 2001 + b"y", b"xabab", b"y"]
    )
    assert list(zip(*MatchStartFinder(["x(abab)+y"]).find(RaggedArray.of(texts)))) == [
        (0, 0, 0)
    ]


@pytest.mark.parametrize(
    "value", ["^a", r"a\b", "(?=a)", r"(a)\1", "a+?", "(a", "a)", "é", "a*"]
)
def test_scanner_rejects_unsupported_rules(value):
    with pytest.raises(ValueError):
        Scanner([Rule("odd", value)])


def test_find_secrets_matches_hand_computed_spans(spark):
    cases = {
        f'é Token = "{HEX}"': [("assign", 2, 11, 43), ("hex", 11, 11, 43)],
        "passwd:1234567 secret=12345678": [("assign", 15, 22, 30)],
        # The first match's value is too short to report, but it consumes the second match's key.
        "token=token: abcdefghij": [],
        "AKIA01234567890 AKIA012345678901": [("access", 16, 16, 32)],
        "ftp://me:hunter2@example.com": [("url_password", 3, 9, 17)],
        HEX[1:]: [],
    }
    documents_df = create_df(spark, list(enumerate(cases)), DOCUMENT_SCHEMA)
    assert {
        row.text: row.secrets for row in find_secrets(documents_df).collect()
    } == cases


def test_find_secrets_matches_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(1500)]
    texts += [
        None,
        "",
        HEX[:20],
        HEX[:20],
        "f" * 300_000,
        "é token: 12345678, " * 70_000,
    ]
    rows = [(i % 7 or None, text, "theirs", 1) for i, text in enumerate(texts)]
    rows += rows[:5]
    documents_df = create_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, secrets string, start bigint"
    )
    result_df = find_secrets(documents_df)
    assert result_df.columns == ["doc_id", "text", "start", "secrets"]
    expected = [
        (doc_id, text, 1, reference_find_secrets(text)) for doc_id, text, *_ in rows
    ]
    assert result_df.collect() == expected
    assert {secret[0] for row in expected for secret in row[-1]} == {
        rule.kind for rule in RULES
    }
    assert find_secrets(documents_df.limit(0)).collect() == []


def test_mask_secrets_merges_overlapping_spans(spark):
    texts = [f'é token="x{HEX}y", {HEX}', "nothing here", None]
    masked_df = mask_secrets(
        create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA), mask="#"
    )
    assert [row.masked_text for row in masked_df.collect()] == [
        'é token="#", #',
        "nothing here",
        "",
    ]


def test_leak_summary_deduplicates_values_in_single_scan(spark, capsys):
    def sha256_hex(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    rows = [(5, "token=madeup12 é passwd: madeup12"), *[(3, "secret='madeup12'")] * 2]
    rows += [(None, HEX), (1, None), (2, "nothing here")]
    documents_df = create_df(
        spark, [(*row, "theirs") for row in rows], f"{DOCUMENT_SCHEMA}, kind string"
    )
    summary_df = summarize_leaked_secrets(documents_df)
    summary_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(summary_df.collect()) == [
        ("assign", sha256_hex("madeup12"), 4, 3, 3),
        ("hex", sha256_hex(HEX), 1, 1, None),
    ]
    assert summarize_leaked_secrets(documents_df.limit(0)).collect() == []
