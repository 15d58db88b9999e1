"""Detect and mask passwords, keys and tokens using a single automaton for all rules.

Rules are compiled once, and the transition tables are sent to the tasks. One pass over a batch's
bytes finds where any rule matches, so adding rules does not add passes. Only the matches are
rescanned, to determine their boundaries. Scanning requires no shuffle.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barlytics.llm.arrays import RaggedArray, find_equal_runs, split_batches_by_size
from barlytics.llm.automata import MatchStartFinder, compile_anchored
from barlytics.llm.frames import (
    text_or_empty,
    restore_input_columns,
    add_working_columns,
)

_BATCH_BYTES = 2**20
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "value_start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_VALUES_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "value_sha256": pa.string(), "occurrences": pa.int64()}
    )
)


class Rule(NamedTuple):
    """A detection rule: a ``value`` of at least ``min_bytes``, preceded by an optional ``context``.

    Both are patterns in the syntax of :mod:`barlytics.llm.automata`. Counted repetition multiplies
    the number of automaton states, so prefer ``min_bytes`` unless short matches would be very common.
    """

    kind: str
    value: str
    min_bytes: int = 1
    context: str = ""


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_bytes=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    Rule("google", r"AIza[\w-]+", min_bytes=39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=24),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=30),
    Rule("bearer", r"[\w.~+/-]+=*", min_bytes=20, context=r"Bearer +"),
    Rule("url_password", r"[^\s:/@]+@", min_bytes=4, context=r"://[^\s:/@]+:"),
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]+",
        min_bytes=40,
        context=r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*",
    ),
)


class Match(NamedTuple):
    """A secret's half-open byte range and the index of the rule that matched it."""

    start: int
    rule: int
    value_start: int
    end: int


class Scanner:
    """Compiled rules. Each finds its leftmost matches, taking the longest context and value."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        self._finder = MatchStartFinder(
            [f"(?:{rule.context})(?:{rule.value})" for rule in self.rules]
        )
        self._contexts = [compile_anchored(rule.context) for rule in self.rules]
        self._values = [compile_anchored(rule.value) for rule in self.rules]
        if any(automaton.accepts[0, 0] for automaton in self._values):
            raise ValueError("a rule's value must not match the empty text")

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, bytes, list[Match]]]:
        """Yield the row index, content and sorted matches of each text with at least one match."""
        row_offset = 0
        for batch in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            rule_indices, rows, starts = self._finder.find(
                RaggedArray.of(batch["text"])
            )
            contents, matches_by_row = batch["text"].to_pylist(), {}
            for run_start, run_stop in zip(*find_equal_runs(rule_indices, rows)):
                row, rule_index = int(rows[run_start]), int(rule_indices[run_start])
                for match in self._matches(
                    rule_index, contents[row], starts[run_start:run_stop]
                ):
                    matches_by_row.setdefault(row, []).append(match)
            yield from (
                (row_offset + row, contents[row], sorted(matches_by_row[row]))
                for row in matches_by_row
            )
            row_offset += len(batch)

    def _matches(
        self, rule_index: int, text: bytes, starts: np.ndarray
    ) -> Iterator[Match]:
        end = 0
        while (index := starts.searchsorted(end)) < len(starts):
            start = int(starts[index])
            for value_start in reversed(
                list(self._contexts[rule_index].match_ends(text, start))
            ):
                if end := max(
                    self._values[rule_index].match_ends(text, value_start), default=0
                ):
                    break
            if end - value_start >= self.rules[rule_index].min_bytes:
                yield Match(start, rule_index, value_start, end)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace a ``secrets`` column listing the secrets found in each row's ``text``.

    Each secret has a ``kind``, and ``start``, ``value_start`` and exclusive ``end`` offsets in code
    points. Secrets are sorted by start, then by rule order. Matches of the same rule never overlap,
    but matches of different rules may. A match whose value is too short is dropped but still
    consumes its text.

    Null or empty text has no secrets, and long text is scanned in full. Rows are processed
    independently, so duplicate rows and nulls in other columns have no effect. Empty input produces
    empty output.
    """
    scanner = Scanner(rules)

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def detect_secrets(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row, text, matches in scanner.scan(texts):
            spans = _to_code_point_offsets(
                text, [(m.start, m.value_start, m.end) for m in matches]
            )
            results[row] = [
                (scanner.rules[m.rule].kind, *span) for m, span in zip(matches, spans)
            ]
        return pa.array(results, _SECRETS_TYPE)

    scanned_df = add_working_columns(
        documents, detect_secrets(text_or_empty().cast("binary")).alias("secrets")
    )
    return restore_input_columns(scanned_df, secrets=F.col("secrets"))


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Add a ``masked_text`` column with the values found by :func:`find_secrets` replaced by ``mask``.

    Overlapping values are replaced by a single mask. Null text produces an empty string.
    """
    scanner = Scanner(rules)

    @F.arrow_udf("binary")
    def mask_if_matched(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row, text, matches in scanner.scan(texts):
            masked[row] = mask.encode().join(_split_around_secrets(text, matches))
        return pa.array(masked, pa.binary())

    text = text_or_empty()
    masked = F.coalesce(mask_if_matched(text.cast("binary")).cast("string"), text)
    return restore_input_columns(
        add_working_columns(documents, masked.alias("masked")),
        masked_text=F.col("masked"),
    )


def summarize_leaked_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """List the secrets to revoke: one row per ``kind`` and ``value_sha256`` from :func:`find_secrets`.

    Each row has the total ``occurrences``, the ``n_documents`` containing the secret, and the
    ``first_doc_id``, which is null if all of their ids are null. Duplicate rows are counted
    separately, and null text or empty input produces no rows. Only pre-aggregated digests are
    shuffled, so a widely copied secret does not cause skew. A weak password can still be guessed
    from its digest.
    """
    scanner = Scanner(rules)

    @F.arrow_udf(from_arrow_type(_VALUES_TYPE))
    def count_secret_digests(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row, text, matches in scanner.scan(texts):
            counts = Counter(
                (rules[m.rule].kind, text[m.value_start : m.end]) for m in matches
            )
            results[row] = [
                (kind, hashlib.sha256(value).hexdigest(), count)
                for (kind, value), count in counts.items()
            ]
        return pa.array(results, _VALUES_TYPE)

    # Use inline_outer: with inline, Spark would scan every text again to filter on the UDF result.
    return (
        documents.select(
            "doc_id",
            F.inline_outer(count_secret_digests(text_or_empty().cast("binary"))),
        )
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "value_sha256")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def _to_code_point_offsets(
    text: bytes, offsets: list[tuple[int, ...]]
) -> list[list[int]]:
    continuation_positions = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return (offsets - continuation_positions.searchsorted(offsets)).tolist()


def _split_around_secrets(text: bytes, matches: list[Match]) -> Iterator[bytes]:
    cursor = 0
    for start, end in sorted((match.value_start, match.end) for match in matches):
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
