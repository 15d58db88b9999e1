"""Score document quality using heuristic rules and similarity to trusted text.

The model is a pair of multinomials over hashed n-grams, as in Xie et al., *Data Selection for
Language Models via Importance Resampling* (2023): one fitted on trusted documents and one on the
raw corpus. Each word contributes three n-grams: its unigram, its bigram, and its last two bytes,
which capture case and punctuation even for unseen words. A document's score is its mean
log-likelihood ratio per n-gram. Typical text scores near zero, while low-quality text unlike the
trusted documents scores far lower.

Only built-in Spark functions are used. Bucket counts are shuffled, but document text never is.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import (
    array_sum,
    constant_array,
    bind_once,
    text_or_empty,
    restore_input_columns,
    add_working_columns,
)
from barlytics.scratch import stage, temporary_scratch

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = -0.5
BUCKET_BITS = 15
MAX_TRUSTED = 200_000

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAMS_PER_WORD = 3
_REPEAT_WORDS = 3
_PRIOR_COUNT = 2
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted to raw probability, in fixed point so that sums are exact."""

    weights: tuple[int, ...]

    def score(self, words: Column, hashes: Column) -> Column:
        """Return the mean log ratio of the words' n-grams in nats, or null if there are no words."""
        weights = constant_array(self.weights)

        def get_word_weight(word: Column, index: Column) -> Column:
            buckets = _ngram_buckets(
                word, hashes[index], F.get(hashes, index + 1), len(self.weights)
            )
            return reduce(add, (weights[bucket] for bucket in buckets))

        total = array_sum(F.transform(words, get_word_weight))
        return F.try_divide(total / (_NGRAMS_PER_WORD * _UNITS_PER_NAT), F.size(words))


def fit_ngram_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_trusted: int = MAX_TRUSTED,
) -> NgramRatios:
    """Fit n-gram log ratios of the documents whose ``doc_id`` is in ``trusted`` to all documents.

    Trusted ids are sampled by hash down to at most ``max_trusted``, so that they can be broadcast.
    The trusted counts are smoothed towards the raw counts, so rare n-grams get small weights, and
    all weights are zero if there is no trusted text. Null texts are ignored, and duplicate rows are
    counted each time. A null id is never trusted.
    """
    with temporary_scratch(documents.sparkSession):
        trusted_ids = _sample_ids(
            trusted.select("doc_id", F.lit(True).alias("trusted")).distinct(),
            max_trusted,
        )
        word = F.col("word")
        next_word = F.get("words", F.col("at") + 1)
        next_hash = F.when(next_word.isNotNull(), F.xxhash64(next_word))
        buckets = _ngram_buckets(word, F.xxhash64(word), next_hash, 2**bucket_bits)
        counts = (
            documents.select("doc_id", "text")
            .join(F.broadcast(trusted_ids), "doc_id", "left")
            .select(
                "trusted", F.array_remove(_split_on_whitespace(), "").alias("words")
            )
            .select("*", F.posexplode("words").alias("at", "word"))
            .select("trusted", F.explode(F.array(*buckets)).alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("trusted"), F.count("*"))
            .collect()
        )
    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    weights = [0] * 2**bucket_bits
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + _PRIOR_COUNT) / (
            trusted_fraction * raw_count + _PRIOR_COUNT
        )
        weights[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return NgramRatios(tuple(weights))


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids labelled as good and never as poor or toxic. Null labels are ignored."""
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min(F.col("quality").cast("int")) == 1).alias("good"),
        F.max(F.col("toxic").cast("int")).eqNullSafe(1).alias("toxic"),
    )
    return doc_labels.where(F.col("good") & ~F.col("toxic")).select("doc_id")


def score_documents(
    documents: DataFrame, ratios: NgramRatios, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics for each row's ``text``, replacing any columns of the same name.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: the number of markup characters
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once
    - ``base_failed``: whether there are too few words or too many repeated words
    - ``score`` and ``kept``: whether the base rules pass and the score is at least ``min_score``

    A null or blank text has zero counts and a null score, and is not kept. Long texts are not
    truncated. Rows are scored independently, so null or duplicate ids have no effect.
    """
    text = text_or_empty()
    words = F.col("words")
    hashes = F.col("hashes")
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = _with_columns_evaluated_once(
        _with_columns_evaluated_once(
            add_working_columns(documents, text.alias("text")),
            pieces=_split_on_whitespace(),
        ),
        words=F.array_remove("pieces", ""),
        word_chars=F.length(text) - F.size("pieces") + 1,
        n_symbols=F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
        n_dup_lines=bind_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
    ).drop("text", "pieces")
    metrics = _with_columns_evaluated_once(
        metrics, hashes=F.transform(words, lambda word: F.xxhash64(word))
    )
    metrics = _with_columns_evaluated_once(
        _with_columns_evaluated_once(metrics, windows=_sorted_window_hashes(hashes)),
        n_words=F.size(words),
        n_repeat_words=_count_repeated_words(words, F.col("windows")),
        score=ratios.score(words, hashes),
    )

    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = {name: F.col(name).cast("bigint") for name in count_columns}
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    passes_filter = ~base_failed & F.coalesce(F.col("score") >= min_score, F.lit(False))
    return restore_input_columns(
        metrics,
        **counts,
        base_failed=base_failed,
        score=F.col("score"),
        kept=passes_filter,
    )


def drop_low_quality_documents(
    documents: DataFrame, ratios: NgramRatios, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, with only the input columns."""
    scored = score_documents(
        add_working_columns(documents, F.col("text")), ratios, min_score
    )
    return restore_input_columns(scored.where("kept"))


def _sample_ids(ids: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` ids with the smallest hashes, sorting only about twice that many."""
    ids = stage(ids)
    if (count := ids.count()) <= sample_size:
        return ids
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(count))
    return (
        ids.where(sample_key < 2 * sample_size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so that later projections and filters don't recompute them."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _split_on_whitespace() -> Column:
    """Split ``text`` on each ASCII whitespace character. The result may contain empty strings."""
    return F.split(text_or_empty(), r"\s")


def _ngram_buckets(
    word: Column, word_hash: Column, next_hash: Column, num_buckets: int
) -> list[Column]:
    shifted_next_hash = F.shiftright(F.coalesce(next_hash, F.lit(0)), 42)
    bigram_hash = F.shiftright(word_hash, 21).bitwiseXOR(shifted_next_hash)
    suffix_hash = F.hash(F.substring(word.cast("binary"), -2, 2))
    return [
        value.bitwiseAND(num_buckets - 1).cast("int")
        for value in (word_hash, bigram_hash, suffix_hash)
    ]


def _sorted_window_hashes(hashes: Column) -> Column:
    """Return a sorted array with one bigint per word window, since integers sort much faster.

    The high 32 bits hold the window's hash and the low 32 bits hold its start index.
    """

    def encode_window(window_hash: Column, start: Column) -> Column:
        for offset in range(_REPEAT_WORDS - 1):
            window_hash = window_hash.bitwiseXOR(
                F.shiftright(hashes[start + offset], 11 + 12 * offset)
            )
        return F.shiftleft(window_hash, 32).bitwiseOR(start)

    return F.sort_array(
        F.transform(F.slice(hashes, _REPEAT_WORDS, F.size(hashes)), encode_window)
    )


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, _REPEAT_WORDS)

    def get_candidate_pair(window: Column, prev_index: Column) -> Column:
        starts = (
            encoded.bitwiseAND(2**31 - 1).cast("int")
            for encoded in (window, windows[prev_index])
        )
        return F.when(
            F.shiftright(window.bitwiseXOR(windows[prev_index]), 32) == 0,
            F.array(*starts),
        )

    def verify_candidates(pairs: Column) -> Column:
        # Fall back to sorting the words themselves only when there is a hash collision.
        starts = F.array_distinct(F.flatten(pairs))
        ngrams = F.transform(
            starts,
            lambda start: F.struct(get_ngram(start).alias("key"), start.alias("at")),
        )
        all_equal = F.forall(
            pairs, lambda pair: get_ngram(pair[0]) == get_ngram(pair[1])
        )
        return F.when(all_equal, starts).otherwise(
            bind_once(F.sort_array(ngrams), _keep_duplicate_keys)["at"]
        )

    candidate_pairs = F.transform(
        F.slice(windows, 2, F.size(windows)), get_candidate_pair
    )
    starts = bind_once(F.array_compact(candidate_pairs), verify_candidates)
    covered_positions = F.transform(
        starts, lambda start: F.array(*(start + n for n in range(_REPEAT_WORDS)))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _keep_duplicate_keys(in_order: Column) -> Column:
    """Filter a sorted array to the structs whose ``key`` equals that of an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            F.get(in_order, index + offset)["key"] for offset in (-1, 1)
        )
        return (item["key"] == prev_key) | (item["key"] == next_key)

    return F.filter(in_order, is_duplicate)
