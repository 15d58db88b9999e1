"""Score and rank collocations: phrases whose parts rarely occur separately.

The input is the exact counts from :func:`barlytics.llm.phrases.frequent_phrases`. Every subphrase
of a frequent phrase is also frequent, so that table contains all the counts needed for scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.scratch import stage, stage_result

SCORE_SCALE = 1_000_000
ABSORBED_PERCENT = 80

_PHRASE_KEY = ["lang", "phrase"]
_RANKING_GROUPS = (4096, 64, 1)


def score_collocations(
    phrases: DataFrame, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Return multi-word phrases with the minimum ``score`` over their two-way splits.

    Each split gives two subphrases with a ``left_count`` and a ``right_count``. Its score is their
    Dice coefficient in millionths, rounded down, and ties go to the leftmost split. A phrase is
    dropped if a single longer phrase accounts for at least ``absorbed_percent`` of its occurrences,
    even if that longer phrase is also dropped. All arithmetic is exact.
    """

    def compute_scores() -> DataFrame:
        subphrases = stage(_explode_subphrases(phrases))
        is_absorbed = (
            _to_decimal("occurrences") * 100
            >= _to_decimal("part_count") * absorbed_percent
        )
        absorbed = subphrases.where(is_absorbed).select(
            "lang", F.col("part").alias("phrase")
        )
        return _score_weakest_splits(subphrases).join(
            absorbed, _PHRASE_KEY, "left_anti"
        )

    return stage_result(phrases.sparkSession, compute_scores)


def top_collocations(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` collocations per language, with a 1-based ``rank``.

    Rows are ordered by descending score, descending occurrences, then the phrase in byte order.
    Ranking runs in rounds over progressively fewer hash buckets, so the final task for a language
    only sees the top rows from each of 64 buckets.
    """
    sort_keys = F.desc("score"), F.desc("occurrences"), F.asc("phrase")
    for n_buckets in _RANKING_GROUPS:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        rank = F.row_number().over(
            Window.partitionBy("lang", bucket).orderBy(*sort_keys)
        )
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= count)
    return scored


def _explode_subphrases(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into one row per proper subphrase ``part``, words ``[start, stop)``."""
    start = F.col("start")
    stop = F.col("stop")
    length = F.col("length")
    counts = phrases.select("lang", "phrase", "occurrences").toDF(
        "lang", "part", "part_count"
    )
    # Both join sides read directly from a table, so Spark can split the skewed partitions that
    # very common words produce.
    return (
        phrases.withColumn("words", F.split("phrase", " "))
        .withColumn("length", F.size("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn("stop", F.explode(F.sequence(start + 1, length)))
        .where(stop - start < length)
        .withColumn(
            "part", F.array_join(F.slice("words", start + 1, stop - start), " ")
        )
        .drop("words")
        .join(counts, ["lang", "part"])
    )


def _score_weakest_splits(subphrases: DataFrame) -> DataFrame:
    is_prefix = F.col("start") == 0
    is_suffix = F.col("stop") == F.col("length")

    def collect_counts(condition: Column, split_col: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct(split_col, "part_count")))
        )

    def score_split(left: Column, right: Column) -> Column:
        total = _to_decimal(left["part_count"]) + right["part_count"]
        return F.struct(
            F.call_function(
                "div", _to_decimal("occurrences") * 2 * SCORE_SCALE, total
            ).alias("score"),
            left["stop"].alias("left_words"),
            left["part_count"].alias("left_count"),
            right["part_count"].alias("right_count"),
        )

    group_cols = [*_PHRASE_KEY, "occurrences", "lang_words"]
    return (
        subphrases.where(is_prefix | is_suffix)
        .groupBy(*group_cols)
        .agg(
            collect_counts(is_prefix, "stop").alias("lefts"),
            collect_counts(is_suffix, "start").alias("rights"),
        )
        .select(
            *group_cols,
            F.array_min(F.zip_with("lefts", "rights", score_split)).alias("weakest"),
        )
        .select(*group_cols, "weakest.*")
    )


def _to_decimal(count: str | Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
