"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages but the last preserve the columns of ``docs``,
including any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import quality
from barlytics.llm.bpe import BytePairCodec, tokenizer_path
from barlytics.llm.frames import (
    given,
    read_corpus_table,
    restore_input_columns,
    add_working_columns,
)
from barlytics.llm.near_duplicates import drop_near_duplicates
from barlytics.llm.packing import pack_documents
from barlytics.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER
from barlytics.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_bytes
from barlytics.scratch import stage_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those unlike the trusted set in ``labels``.

    Long texts are scored without truncation. Duplicate rows are kept or dropped together, and a
    null ID is never trusted.
    """
    trusted_ids = quality.select_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality_documents(
        docs, quality.fit_ngram_ratios(docs, trusted_ids)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest ID.

    Duplicate rows are reduced to one. Null and blank texts never match other texts and are kept.
    Long texts are compared using all their shingles.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage and update ``n_chars``.

    Texts that fall below the minimum word count as a result are dropped. This would drop all copies
    of a duplicate row, so document deduplication runs first. Rows without repeated passages are
    unchanged, including null and empty texts. Long texts are searched without truncation.
    """
    deduped_df = remove_repeated_bytes(
        add_working_columns(docs, F.col("doc_id"), F.col("text")), PASSAGE_BYTES
    )
    is_modified = F.size("removed_spans") > 0
    word_count = F.regexp_count("kept_text", F.lit(r"\S+"))
    deduped_df = deduped_df.where(~is_modified | (word_count >= quality.MIN_WORDS))
    for name, value in ("text", F.col("kept_text")), ("n_chars", F.length("kept_text")):
        if name in docs.columns:
            value = F.when(is_modified, value).otherwise(F.col(given(name)))
            deduped_df = deduped_df.withColumn(given(name), value)
    return restore_input_columns(deduped_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token IDs.

    Null or empty texts yield only the end-of-document token, long texts span multiple sequences,
    and duplicate rows are packed once per occurrence.
    """
    return pack_documents(
        docs, BytePairCodec(tokenizer_path(WORD_TOKENIZER)), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        # Nest the calls so each intermediate table is released once the next stage is written.
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
