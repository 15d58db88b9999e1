"""Predefined audit queries for a corpus directory. Each applies one operator to a whole table.

The queries return counts and digests rather than full text, so that runs are cheap to compare. A
corpus directory contains these Parquet tables:

- ``documents``: ``doc_id, text, lang``
- ``labels``: ``doc_id, quality, toxic``, each 0 or 1
- ``pages``: ``page_id, url, html``
- ``embeddings``: ``vec_id, embedding``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import quality, warc
from barlytics.llm.bpe import BytePairCodec, encode_documents, tokenizer_path
from barlytics.llm.collocations import score_collocations, top_collocations
from barlytics.llm.frames import read_corpus_table, text_or_empty
from barlytics.llm.lempel_ziv import remove_later_copies
from barlytics.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from barlytics.llm.packing import pack_documents
from barlytics.llm.phrases import frequent_phrases
from barlytics.llm.repeats import total_span_length
from barlytics.llm.search import quantize, top_inner_products
from barlytics.llm.secrets import BASE_RULES, find_secrets
from barlytics.llm.sharding import assign_shards
from barlytics.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_bytes
from barlytics.llm.whitening import whiten_embeddings
from barlytics.scratch import scratch_path, stage_result

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
RECORD_OVERHEAD_BYTES = 16


def later_copy_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 20-word sequences, keeping first occurrences."""
    return remove_later_copies(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving revisits to their response payloads."""

    def write_and_read_archives() -> DataFrame:
        archive_dir = scratch_path(spark, "archives")
        get_header = F.col("headers").getItem
        warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        return warc.read_archives(spark, archive_dir).select(
            get_header("warc-page-id").cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            get_header("warc-type").alias("record_type"),
            F.coalesce(
                get_header("warc-refers-to"), get_header("warc-record-id")
            ).alias("stored_in"),
        )

    records = stage_result(spark, write_and_read_archives)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    payload_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(is_revisit).select("page_id", "record_type", "stored_in")
    resolved_revisits = revisits.join(payload_lookup, "stored_in", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "stored_in"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    A repeated fifty-word passage is often shorter than that and is not removed. To report those
    too, ``n_repeated`` counts the bytes in all repeats of at least 250 bytes, removed or not.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(documents, flag_window=PASSAGE_BYTES).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length(F.col("flagged_spans")).alias("n_repeated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts adjacent."""
    text = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    content_key = F.struct("size", "text_crc32")
    sharded = assign_shards(
        records, 40, F.col("size"), group=content_key, identity=F.col("doc_id")
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(BYTE_TOKENIZER))
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(documents, codec, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    codec = BytePairCodec(tokenizer_path(WORD_TOKENIZER))
    documents = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(documents, codec, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted text, and filter result."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = quality.select_trusted_ids(
        read_corpus_table(spark, data_dir, "labels")
    )
    scored = quality.score_documents(
        documents, quality.fit_ngram_ratios(documents, trusted_ids)
    )
    return scored.select(*scored.drop("text", "score").columns, "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds.

    A span covers the whole match, so for an assignment it starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return F.concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, format_span), ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language."""
    phrases = frequent_phrases(read_corpus_table(spark, data_dir, "documents"))
    count_aliases = {
        "occurrences": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return top_collocations(score_collocations(phrases), 2000).select(
        "lang",
        F.col("rank").cast("bigint"),
        "phrase",
        *(F.col(name).alias(alias) for name, alias in count_aliases.items()),
        "score",
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding along the top four principal components of the distinct vectors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitened, model, identity_error = whiten_embeddings(embeddings, components=4)
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "value")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.mean.weight).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained_ratios[F.col("at")].alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )
