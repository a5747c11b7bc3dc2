"""Predefined corpus queries. Each applies one operator to a full table in a data directory.

The directory holds ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Where an
operator's full output is large, the query returns counts and digests instead, so that two runs can
be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import create_temp_folder
from moodwire.llm.batches import sanitized_text
from moodwire.llm.decontamination import find_leaks
from moodwire.llm.licenses import license_report
from moodwire.llm.near_duplicates import near_duplicate_groups
from moodwire.llm.personal_data import find_personal_data, fit_personal_data_model
from moodwire.llm.personal_patterns import HIGH_CONFIDENCE_RULES
from moodwire.llm.pieces import round_trip
from moodwire.llm.quality import assess_quality, fit_quality_model
from moodwire.llm.sharding import assign_shards, read_shards, shard_names, write_shards
from moodwire.llm.text_statistics import COUNT_COLUMNS
from moodwire.llm.token_counts import count_tokens
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.vocabulary import tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
END_ID = 2
SHARDS = 32


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 4,096-token context."""
    return count_tokens(
        read_table(spark, data_dir), tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
        "n_widenings",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, as a comma-separated string."""
    return license_report(read_table(spark, data_dir)).select(
        "doc_id",
        _count(F.col("licenses")).alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "containment",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the high-confidence ones."""
    docs = read_table(spark, data_dir)
    spans_df = find_personal_data(docs, fit_personal_data_model(docs))
    high_confidence = F.filter("spans", lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        return _count(F.filter(high_confidence, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(rule.name) for rule in HIGH_CONFIDENCE_RULES),
        _sha256_digest(format_spans(high_confidence)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of both results."""
    return round_trip(read_table(spark, data_dir), tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        _count(F.col("ids")).alias("n_tokens"),
        _sha256_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the rules and isolation forest."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = assess_quality(docs, model)
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "anomaly_score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("items")).alias("n_items"),
        _sha256_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 32 shards and read back each document's shard assignment."""
    path = f"{create_temp_folder(spark, 'shards')}/documents"
    sharded_df = assign_shards(read_table(spark, data_dir), shard_names(SHARDS))
    write_shards(sharded_df, path)
    n_bytes = F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes")
    return read_shards(spark, path, like=sharded_df).select(
        "doc_id", "shard", "slot", n_bytes
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to binary token files, then read back and checksum each document's ids."""
    path = create_temp_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), path, tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    tokens_df = read_token_files(spark, path, as_bytes="<u4")
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _sha256_digest(values: Column) -> Column:
    """Return the SHA-256 digest of the comma-joined array values."""
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)
