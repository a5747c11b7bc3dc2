"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. The
``TOKENIZER_DIR`` variable points to the tokenizer directory. Each stage processes the full output
of the previous one. All stages accept empty input and pass extra columns through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.llm.cleaning import drop_low_quality, mask_personal_data, remove_leaks
from moodwire.llm.minhash import MinHash
from moodwire.llm.near_duplicates import drop_near_duplicates
from moodwire.llm.personal_data import fit_personal_data_model
from moodwire.llm.pieces import encode_pieces
from moodwire.llm.quality import fit_quality_model
from moodwire.llm.queries import PIECE_MODEL, read_table
from moodwire.llm.vocabulary import tokenizer_path
from moodwire.session import session_builder

SIMILARITY_PERCENT = 80


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the rules or isolation forest, including null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Texts without words never match."""
    return drop_near_duplicates(docs, MinHash(percent=SIMILARITY_PERCENT))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts are kept."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII using a classifier trained on the input documents. No rows are dropped."""
    return mask_personal_data(docs, fit_personal_data_model(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null or empty text yields no ids."""
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the encoded corpus")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
