"""Turn raw documents into training tokens in five stages, each reading a materialized table.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT

Every stage processes full texts of any length and returns an empty result for empty input. All but
the last preserve the input columns, including any extra ones. Nulls outside `text` pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.llm.batches import temp_column_name, sanitize_text
from lanelog.llm.byte_bpe import ByteBpe, with_round_trip
from lanelog.llm.corpus import read_table, tokenizer_file
from lanelog.llm.decontamination import decontaminate
from lanelog.llm.language_id import filter_by_language
from lanelog.llm.quality import drop_low_quality
from lanelog.llm.queries import BYTE_RANKS_FILE, fit_language_model, fit_quality_model
from lanelog.llm.simhash import drop_near_duplicates
from lanelog.session import build_session
from lanelog.sources.scratch import new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch size if unset. Operators process a few MB at a time; more wastes memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "4000k")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not identified as being in one of the corpus languages.

    Texts that are null, empty or have no letters are dropped. Duplicate rows are treated alike.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`.

    Null text is scored as empty text, and duplicate rows are treated alike. The threshold is
    inclusive. If there are no labels, all documents are kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and null and blank texts form a single cluster.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest.

    `n_chars` is updated when text is removed. Null and empty texts are kept, and duplicate rows are
    treated alike.
    """
    _configure_arrow_batch_size(spark)
    old_length_col = temp_column_name()
    length = F.length("text")
    cleaned_df = decontaminate(
        docs.withColumn(old_length_col, length), read_table(spark, sf_dir, "benchmark")
    )
    n_chars = F.when(length < F.col(old_length_col), length).otherwise(F.col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(old_length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`; `round_trip` flags whether decoding reproduces the text.

    Null and empty texts yield no tokens, and duplicate rows are preserved. Input columns named
    `token_ids`, `n_tokens`, `round_trip` or `decoded` are overwritten or dropped.
    """
    _configure_arrow_batch_size(spark)
    tokenizer = ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS_FILE))
    decoded_df = with_round_trip(docs, tokenizer)
    round_trip = F.col("decoded") == sanitize_text("text").cast("binary")
    return decoded_df.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
