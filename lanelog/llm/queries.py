"""Queries that take (spark, data_dir) and run each operator on a full table of the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.llm.additive_model import AdditiveModel
from lanelog.llm.byte_bpe import ByteBpe, with_round_trip
from lanelog.llm.class_model import fit_and_score
from lanelog.llm.corpus import read_table, tokenizer_file
from lanelog.llm.decontamination import with_contamination
from lanelog.llm.language_id import LanguageModel, train_language_model, with_language
from lanelog.llm.license_templates import standard_templates
from lanelog.llm.licenses import scan_licenses
from lanelog.llm.neighbours import nearest_neighbours
from lanelog.llm.quality import train_quality_model, with_quality
from lanelog.llm.sampling import in_fold
from lanelog.llm.simhash import near_duplicate_groups
from lanelog.llm.token_counts import UnigramCounter, with_token_counts

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_SAMPLE_INTERVAL = 20

# (number of folds, held-out fold) for each model.
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (3, 1)
PERPLEXITY_FOLD = (7, 2)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality model on `docs` and the corpus labels, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.where(~in_fold("doc_id", *QUALITY_FOLD)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_FOLD).alias("held_out")
    scored = with_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all notices of common licenses in the documents, with their position and text."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), standard_templates(spark)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the piece vocabulary's scores as unigram scores."""
    counter = UnigramCounter.from_model_file(
        tokenizer_file(PIECE_MODEL_FILE, tokenizers)
    )
    docs_with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), counter
    )
    return docs_with_counts.select("doc_id", "n_tokens")


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS_FILE, tokenizers))
    encoded = with_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language ID model on the `lang` labels of `docs`, excluding the held-out fold."""
    return train_language_model(docs.where(~in_fold("doc_id", *LANGUAGE_FOLD)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_FOLD).alias("held_out")
    return with_language(docs, fit_language_model(docs)).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under the corpus's class bigram model."""
    docs = read_table(spark, data_dir, "documents")
    _, scores = fit_and_score(docs, in_fold("doc_id", *PERPLEXITY_FOLD))
    return scores
