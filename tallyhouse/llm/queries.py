"""Report queries that run each operator on a full table in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url). To keep reports
compact, output texts and token lists are replaced by their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from tallyhouse.llm import tokens
from tallyhouse.llm.jaccard_join import similarity_classes
from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.llm.quality_classifier import fit_ordinal_model
from tallyhouse.llm.quality_rules import assess_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.texts import utf8, word_count
from tallyhouse.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_filter
from tallyhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tallyhouse.llm.vector_search import quantise, top_k
from tallyhouse.session import create_small_df
from tallyhouse.sources.tables import source_path

SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_EVERY = 50
NEIGHBOURS = 5

# URL allowlist and blocklist entries as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(source_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similarity_classes(documents).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    round_trip = tokens.round_trip("text", tokens.load_model(model_path))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("tokens")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(array_join(CAST(tokens.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count by source, language and length."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        metadata_df, SHARD_DIMENSIONS, SHARDS, ["size", "text_crc32", "doc_id"]
    )
    shard_exprs = [
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    ]
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, compression ratio and quality rule verdict."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", assess_quality("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document, with source weights cycling 1, 2, 3 and up to 3 epochs."""
    documents = read_table(spark, data_dir, "documents")
    word_counts_df = documents.select(
        "doc_id", "source", word_count("text").alias("words")
    )
    mix = mix_sources(
        word_counts_df, cycling_weights(documents, SOURCE_WEIGHTS), col("words")
    )
    return mix.shares().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and ``score``, the probability of grade 1 or higher.

    Labels map to three grades: 0 for low quality, 1 for good quality but toxic, and 2 for clean.
    """
    documents = read_table(spark, data_dir, "documents")
    grade = expr("CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END")
    model = fit_ordinal_model(
        documents, _read_training_labels(spark, data_dir, grade), grades=3
    )
    rated_df = documents.select("doc_id", model.rate("text").alias("rating"))
    score = col("rating.tail_probability").alias("score")
    return rated_df.select(
        "doc_id", _is_holdout(), "rating.expected_grade", score, "rating.kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product of every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_k(vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_small_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    ``predicted`` uses the global default threshold and ``flagged`` uses the per-language threshold.
    """
    documents = read_table(spark, data_dir, "documents")
    _, scored_df = fit_toxicity_filter(
        documents, _read_training_labels(spark, data_dir, col("toxic"))
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_holdout(), "score", predicted, "threshold", "flagged"
    )


def _is_holdout() -> Column:
    """Flag the 25% of documents that are held out from training for evaluation."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_holdout())
        .select("doc_id", label)
    )
