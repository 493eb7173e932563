"""Corpus pipeline from raw documents to token IDs: filter, deduplicate twice, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last return the columns of ``documents``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import tokens
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import SOURCE_WEIGHTS, read_table
from tallyhouse.llm.substring_dedup import drop_repeats
from tallyhouse.llm.texts import word_count
from tallyhouse.session import build_session
from tallyhouse.sources.tables import source_path
from tallyhouse.sources.workspace import (
    fingerprint_files,
    compact_if_small,
    materialize_once,
    new_work_path,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or incompressible."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (0.8 Jaccard on 5-word shingles)."""
    return compact_if_small(drop_near_duplicates(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicated 200-byte substrings and drop documents left empty."""
    return compact_if_small(drop_repeats(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight to the same total word count, with up to 3 copies per document."""
    weights = cycling_weights(docs, SOURCE_WEIGHTS)
    mix = mix_sources(docs, weights, word_count("text"), identity=["doc_id", "text"])
    return mix.stream(numbered=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether decoding reproduces the text."""
    round_trip_col = tokens.round_trip("text", tokens.load_model()).alias("tokens")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).selectExpr(
        "doc_id",
        "lang",
        "source",
        "tokens.ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Outputs go to a new directory under the shared workspace, or to ``work_dir`` if given. With
    ``work_dir``, an interrupted run resumes after its last completed stage, unless the
    ``documents`` files have changed. Use a new ``work_dir`` after changing a stage or the tokenizer.
    """
    if work_dir:
        checkpoint_dir = (
            f"{work_dir}/{fingerprint_files(spark, source_path(sf_dir, 'documents'))}"
        )
    else:
        checkpoint_dir = new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_once(
            spark, checkpoint_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    parser.add_argument(
        "--work-dir", help="shared folder from which a stopped run can go on"
    )
    options = parser.parse_args()
    run(build_session(), options.data, work_dir=options.work_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
