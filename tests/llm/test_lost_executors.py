"""Test that operators that index, sample or sort rows are deterministic under stage retries."""

import pytest
from pyspark.sql.functions import length

from tallyhouse.llm.jaccard_join import similarity_classes
from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.llm.sharding import assign_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, replace_words, generate_text
from tests.support import assert_rows, losing_shuffle_output, rows_of


def mixed(documents):
    weights = cycling_weights(documents, [1, 2, 3])
    return mix_sources(documents, weights, length("text")).stream()


def sharded(documents):
    return assign_shards(documents, ["source"], 8, ["doc_id"])


@pytest.mark.parametrize("operator", [similarity_classes, mixed, sharded])
def test_results_are_unchanged_after_shuffle_output_loss(spark, frame, operator):
    rows = [
        (n, replace_words(generate_text(120, n % 100), n % 4, n), f"source {n % 7}")
        for n in range(400)
    ]
    documents = frame(f"{DOCUMENT_SCHEMA}, source string", rows).repartition("doc_id")
    expected = rows_of(operator(documents))
    with losing_shuffle_output(spark) as retried_stages:
        assert_rows(operator(documents), expected)
    assert retried_stages
