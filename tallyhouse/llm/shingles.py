"""Word shingles and their document frequencies across the corpus.

A corpus has about as many shingles as words and nearly all of them occur once, so they are not
shuffled as individual rows. Instead, each batch of texts pre-aggregates its shingle counts, sends
them to hash buckets as packed fingerprints, and gets back only those found in more than one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.llm import arrays
from tallyhouse.llm.ordering import ROW_OFFSET_BITS, extract_partition_id
from tallyhouse.llm.texts import TextBatch, limit_arrow_batches
from tallyhouse.session import get_shuffle_partitions

# Minimum and maximum bytes of text per batch. A bucket holds about one batch's worth of shingles.
BATCH_BYTES = 4 << 20, 64 << 20

# Target bytes of text per batch-to-bucket message. Batches and buckets grow with the corpus to
# maintain it.
_MESSAGE_BYTES = 128

_MESSAGE_SCHEMA = "batch long, bucket int, fingerprints binary, counts binary"
_SET_SCHEMA = "set_id long, copies long, size long, prefix int, typicality double, tokens array<long>"

_COUNT_DTYPE = np.uint16
_FINGERPRINT_BITS = np.uint64(32)


def shingle_sets(texts: TextBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and 64-bit hashes of each text's distinct shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    sizes = [np.zeros(0, np.int64)]
    values = [np.zeros(0, np.uint64)]
    for chunk in texts.portions():
        words = chunk.lowered().words()
        word_counts = np.diff(words.offsets)
        text_idx = arrays.parent_indices(words.offsets)

        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(text_idx) + shingle_size * (len(chunk) + 1), np.uint64)
        padded[np.arange(len(text_idx)) + shingle_size * text_idx] = words.hashes()
        hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for shift in range(shingle_size):
            hashes = hashes * arrays.GOLDEN_GAMMA + padded[shift : shift + len(hashes)]

        text_starts = words.offsets[:-1] + shingle_size * np.arange(len(chunk))
        lengths = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        offsets = arrays.lengths_to_offsets(lengths)
        hashes = arrays.mix64(hashes[arrays.ranges(text_starts, lengths)])
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_idx = arrays.run_starts(hashes, arrays.parent_indices(offsets))
        sizes.append(np.diff(np.searchsorted(distinct_idx, offsets)))
        values.append(hashes[distinct_idx])
    return arrays.lengths_to_offsets(np.concatenate(sizes)), np.concatenate(values)


def find_shared_shingles(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each text's set ``size`` and, if it can meet ``threshold``, its shared ``tokens``.

    ``texts`` is a materialized table of ``set_id``, ``copies``, ``bytes`` and ``text``, with
    sequential ids within each file. Tokens follow a global order of ascending document frequency,
    so two similar sets share at least one of their first ``prefix`` tokens (prefix filtering).
    ``typicality`` is the number of other texts containing a shingle, averaged over the set.
    """
    n_texts, total_bytes = texts.agg(
        count("*"), coalesce(F.sum("bytes"), lit(0))
    ).first()
    min_bytes, max_bytes = BATCH_BYTES
    batch_bytes = min(
        max(math.isqrt(total_bytes * _MESSAGE_BYTES), min_bytes), max_bytes
    )
    batch_rows = min(
        batch_bytes * n_texts // (total_bytes + 1) + 1, np.iinfo(_COUNT_DTYPE).max
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (total_bytes // (n_partitions * batch_bytes) + 1)
    batch_id_expr = f"set_id - set_id % {1 << ROW_OFFSET_BITS} % {batch_rows} AS batch"
    batched_df = texts.selectExpr(batch_id_expr, "set_id", "copies", "text")
    limit_arrow_batches(texts.sparkSession)

    def count_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            arrays.split_batches_by_key(record_batches, "batch"),
            lambda run: run["batch"][0],
        ):
            yield _count_batch(pa.concat_batches(list(runs)), shingle_size, n_buckets)

    def filter_shared(batch: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _filter_shared_shingles(
            batch, shared_counts, shingle_size, n_buckets, threshold
        )

    def group_by_batch(df: DataFrame) -> GroupedData:
        partitioned_df = df.withColumn(
            "file", extract_partition_id("batch")
        ).repartitionById(n_partitions, "file")
        return partitioned_df.groupBy("file", "batch")

    counts_df = batched_df.select("batch", "text").mapInArrow(
        count_shingles, _MESSAGE_SCHEMA
    )
    # Partition buckets and files directly by id, because hash partitioning would cause skew.
    by_bucket = counts_df.repartitionById(n_partitions, "bucket").groupBy("bucket")
    totals_df = by_bucket.applyInArrow(_aggregate_bucket_counts, _MESSAGE_SCHEMA)
    return (
        group_by_batch(batched_df)
        .cogroup(group_by_batch(totals_df))
        .applyInArrow(filter_shared, _SET_SCHEMA)
    )


def _hash_slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its fingerprint into the low 32 bits.

    Shingles that collide in a slot are counted together. This overestimates their frequencies but
    never causes a similar pair to be missed.
    """
    bucket_ids = (shingles >> _FINGERPRINT_BITS) * np.uint64(
        n_buckets
    ) >> _FINGERPRINT_BITS
    return bucket_ids << _FINGERPRINT_BITS | shingles.astype(np.uint32)


def _count_batch(
    batch: pa.RecordBatch, shingle_size: int, n_buckets: int
) -> pa.RecordBatch:
    _, shingles = shingle_sets(TextBatch.of(batch["text"]), shingle_size)
    slots, counts = np.unique(_hash_slots(shingles, n_buckets), return_counts=True)
    bucket_ids = (slots >> _FINGERPRINT_BITS).astype(np.int32)
    offsets = np.append(arrays.run_starts(bucket_ids), len(slots))
    return pa.record_batch(
        {
            "batch": pa.repeat(batch["batch"][0], len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "fingerprints": arrays.binary_array(offsets, slots.astype(np.uint32)).cast(
                pa.binary()
            ),
            "counts": arrays.binary_array(offsets, counts.astype(_COUNT_DTYPE)).cast(
                pa.binary()
            ),
        }
    )


def _aggregate_bucket_counts(messages: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return each batch's fingerprints with a total greater than one."""
    offsets, fingerprints = arrays.unpack_binary(messages["fingerprints"], np.uint32)
    _, counts = arrays.unpack_binary(messages["counts"], _COUNT_DTYPE)
    codes = arrays.factorize(fingerprints)
    totals = np.bincount(codes, counts).astype(np.float32)[codes]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    shared_counts = {
        "batch": messages["batch"],
        "bucket": messages["bucket"],
        "fingerprints": arrays.binary_array(offsets, fingerprints[shared_idx]).cast(
            pa.binary()
        ),
        "counts": arrays.binary_array(offsets, totals[shared_idx]).cast(pa.binary()),
    }
    return pa.table(shared_counts).filter(np.diff(offsets) > 0)


def _filter_shared_shingles(
    batch: pa.Table,
    shared_counts: pa.Table,
    shingle_size: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    offsets, fingerprints = arrays.unpack_binary(
        shared_counts["fingerprints"], np.uint32
    )
    _, totals = arrays.unpack_binary(shared_counts["counts"], np.float32)
    bucket_ids = np.repeat(
        shared_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    slots, first_idx = np.unique(
        bucket_ids << _FINGERPRINT_BITS | fingerprints, return_index=True
    )

    offsets, shingles = shingle_sets(TextBatch.of(batch["text"]), shingle_size)
    doc_freq = np.append(totals[first_idx], 1)[
        pd.Index(slots).get_indexer(_hash_slots(shingles, n_buckets))
    ]
    sizes = np.diff(offsets)
    n_shared = arrays.totals(doc_freq > 1, offsets)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    text_idx = arrays.parent_indices(offsets)
    token_idx = np.flatnonzero((doc_freq > 1) & (prefix_lengths > 0)[text_idx])
    token_idx = token_idx[np.lexsort([doc_freq[token_idx], text_idx[token_idx]])]
    token_offsets = arrays.lengths_to_offsets(n_shared * (prefix_lengths > 0))
    return pa.table(
        {
            "set_id": batch["set_id"],
            "copies": batch["copies"],
            "size": sizes,
            "prefix": prefix_lengths.astype(np.int32),
            "typicality": arrays.totals(doc_freq - 1, offsets) / np.maximum(sizes, 1),
            "tokens": arrays.list_array(
                token_offsets, shingles[token_idx].view(np.int64)
            ),
        }
    )
