"""Text batches backed by a single byte array, and helpers to compute Spark columns from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tallyhouse.llm import arrays

# A word is a run of characters other than spaces, tabs and line breaks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the arrays derived from one chunk roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte ranges of ``data``, such as words; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def codes(self) -> np.ndarray:
        """Dictionary-encode the spans: two share a code if and only if their bytes are equal."""
        if not len(self.starts):
            return np.zeros(0, np.int64)
        with_gaps = arrays.binary_array(
            np.stack([self.starts, self.ends], 1).ravel(), self.data
        )
        return arrays.factorize(with_gaps.take(np.arange(0, len(with_gaps), 2)))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` spans that fits within one text."""
        return arrays.ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each span, or its first ``max_bytes``, stable across batches."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        windows = uint64_windows(self.data)
        hashes = arrays.mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_spans = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, block_counts)
        byte_offsets = 8 * arrays.ranges(np.ones_like(long_spans), block_counts)
        tail_blocks = (
            windows[self.starts[span_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        tail_blocks = arrays.mix64(
            arrays.mix64(tail_blocks) + byte_offsets.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, arrays.lengths_to_offsets(block_counts)[:-1]
        )
        return arrays.mix64(hashes + lengths.astype(np.uint64))


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one contiguous byte buffer. Nulls are treated as empty strings."""

    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        return cls(*arrays.unpack_binary(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(offsets - offsets[0], self.data[offsets[0] : offsets[-1]])

    def portions(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
        """Yield chunks of about ``chunk_bytes`` bytes, in order, without splitting any text."""
        return (self[rows] for rows in arrays.portions(self.offsets, chunk_bytes))

    def to_arrow(self) -> pa.LargeBinaryArray:
        return arrays.binary_array(self.offsets, self.data)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.offsets, self.data + is_upper.view(np.uint8) * np.uint8(32)
        )

    def continues_character(self) -> np.ndarray:
        """Return a boolean mask of UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read eight bytes as a uint64 at every offset, including the end, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning zero for null."""
    return map_text_batches(
        lambda texts: pa.array(np.diff(texts.words().offsets)), "long", text
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the session, unless it is already configured.

    With Spark's default, batches of long texts reach 64 MB, and both the JVM and Python keep
    several off-heap copies. The setting is read at execution time, so it cannot be restored after
    planning.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_text_batches(
    func: Callable[[TextBatch], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text. Only the text is sent to Python."""
    limit_arrow_batches(SparkSession.active())

    @arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, TextBatch.of(batch).portions(chunk_bytes))

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return map_chunks.asNondeterministic()(utf8(text))
