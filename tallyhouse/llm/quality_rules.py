"""Heuristic quality filters for texts that are too short, too repetitive or not natural language.

Prose has a predictable compression ratio. Repeated and templated text compresses far better, while
encoded or random data barely compresses. The ratio falls as texts get longer, so the limits depend
on length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, floor, log2, xxhash64

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm import arrays
from tallyhouse.llm.texts import Spans, TextBatch, map_text_batches, utf8

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
ZSTD_LEVEL = 3

# Resolution of fitted bands: bands per doubling of text length, and decimal places of the ratios.
_BANDS_PER_DOUBLING = 2
_RATIO_DECIMALS = 3

ASSESSMENT_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, reason: string,
    compression_ratio: double, n_chunks: long, n_low_chunks: long, n_high_chunks: long>"""


class CompressionBand(NamedTuple):
    """Allowed compression ratios (compressed size / raw size) for a range of text lengths."""

    from_bytes: int
    lowest: float
    highest: float


# Wide enough for prose in alphabetic and ideographic scripts; Base64 converges to 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.40, math.inf),
    CompressionBand(256, 0.36, 1.00),
    CompressionBand(512, 0.31, 0.88),
    CompressionBand(1_024, 0.26, 0.78),
    CompressionBand(4_096, 0.21, 0.70),
    CompressionBand(16_384, 0.17, 0.66),
    CompressionBand(65_536, 0.12, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Per-chunk checks catch anomalies that average out over the whole text, such as repeated text
    next to an encoded blob. Each chunk is checked against the band for its own length, and a text
    fails if more than ``max_odd_chunk_percent`` of its chunks are out of range.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_percent: int = 40

    def __post_init__(self) -> None:
        lengths = [band.from_bytes for band in self.bands]
        if lengths[:1] != [0] or lengths != sorted(set(lengths)):
            raise ValueError("bands must start at 0 bytes and ascend")

    def limits(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios for the given lengths in bytes."""
        from_bytes, min_ratios, max_ratios = np.array(self.bands).T
        band_idx = np.searchsorted(from_bytes, lengths, "right") - 1
        return min_ratios[band_idx], max_ratios[band_idx]


def assess_quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Compute quality metrics and a verdict for each full text, without a shuffle.

    The returned struct has these fields:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept`` and, for rejected texts, the first failure ``reason``;
    - ``compression_ratio``, ``n_chunks``, and the number of chunks below and above their band.

    Null is treated as an empty text: its counts are 0, its ratio is 1, and it fails the minimum
    word count. A text shorter than one chunk has no chunks. Rows are assessed independently,
    including duplicates.
    """
    return map_text_batches(
        partial(_assess_batch, rules=rules), ASSESSMENT_SCHEMA, text
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, columns unchanged. Empty input stays empty."""
    verdict_column = unique_column_name("_verdict", documents)
    assessed_df = documents.withColumn(
        verdict_column, assess_quality(text_column, rules)
    )
    return assessed_df.where(col(verdict_column)["kept"]).drop(verdict_column)


def fit_compression_bands(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.1,
    min_texts: int = 30,
    text_column: str = "text",
) -> QualityRules:
    """Return ``rules`` with the bands narrowed to the documents' typical ratios at each length.

    Each band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles, and at least
    ``min_margin`` times the median on either side of the median. Fitted bands also reject valid
    text that differs from these documents, so fit and apply them per language and text type.

    Fitting uses the distinct texts that pass ``rules``, which excludes null and empty texts. Length
    ranges with fewer than ``min_texts`` texts are unchanged, so empty input changes no verdict.
    Ratios are rounded and pre-aggregated, and the driver collects one row per band (at most 62).
    """
    length_band = floor(log2(F.length(utf8(text_column))) * _BANDS_PER_DOUBLING)
    assessed_df = documents.select(
        xxhash64(text_column), length_band, assess_quality(text_column, rules)
    )
    quartiles = (
        assessed_df.toDF("text_hash", "band", "verdict")
        .where("verdict.kept AND band IS NOT NULL")
        .withColumn("ratio", F.round("verdict.compression_ratio", _RATIO_DECIMALS))
        .groupBy("band", "ratio")
        .agg(count_distinct("text_hash").alias("texts"))
        .groupBy("band")
        .agg(
            F.sum("texts").alias("n"),
            expr("percentile(ratio, array(0.25, 0.5, 0.75), texts)"),
        )
        .where(col("n") >= min_texts)
        .collect()
    )
    fitted_limits = {0: (0, math.inf)}
    for band_idx, _, (q1, median, q3) in sorted(quartiles):
        start, end = (
            math.ceil(2 ** (n / _BANDS_PER_DOUBLING)) for n in (band_idx, band_idx + 1)
        )
        iqr_margin = iqr_multiplier * (q3 - q1)
        margin = min_margin * median
        fitted_limits[start] = min(q1 - iqr_margin, median - margin), max(
            q3 + iqr_margin, median + margin
        )
        fitted_limits[end] = fitted_limits[0]

    def narrow_band(length: int) -> CompressionBand:
        min_ratios, max_ratios = zip(
            rules.limits(length),
            fitted_limits[max(n for n in fitted_limits if n <= length)],
        )
        return CompressionBand(length, float(max(min_ratios)), float(min(max_ratios)))

    lengths = sorted({*fitted_limits, *(band.from_bytes for band in rules.bands)})
    return replace(rules, bands=tuple(map(narrow_band, lengths)))


def _assess_batch(texts: TextBatch, rules: QualityRules) -> pa.StructArray:
    stats = _compute_text_stats(texts)
    sizes = np.diff(texts.offsets)
    ratios = _compression_ratios(texts.data, texts.offsets[:-1], sizes)
    min_ratios, max_ratios = rules.limits(sizes)
    n_chunks, n_low, n_high = _count_chunks(texts, rules)

    too_short = stats["n_words"] < rules.min_words
    too_many_repeats = (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
    )
    failures_by_reason = {
        "few_words": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": 100 * (n_low + n_high) > rules.max_odd_chunk_percent * n_chunks,
    }
    failed = np.array(list(failures_by_reason.values()))
    passed = ~failed.any(axis=0)
    return arrays.struct_array(
        **stats,
        base_failed=too_short | too_many_repeats,
        kept=passed,
        reason=pa.array(list(failures_by_reason)).take(
            pa.array(failed.argmax(axis=0), mask=passed)
        ),
        compression_ratio=ratios,
        n_chunks=n_chunks,
        n_low_chunks=n_low,
        n_high_chunks=n_high,
    )


def _compute_text_stats(texts: TextBatch) -> dict[str, np.ndarray]:
    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    words = texts.words()
    word_bytes = arrays.totals(words.ends - words.starts, words.offsets)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - count_matching_bytes(texts.continues_character()),
        "n_symbols": count_matching_bytes(is_symbol),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_word = first_word < next_word
    text_idx = arrays.parent_indices(lines.offsets)[has_word]
    _, first_idx = np.unique(
        text_idx * len(has_word) + lines.codes()[has_word], return_index=True
    )
    return np.bincount(np.delete(text_idx, first_idx), minlength=len(texts))


def _count_repeated_words(words: Spans) -> np.ndarray:
    codes = words.codes()
    text_idx = arrays.parent_indices(words.offsets)
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_codes = text_idx[starts]
    for shift in range(REPEAT_WINDOW):
        ngram_codes = arrays.factorize(ngram_codes * len(codes) + codes[starts + shift])
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return arrays.totals(is_repeated, words.offsets)


def _count_chunks(
    texts: TextBatch, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's chunks: in total, below the compression band and above it.

    The last chunk overlaps the previous one as needed, so all chunks have the same length.
    """
    size = rules.chunk_bytes
    lengths = np.diff(texts.offsets)
    n_chunks = np.where(lengths >= size, -(-lengths // size), 0)
    offsets = arrays.lengths_to_offsets(n_chunks)
    text_idx = arrays.parent_indices(offsets)
    chunk_starts = np.minimum(
        size * (np.arange(len(text_idx)) - offsets[text_idx]), lengths[text_idx] - size
    )
    ratios = _compression_ratios(
        texts.data, texts.offsets[text_idx] + chunk_starts, np.full(len(text_idx), size)
    )
    min_ratio, max_ratio = rules.limits(size)
    return (
        n_chunks,
        arrays.totals(ratios < min_ratio, offsets),
        arrays.totals(ratios > max_ratio, offsets),
    )


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(ZSTD_LEVEL).compress
    view = memoryview(data)
    spans = zip(starts.tolist(), lengths.tolist())
    return np.array(
        [len(compress(view[start : start + n])) / n if n else 1.0 for start, n in spans]
    )
