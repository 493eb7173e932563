"""SentencePiece encoding and decoding as Spark columns. Neither needs a shuffle.

The model is loaded on the driver and serialised with the tasks, so executors do not need the file.
Rows are processed independently: duplicates give duplicate results, and other columns are ignored.
"""

from __future__ import annotations

import os
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm import arrays
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.texts import TextBatch, map_text_batches

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger chunks have a higher share of duplicate words, which need no additional BPE merges.
_CHUNK_BYTES = 1 << 22


def load_model(path: str | None = None) -> PieceModel:
    """Load the model from ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a model, or set TOKENIZER_DIR")
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(text: Column | str, model: PieceModel, add_end: bool = True) -> Column:
    """Encode text to the same token ids as the SentencePiece library, for any text or word length.

    Null or empty text yields only the EOS id. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    encode_batch = partial(model.encode, add_end=add_end)
    return map_text_batches(
        encode_batch, "array<int>", make_valid_utf8(text), _CHUNK_BYTES
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Nulls and control ids are skipped; an out-of-range id raises."""

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        offsets, _ = arrays.unpack_lists(id_lists)
        chunks = arrays.portions(offsets, _CHUNK_BYTES // 4)
        return pa.concat_arrays([model.decode(id_lists[rows]) for rows in chunks])

    return decode_ids(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: TextBatch) -> pa.StructArray:
        ids = model.encode(texts)
        return arrays.struct_array(ids=ids, decoded=model.decode(ids))

    result_type = "struct<ids: array<int>, decoded: string>"
    return map_text_batches(
        encode_and_decode, result_type, make_valid_utf8(text), _CHUNK_BYTES
    )
