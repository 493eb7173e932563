import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import piece_model, tokens
from tallyhouse.llm.texts import TextBatch
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, rows_of

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


@pytest.fixture(scope="module")
def model():
    return tokens.load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL)
    )


@pytest.mark.parametrize(
    "alphabet", ["ab ", "  ▁a\r", "theinro", "eta", "=-*.", "é漢😀\U00013000\x00\n1<s>"]
)
def test_encoding_random_texts_matches_sentencepiece(model, library, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(200)]
    ids = model.encode(TextBatch.of(pa.array(texts)), add_end=False)
    assert ids.to_pylist() == library.encode(texts)


def test_repeated_characters_merge_left_to_right(model, library):
    texts = [
        char * count + "x" for char in " a=" for count in (*range(40), 199, 200, 5_000)
    ]
    ids = model.encode(TextBatch.of(pa.array(texts)))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)


def test_unspaced_cjk_text_is_encoded_without_heap_fallback(
    model, library, monkeypatch
):
    monkeypatch.delattr(piece_model, "_merge_with_heap")
    text = "漢字とかなで書いた、token入りの文。" * 5_000
    assert model.encode(TextBatch.of(pa.array([text])), False).to_pylist() == [
        library.encode(text)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    special_ids = [0, 1, 2, library.piece_to_id("▁"), library.piece_to_id("▁▁")]
    candidate_ids = [
        *special_ids,
        *(3 + byte for byte in "é▁😀 ".encode()),
        264,
        262,
        31_999,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 8)) for _ in range(3_000)]
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]
    with pytest.raises(ValueError, match="between 0 and"):
        model.decode(pa.array([[32_000]]))


def test_column_functions_encode_and_decode_edge_case_and_long_texts(
    frame, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 1),
        generate_text(2_000, 2).replace(" ", ""),
    ]
    documents = frame("ids int, text string", list(enumerate(texts)))
    id_lists = library.encode([text or "" for text in texts], add_eos=True)
    expected = [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(id_lists)
    ]

    encoded_df = documents.withColumn("text", tokens.encode("text", model))
    assert_rows(encoded_df.select("*", tokens.decode("text", model)), expected)
    round_trip_df = documents.withColumn("text", tokens.round_trip("text", model))
    assert_rows(round_trip_df.select("ids", "text.*"), expected)


def test_handles_nulls_invalid_utf8_and_empty_input(spark, frame, model, library):
    id_lists = frame("ids array<int>", [(None,), ([],), ([None, 264],)])
    assert rows_of(id_lists.select(tokens.decode("ids", model))) == [
        ("",),
        ("",),
        ("a",),
    ]
    invalid_utf8_df = spark.sql("SELECT string(x'61ff') AS text").select(
        tokens.encode("text", model)
    )
    assert rows_of(invalid_utf8_df) == [(library.encode("a\ufffd", add_eos=True),)]
    assert frame(DOCUMENT_SCHEMA, []).select(tokens.round_trip("text", model)).isEmpty()
