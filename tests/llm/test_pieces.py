from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from isohyet.llm import jobs, pieces
from isohyet.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.building import values
from tests.llm.corpora import to_binary_array, read_texts_by_id


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = pieces.Encoder(vocabulary).encode(to_binary_array(texts))
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, small_corpus, library
):
    texts = read_texts_by_id(small_corpus)
    result_df = jobs.piece_round_trip(spark, small_corpus)
    for doc_id, ids, round_trip in values(
        result_df, "doc_id", "token_ids", "round_trip"
    ):
        assert round_trip
        assert (
            texts[doc_id] is None
            or "▁" in texts[doc_id]
            or ids == library.encode(texts[doc_id])
        )


def test_concatenated_pieces_and_repeated_characters_match_sentencepiece(
    vocabulary, library
):
    rng = random.Random(0)
    piece_texts = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32000)]
    texts = [
        "".join(rng.choices(piece_texts[:count], k=5))
        for count in (300, 3000, None)
        for _ in range(3000)
    ]
    texts += [character * count + "a" for character in " -=*a." for count in range(70)]
    assert encode_texts(vocabulary, texts) == library.encode(texts)


@settings(deadline=None, max_examples=60, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1))
def test_encoded_pieces_reconstruct_arbitrary_text(vocabulary, texts):
    for text, ids in zip(texts, encode_texts(vocabulary, texts)):
        assert (
            b"".join(vocabulary.surfaces[token_id].as_py() for token_id in ids)[
                1:
            ].decode()
            == text
        )


def test_unigram_model_uses_most_likely_segmentation(tmp_path):
    # Build a synthetic model file: a list of pieces, each with its text, score and type.
    rng = random.Random(1)
    texts = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
        | {*"abc▁", "▁a"}
    )
    entries = [
        (b"<unk>", 0, 2),
        *((text.encode(), -rng.uniform(1, 9), 1) for text in texts),
    ]
    proto_template = b"\n%c%s\x15%s\x18%c"
    fields = [
        proto_template % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in entries
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(b"\n%c%s" % (len(field), field) for field in fields))

    vocabulary = Vocabulary.load(str(path))
    model = SentencePieceProcessor(str(path))
    samples = [
        f"a{''.join(rng.choices([*'abcabc', ' a', ' c'], k=25))}z" for _ in range(300)
    ]
    for actual_ids, expected_ids in zip(
        encode_texts(vocabulary, samples), model.encode(samples)
    ):
        assert model.decode(actual_ids) == model.decode(expected_ids)
        assert vocabulary.scores[actual_ids].sum() == pytest.approx(
            vocabulary.scores[expected_ids].sum()
        )


def test_full_encoder_cache_does_not_change_token_ids(
    vocabulary, small_corpus, monkeypatch
):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 20_000)
    texts = list(read_texts_by_id(small_corpus).values())[:20]
    encoder = pieces.Encoder(vocabulary)
    assert [
        encoder.encode(to_binary_array([text]))[0].tolist() for text in texts
    ] == encode_texts(vocabulary, texts)


def test_segmentation_is_vectorized_across_word_lengths(
    vocabulary, library, monkeypatch
):
    calls = []
    original_may_follow = pieces.Encoder._may_follow
    monkeypatch.setattr(
        pieces.Encoder,
        "_may_follow",
        lambda *args: calls.append(1) or original_may_follow(*args),
    )
    texts = [("rain" * 10)[:length] for length in range(1, 41)]
    assert encode_texts(vocabulary, texts) == library.encode(texts)
    assert len(calls) == len(f" {texts[-1]}")


def test_splits_between_multibyte_characters_unless_a_piece_spans_them(vocabulary):
    split_offsets = np.flatnonzero(vocabulary.cuts("日本語——☂é".encode()))
    assert split_offsets.tolist() == [0, 3, 6, 9, 15, 18, 20]


def test_invalid_utf8_is_encoded_as_replacement_characters(vocabulary, library):
    # Synthetic inputs with deliberately invalid UTF-8.
    texts = [b"caf\xc3", b"\xa9 rain\xe2\x80", b"\xff"]
    ids, offsets = pieces.Encoder(vocabulary).encode(pa.array(texts))
    expected = library.encode([text.decode(errors="replace") for text in texts])
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_decodes_control_out_of_vocabulary_and_incomplete_utf8_ids(
    spark, vocabulary, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [
        (1, [1, word_id, 2]),
        (2, [word_id, None, 10**6]),
        (3, [word_id, lead_byte_id]),
        (4, []),
        (5, None),
    ]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>"), vocabulary
    )
    assert values(decoded_df) == [
        (1, "the"),
        (2, "the ⁇  ⁇ "),
        (3, "the�"),
        (4, ""),
        (5, None),
    ]
