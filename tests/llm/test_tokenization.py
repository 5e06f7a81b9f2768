"""Tests for encoding and decoding, with the SentencePiece library as the reference."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inningscast.llm import queries
from inningscast.llm.kernels.piece_model import LongestMatcher, PieceCodec
from inningscast.llm.tokenization import decode_ids, encode_texts, load_piece_model
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records

FRAGMENTS = [
    *"aetns .=-\n\r\t▁é漢🙂\0\ufffd",
    " " * 7,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
    "12",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(load_piece_model(model_path))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_round_trip_matches_sentencepiece(spark, corpus_dir, library):
    expected = []
    for row in read_records(corpus_dir, "documents"):
        ids = library.encode(row["text"] or "")
        digests = sha256(",".join(map(str, ids))), sha256(
            library.decode(ids) if ids else ""
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


@settings(max_examples=1500, deadline=None)
@given(st.binary() | TEXTS.map(str.encode))
def test_encoding_arbitrary_text_matches_sentencepiece(codec, library, text):
    assert codec.encoder.encode([text]).to_pylist() == [library.encode(text)]


def test_batch_encoding_and_decoding_match_sentencepiece(codec, library):
    rng = random.Random(0)
    fragments = [*FRAGMENTS * 300, *codec.model.pieces]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    encoded = codec.encoder.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == library.encode(texts)
    assert codec.decoder.decode(encoded).to_pylist() == library.decode(
        encoded.to_pylist()
    )


def test_encoding_all_pieces_and_long_runs_matches_sentencepiece(codec, library):
    pieces = codec.model.pieces
    texts = [a + b for a, b in zip(pieces, reversed(pieces))]
    texts += [
        f"x{run * length}y"
        for run in (" ", "=", "ab", "-")
        for length in (*range(70), 5000)
    ]
    encoded = codec.encoder.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == library.encode(texts)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.integers(0, 270) | st.sampled_from([0, 1, 2, 35, 198, 172, 28705]),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids):
    assert codec.decoder.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=9), min_size=1),
    st.text("abc", min_size=1),
)
def test_matcher_finds_longest_pattern_at_each_offset(patterns, fragment):
    text = fragment * (700 // len(fragment))
    matcher = LongestMatcher({pattern.encode(): len(pattern) for pattern in patterns})
    assert matcher.longest(np.frombuffer(text.encode(), np.uint8)).tolist() == [
        max(
            (len(pattern) for pattern in patterns if text.startswith(pattern, offset)),
            default=-1,
        )
        for offset in range(len(text))
    ]


def test_round_trip_preserves_rows_and_other_columns(spark, codec):
    docs_df = make_df(spark, [(None,), ("",), (" a\nb ",), (" a\nb ",)], "text string")
    encoded_df = encode_texts(
        with_conflicting_columns(docs_df, "token_ids"), codec.model
    )
    rows = decode_ids(encoded_df, codec.model).collect()
    assert [row.decoded for row in rows] == ["", "", " a\nb ", " a\nb "]
    assert_conflicting_columns_preserved(rows)


def test_unknown_ids_decode_as_null(spark, codec):
    df = make_df(
        spark, zip([None, [5, None], [-1], [32000], []]), "token_ids array<long>"
    )
    assert [row.decoded for row in decode_ids(df, codec.model).collect()] == [
        None
    ] * 4 + [""]


def test_rejects_non_bpe_model(model_path, tmp_path):
    # Append a synthetic trainer setting to the file to override the model type.
    (tmp_path / "other.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        load_piece_model(tmp_path / "other.model")
