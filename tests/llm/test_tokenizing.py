"""Test prefix token counts and streaming Viterbi encoding against the SentencePiece library."""

import operator
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.errors import ConfigError
from quayside.llm import queries
from quayside.llm.piece_coding import (
    StreamingViterbi,
    decode,
    decode_lists,
    encode,
    encode_block,
    stream_pieces,
)
from quayside.llm.pieces import PieceModel, load_model
from quayside.llm.texts import TextBlock
from quayside.llm.token_counts import (
    count_tokens,
    prefix_counts,
    tokens_in_prefix,
    truncate,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, prose

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "a",
    "aa",
    "the",
    "ing",
    "e",
    "=",
    "-",
    "\n",
    "\r",
    ";",
    "▁",
    "<s>",
    "é",
    "😀",
    "𓀀",
    "1",
    "\0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=20),
    max_size=5,
)


@given(TEXTS)
@settings(deadline=None, max_examples=150, database=None)
def test_token_ids_and_prefix_counts_match_sentencepiece(library, texts):
    model, block = load_model(), TextBlock(texts)
    assert encode_block(model, block).to_pylist() == [
        library.encode(text) for text in texts
    ]
    expected = [
        len(library.encode(text[:end]))
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    assert prefix_counts(model, block).counts.tolist() == expected


def test_random_pieces_and_long_repeats_match_sentencepiece(library):
    rng = random.Random(0)
    texts = [
        "".join(library.id_to_piece(rng.randrange(259, 32000)) for _ in range(20))
        for _ in range(3000)
    ]
    texts += [text.replace("▁", "") for text in texts] + [
        fragment * count for fragment in TEXT_FRAGMENTS for count in (17, 33, 500)
    ]
    texts += ["a" * 300_000, "the" * 50_000]
    expected = library.encode(texts)
    assert encode_block(load_model(), TextBlock(texts)).to_pylist() == expected
    assert prefix_counts(load_model(), TextBlock(texts)).totals().tolist() == [
        len(ids) for ids in expected
    ]


def test_viterbi_commits_incrementally_with_bounded_window(library):
    model = load_model()
    viterbi = StreamingViterbi(model, model.lattice(TextBlock(["information" * 11])))
    assert viterbi.lengths[0] > 7 * viterbi.window
    while len(viterbi.starts):
        assert (
            max(len(viterbi.back), viterbi.read - viterbi.committed[0])
            <= 3 * viterbi.window
        )
        viterbi.advance()

    text = "information" * 200
    unread = iter(model.lattice(TextBlock([text])).longest_piece.tolist())
    committed_chars = 0
    ids = []
    for piece_id in stream_pieces(model, unread):
        assert (
            len(text) - operator.length_hint(unread) - committed_chars
            <= 4 * viterbi.window
        )
        committed_chars += model.lengths[piece_id]
        ids.append(piece_id)
    assert ids == library.encode(text)


def test_unigram_model_matches_sentencepiece(library):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    # The synthetic scores are fractions that sum exactly in SentencePiece's single-precision arithmetic.
    rng = random.Random(0)
    piece_types = load_model().kinds
    piece_attrs = [
        struct.pack("<BfBB", 0x15, -rng.randint(64, 512) / 32, 0x18, piece_type)
        for piece_type in piece_types
    ]
    pieces = [
        encode_field(1, library.id_to_piece(piece_id).encode()) + attrs
        for piece_id, attrs in enumerate(piece_attrs)
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace = encode_field(3, b"\x20\x00")
    serialized = (
        b"".join(encode_field(1, piece) for piece in pieces)
        + unigram_with_byte_fallback
        + keep_whitespace
    )
    texts = [prose(90, seed) for seed in range(50)] + [
        "𓀀 internationalisation",
        "a" * 999,
        "  =" * 50,
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
    assert (
        encode_block(PieceModel(serialized), TextBlock(texts)).to_pylist() == expected
    )


def test_rejects_model_that_normalizes_text(library):
    with pytest.raises(ConfigError):
        PieceModel(library.serialized_model_proto() + b"\x1a\x02\x20\x01")


def test_decoding_arbitrary_ids_matches_sentencepiece(library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        198,
        172,
        229,
        133,
        243,
        162,
        155,
        *range(300, 310),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(3000)]
    assert decode_lists(load_model(), pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]
    assert decode_lists(
        load_model(), pa.array([None, [None], [-1], [32000]])
    ).to_pylist() == ["", *[" ⁇ "] * 3]


def test_encode_decode_round_trip_in_spark(spark):
    texts = [*EDGE_CASE_TEXTS, prose(500, 2)]
    decoded_df = decode(
        encode(documents(spark, texts), load_model()).drop("text"), load_model()
    )
    assert [row["text"] for _, row in sorted(index_by_id(decoded_df).items())] == [
        text or "" for text in texts
    ]


def test_stored_prefix_counts_support_truncation_and_lookup(spark, library):
    texts = [*EDGE_CASE_TEXTS, "internationalisation of information", prose(30, 3)]
    counts_df = count_tokens(
        documents(spark, texts), load_model(), limit=3, keep_table=True
    )
    prefix_col = F.col("prefix_tokens")
    derived_columns = {
        "cut": truncate(F.col("text"), prefix_col, 3),
        "at_9": tokens_in_prefix(prefix_col, 9),
    }
    for doc_id, row in index_by_id(counts_df.withColumns(derived_columns)).items():
        text = texts[doc_id] or ""
        max_chars = max(
            end for end in range(len(text) + 1) if len(library.encode(text[:end])) <= 3
        )
        assert (row["fit_chars"], row["cut"] or "") == (max_chars, text[:max_chars])
        assert row["at_9"] == len(library.encode(text[:9]))


def test_token_count_and_encoding_queries_match_sentencepiece(
    spark, corpus_dir, corpus_texts, library
):
    counts = index_by_id(queries.token_counts(spark, corpus_dir))
    encoded = index_by_id(queries.piece_encoding(spark, corpus_dir))
    assert counts.keys() == encoded.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        ids, row = library.encode(text), counts[doc_id]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            len(ids),
            len(ids) > 4096,
        )
        assert encoded[doc_id] == {
            "doc_id": doc_id,
            "token_ids": ids,
            "n_tokens": len(ids),
            "round_trip": True,
        }
