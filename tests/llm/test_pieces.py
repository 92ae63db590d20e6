"""Test token IDs, offset alignment and round trips against the sentencepiece library."""

from __future__ import annotations

import hashlib
import struct
from functools import cache
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lendlake.llm.corpus import tokenizer_file
from lendlake.llm.pieces import PieceModel, decode_pieces, encode_pieces
from lendlake.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from lendlake.sources.scratch import create_small_dataframe
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    read_supplied_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Characters that NFKC normalisation rules drop, expand, compose or replace with spaces.
EDGE_CASE_TEXT = st.text(st.sampled_from("aAe  \t\n\x00\x01\xa0▁´΅̈ﬁ㍿ｶﾞ①각é😀​"))


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    prefix = bytearray([field_number << 3 | 2])
    while size >= 0x80:
        prefix.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*prefix, size]) + payload


@cache
def models(variant: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load the supplied model into both implementations, with the overrides named in `variant`."""
    serialized = Path(tokenizer_file(PIECE_MODEL_FILE)).read_bytes()
    if "nfkc" in variant:
        rules = (
            files("sentencepiece") / "package_data" / "nmt_nfkc_cf.bin"
        ).read_bytes()
        serialized += _encode_protobuf_field(3, _encode_protobuf_field(2, rules))
    if "unigram" in variant:
        serialized += _encode_protobuf_field(2, b"\x18\x01")
    if "trimmed" in variant:
        serialized += _encode_protobuf_field(3, b"\x20\x01")
    if "protected" in variant:
        serialized += _encode_protobuf_field(
            1, _encode_protobuf_field(1, "Aﬁ".encode()) + b"\x18\x04"
        )
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@pytest.mark.parametrize(
    "variant", ["plain", "unigram", "trimmed", "nfkc", "nfkc trimmed protected"]
)
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), max_size=4))
def test_ids_and_byte_offsets_match_sentencepiece(variant, texts):
    model, reference = models(variant)
    texts = [text.encode() for text in texts]
    for text, (ids, offsets) in zip(
        texts, model.encode(texts, framed=False), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        assert list(pairwise(offsets.tolist())) == list(map(tuple, expected["offsets"]))


def test_offsets_map_normalised_pieces_to_original_text():
    model, reference = models("nfkc trimmed protected")
    text = "  ＨＯＵＳＥ   wörld ".encode()
    [(ids, offsets)] = model.encode([text])
    assert reference.id_to_piece(int(ids[1])) == "▁house"
    assert text[offsets[1] : offsets[2]].decode() == "ＨＯＵＳＥ"
    assert offsets[0] == offsets[1] and offsets[-2] == offsets[-1] == len(text) - 1


def reference_round_trip(rows):
    reference = models("plain")[1]
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), reference.decode(ids).encode()
        yield doc_id, len(ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )


def test_piece_round_trip_matches_sentencepiece(spark, small_books, odd_corpus):
    for corpus_dir in (small_books, odd_corpus):
        expected = list(reference_round_trip(read_supplied_documents(corpus_dir)))
        assert_same_rows(piece_round_trip(spark, corpus_dir), expected)


def test_offsets_cover_text_and_only_output_columns_are_overwritten(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        ["ids", "N_TOKENS", "input_0"],
    )
    for row in encode_pieces(docs_df, models("plain")[0]).collect():
        assert (
            row.offsets == sorted(row.offsets) and len(row.offsets) == row.n_tokens + 1
        )
        assert (row.offsets[0], row.offsets[-1]) == (0, len((row.text or "").encode()))
        assert (row.input_0, row["odd.name"], row.ids[0], row.ids[-1]) == (
            "mine",
            "mine",
            1,
            2,
        )


def test_decode_handles_null_and_unknown_ids(spark):
    model, reference = models("plain")
    hello_ids = reference.encode("Hello")
    rows = [(None,), ([],), ([None, *hello_ids],), ([-1],), ([10**6],)]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "ids array<int>"), model
    ).select("decoded")
    assert_same_rows(decoded_df, [("",), ("",), ("Hello",), (" ⁇ ",), (" ⁇ ",)])
