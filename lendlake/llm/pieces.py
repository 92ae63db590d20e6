"""SentencePiece encoding and decoding, with piece offsets into the original text.

Text is normalised here by longest-prefix matching against the model's compiled character map,
recording the source offset of every normalised byte. The sentencepiece library only segments the
normalised text, and piece boundaries are mapped back to the source through the recorded alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from lendlake.llm.batches import annotate, flatten_to_bytes, sanitise_text
from lendlake.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED, _BYTE = 1, 3, 4, 6
_MODEL_TYPE, _BPE, _WHITESPACE_AS_SUFFIX = 3, 2, 24
_CHARSMAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)

# Appending this message to a model clears its character map and disables all three whitespace rules.
_NO_NORMALISATION = b"\x1a\x08" b"\x12\x00" b"\x18\x00" b"\x20\x00" b"\x28\x00"

# Matches a word with its leading whitespace markers, or a run of markers alone.
_WORD = re.compile("▁*[^▁]+|▁+")

SLICE_BYTES = 3 << 20


class PieceModel:
    """A SentencePiece model, loaded once on the driver and shipped to executors with the tasks."""

    def __init__(self, serialized: bytes) -> None:
        fields = list(_iter_protobuf_fields(serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        self._normalise = Normaliser(
            (
                CharacterMap(normaliser_spec[_CHARSMAP])
                if normaliser_spec.get(_CHARSMAP)
                else None
            ),
            [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
            add_space=bool(normaliser_spec.get(_ADD_DUMMY_PREFIX, True)),
            space_last=bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX, False)),
            trim_spaces=bool(normaliser_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
            mark_spaces=bool(normaliser_spec.get(_ESCAPE_WHITESPACES, True)),
        )
        self._sizes = np.array(
            [
                1 if piece.get(_PIECE_TYPE) == _BYTE else len(piece[_PIECE_TEXT])
                for piece in pieces
            ]
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALISATION
        )
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        # If no piece crosses a word boundary, a BPE model can segment each word independently.
        vocab = {piece[_PIECE_TEXT].decode() for piece in pieces}
        respects_word_boundaries = "▁" in vocab and all(map(_WORD.fullmatch, vocab))
        self._by_word = (
            respects_word_boundaries and trainer_spec.get(_MODEL_TYPE) == _BPE
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())

    def encode(
        self, texts: Sequence[bytes], framed: bool = True
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each UTF-8 text's token ids and their start offsets, plus the final end offset."""
        normalised = [self._normalise(text) for text in texts]
        segmented = self._segment([text for text, _ in normalised])
        return [
            self._place(ids, *aligned_text, framed)
            for ids, aligned_text in zip(segmented, normalised)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, treating out-of-vocabulary ids as the unknown piece."""
        in_vocab = (ids >= 0) & (ids < len(self._sizes))
        return (
            self._decoder.decode(
                np.where(in_vocab, ids, self._decoder.unk_id()).tolist()
            )
            or ""
        )

    def _segment(self, normalised: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids, deduplicating by word (or else whole text) to segment."""
        data, text_offsets = flatten_to_bytes(pa.array(normalised, pa.large_binary()))
        boundaries = np.unique(text_offsets)
        if self._by_word:
            markers = np.flatnonzero(data[:-2] == SPACE_MARK[0])
            markers = markers[
                (data[markers + 1] == SPACE_MARK[1])
                & (data[markers + 2] == SPACE_MARK[2])
            ]
            boundaries = np.sort(
                np.append(
                    boundaries, markers[np.diff(markers, prepend=-1) != len(SPACE_MARK)]
                )
            )
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        ids_by_word = self._segmenter.encode(
            words.dictionary.to_pylist(), num_threads=1
        )
        ids = pa.array(ids_by_word, pa.large_list(pa.int32())).take(words.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:-1])]
        return np.split(ids.values.to_numpy(), ends)

    def _place(
        self, ids: np.ndarray, normalised: bytes, alignment: np.ndarray, framed: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map pieces to source offsets, adding BOS and EOS ids if `framed`.

        Unknown pieces have no fixed length, so texts containing them are re-encoded as strings.
        """
        segmenter = self._segmenter
        sizes = self._sizes[ids]
        if (ids == segmenter.unk_id()).any():
            sizes = [
                len(piece.encode())
                for piece in segmenter.encode(normalised.decode(), str)
            ]
        bos, eos = (
            [special_id] * (framed and special_id >= 0)
            for special_id in (segmenter.bos_id(), segmenter.eos_id())
        )
        offset_deltas = np.concatenate(
            [np.zeros(1 + len(bos), int), sizes, np.zeros(len(eos), int)]
        )
        ids = np.concatenate([np.array(bos, np.int32), ids, np.array(eos, np.int32)])
        return ids, alignment[np.cumsum(offset_deltas)].astype(np.int32)


def encode_pieces(
    docs: DataFrame, model: PieceModel, framed: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add `ids`, `offsets` and `n_tokens`, exactly matching SentencePiece without sampling.

    Piece `i` covers bytes `offsets[i]` to `offsets[i + 1]` of the original UTF-8 text. If one
    source character yields several pieces, the last gets its span and the others get empty spans,
    as do the BOS and EOS ids added by `framed`. A null or empty text yields only those two ids.
    Each row is encoded in full and independently. Existing output columns are overwritten.

    With `round_trip`, the same pass also adds `packed_ids` (the ids as little-endian 32-bit
    integers, as in a token file) and `decoded` (the text decoded from the ids).
    """

    def encode_batch(texts: pa.Array) -> list[Sequence]:
        ids, offsets = zip(*model.encode(texts.to_pylist(), framed))
        if not round_trip:
            return [ids, offsets]
        packed = [row.astype("<u4").tobytes() for row in ids]
        return [ids, offsets, packed, list(map(model.decode, ids))]

    schema = "ids array<int>, offsets array<int>"
    if round_trip:
        schema += ", packed_ids binary, decoded string"
    encoded = annotate(
        docs,
        encode_batch,
        schema,
        sanitise_text().cast("binary"),
        slice_bytes=SLICE_BYTES,
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids are skipped; a null array decodes to ""."""

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        return [[model.decode(ids.values.drop_null().to_numpy()) for ids in id_lists]]

    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    return annotate(df, decode_batch, "decoded string", ids)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value |= (message[position] & 0x7F) << shift
            shift += 7
            position += 1
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
