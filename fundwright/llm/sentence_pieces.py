"""Encode text as SentencePiece ids using streaming Viterbi, and decode it, without a shuffle.

The `sentencepiece` library is only used to load the model and normalise text. All lattice paths
converge between two characters that are not adjacent in any piece, so text can be split there.
The resulting segments are mostly words, so each worker caches their ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fundwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    is_utf8_char_start,
    text_bytes,
)
from fundwright.llm.viterbi import Lattice
from fundwright.llm.workers import map_slices, map_texts

SPACE_MARK = "▁"
# Per-worker cache limits: maximum number of segments, and maximum segment length in characters.
REMEMBERED_STRETCHES = 650_000
REMEMBERED_LENGTH = 32
BLOCK_SIZE = 2**20

# A space that is safe to split on, because no normalisation rule combines it with its neighbours.
_BETWEEN_WORDS = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
_PAIR_SLOT_BITS = 22
# SentencePiece's unigram score for a user-defined piece, per byte after the first.
_USER_SCORE_PER_BYTE = 0.1
_PieceType = ModelProto.SentencePiece


def encode_texts(
    documents: DataFrame, model_file: str, output_col: str = "ids"
) -> DataFrame:
    """Add or replace `output_col` with the token ids of the full `text`, without BOS or EOS tokens.

    Null or empty text yields no ids. All rows and columns are preserved, including duplicates, and
    empty input gives empty output. Long texts are encoded in blocks split between ASCII words.
    `model_file` must be a unigram or BPE model without unused pieces. The ids match the library's,
    except where two unigram paths tie and its single-precision rounding breaks the tie differently.
    """
    model = _broadcast_model(documents, model_file)
    ids = map_texts(
        _valid_text(),
        lambda texts: _load_codec(model.value).encode(texts),
        "array<int>",
    )
    return documents.withColumn(output_col, ids)


def encode_and_check(documents: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, `ids` and `round_trips` (whether the ids decode to its text).

    Combines `encode_texts` and `decode_ids` in one pass, since chaining them would encode twice.
    """
    model = _broadcast_model(documents, model_file)

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = _load_codec(model.value).encode(texts)
        round_trips = pc.equal(
            _load_codec(model.value).decode(ids), texts.cast(pa.binary())
        )
        return pa.record_batch(
            {"ids": ids, "round_trips": round_trips}
        ).to_struct_array()

    result = map_texts(
        _valid_text(), check_round_trip, "ids array<int>, round_trips boolean"
    )
    return documents.select("doc_id", result.alias("checked")).select(
        "doc_id", "checked.*"
    )


def decode_ids(
    encoded: DataFrame,
    model_file: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from `ids_col`.

    The result is the normalised text, with any literal U+2581 replaced by a space. Control ids and
    nulls decode to empty strings, invalid UTF-8 bytes become U+FFFD, and out-of-vocabulary ids
    decode as the unknown piece.
    """
    model = _broadcast_model(encoded, model_file)
    decoded = map_slices(
        [ids_col],
        pc.list_value_length,
        lambda ids: _load_codec(model.value).decode(ids),
        "binary",
    )
    return encoded.withColumn(output_col, F.make_valid_utf8(decoded.cast("string")))


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        model = _parse_model(serialized)
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == _PieceType.NORMAL
        }
        user_defined = [
            entry.piece
            for entry in model.pieces
            if entry.type == _PieceType.USER_DEFINED
        ]
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._frozen = None
        if not is_bpe:
            scores |= {
                piece: _USER_SCORE_PER_BYTE * (len(piece.encode()) - 1)
                for piece in user_defined
            }
        elif user_defined:
            longest_first = sorted(user_defined, key=len, reverse=True)
            self._frozen = re.compile("|".join(map(re.escape, longest_first)))
        self.lattice = Lattice(scores, is_bpe)
        self._remembered: dict[str, bytes] = {}

        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id, entry in enumerate(model.pieces):
            surface = b""
            if entry.type in (_PieceType.NORMAL, _PieceType.USER_DEFINED):
                self._ids[entry.piece] = piece_id
                surface = entry.piece.replace(SPACE_MARK, " ").encode()
            elif entry.type == _PieceType.BYTE:
                surface = bytes([int(entry.piece[1:-1], 16)])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == _PieceType.UNKNOWN:
                self._unknown = piece_id
                surface = model.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        # Append a sentinel id for null, which decodes to an empty string.
        self._surfaces = pa.array([*surfaces, b""], pa.large_binary())
        self._opens_word = np.array(
            [*(entry.piece[0] == SPACE_MARK for entry in model.pieces), False]
        )

        # Hash collisions in this table are harmless: they only make segments longer.
        self._in_a_piece = np.zeros(2**_PAIR_SLOT_BITS, bool)
        pairs = {piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        self._in_a_piece[_hash_char_pairs("".join(pairs))[::2]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids, in batches of about `BLOCK_SIZE` characters."""
        buffers = enumerate(text.as_buffer() for text in texts)
        blocks = (
            (row_index, block)
            for row_index, text in buffers
            for block in self._blocks(text)
        )
        id_chunks = [np.empty(0, np.int32)]
        lengths = np.zeros(len(texts), np.int64)
        for row_indices, normalized in _batch_blocks(blocks):
            ids, offsets = self._encode_blocks(normalized)
            id_chunks.append(ids)
            np.add.at(lengths, row_indices, np.diff(offsets))
        ids = np.concatenate(id_chunks)
        offsets = lengths_to_offsets(lengths)
        return (
            to_list_array(ids, offsets)
            if self._byte_ids
            else self._fuse_unknown(ids, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, in batches of `BLOCK_SIZE` ids."""
        flat_ids = id_lists.flatten()
        vocab_size = len(self._surfaces) - 1
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        decoded = bytearray()
        word_start_mask = bytearray()
        offsets = np.zeros_like(list_offsets)
        for start in range(0, len(flat_ids), BLOCK_SIZE):
            ids = flat_ids[start : start + BLOCK_SIZE]
            in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocab_size))
            ids = (
                pc.if_else(in_vocab, ids, self._unknown)
                .fill_null(vocab_size)
                .to_numpy()
            )
            data, piece_offsets = text_bytes(self._surfaces.take(ids))
            offsets += piece_offsets[(list_offsets - start).clip(0, len(ids))]
            is_word_start = np.zeros(len(data), bool)
            is_word_start[piece_offsets[:-1][self._opens_word[ids]]] = True
            decoded += data.tobytes()
            word_start_mask += is_word_start.tobytes()
        data = np.frombuffer(decoded, np.uint8)
        if self._adds_space:
            starts = offsets[:-1][np.diff(offsets) > 0]
            prefixes = starts[np.frombuffer(word_start_mask, bool)[starts]]
            data = np.delete(data, prefixes)
            offsets = offsets - np.searchsorted(prefixes, offsets)
        return to_binary_array(data, offsets).cast(pa.binary())

    def _blocks(self, text: pa.Buffer) -> Iterator[str]:
        """Yield the normalised text in blocks, split where all lattice paths converge."""
        raw, start, remainder = memoryview(text), 0, ""
        while space := _BETWEEN_WORDS.search(raw, start + BLOCK_SIZE):
            block = remainder + self._normalize(
                str(raw[start : space.start()], "utf-8")
            )
            split = (
                np.flatnonzero(~self._in_a_piece[_hash_char_pairs(block)]).max(
                    initial=-1
                )
                + 1
            )
            yield block[:split]
            # If the model adds a dummy prefix, normalisation restores the space skipped here.
            start = space.end()
            remainder = block[split:] + ("" if self._adds_space else SPACE_MARK)
        yield remainder + self._normalize(str(raw[start:], "utf-8"))

    def _encode_blocks(self, normalized: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(normalized)
        block_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._in_a_piece[_hash_char_pairs(joined)]
        is_boundary[block_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        segments = to_binary_array(
            data, np.flatnonzero(is_utf8_char_start(data))[boundaries]
        )
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._remembered.get
        packed = [
            get_cached(segment) or self._packed_ids(segment) for segment in distinct
        ]
        data, offsets = text_bytes(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return (
            data.view(np.int32),
            offsets[np.searchsorted(boundaries, block_offsets)] // 4,
        )

    def _pieces(self, segment: str) -> Iterator[str]:
        """Tokenise a segment. In BPE, user-defined pieces are matched first and never merged."""
        start = 0
        for match in self._frozen.finditer(segment) if self._frozen else ():
            yield from self.lattice.segment(segment[start : match.start()])
            yield match[0]
            start = match.end()
        yield from self.lattice.segment(segment[start:])

    def _packed_ids(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self._pieces(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown) for byte in piece.encode()
                )
        packed = ids.tobytes()
        if len(segment) <= REMEMBERED_LENGTH:
            if len(self._remembered) >= REMEMBERED_STRETCHES:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(REMEMBERED_STRETCHES // 4):
                    self._remembered.popitem()
            self._remembered[segment] = packed
        return packed

    def _fuse_unknown(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
        )


def _batch_blocks(
    blocks: Iterator[tuple[int, str]],
) -> Iterator[tuple[list[int], list[str]]]:
    """Batch (row index, block) pairs, flushing once a batch reaches `BLOCK_SIZE` characters."""
    row_indices, batch, n_chars = [], [], 0
    for row_index, block in blocks:
        row_indices.append(row_index)
        batch.append(block)
        n_chars += len(block)
        if n_chars >= BLOCK_SIZE:
            yield row_indices, batch
            row_indices, batch, n_chars = [], [], 0
    if batch:
        yield row_indices, batch


def _hash_char_pairs(text: str) -> np.ndarray:
    """Return the hash table slot of each pair of adjacent characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    )
    return hashes >> (32 - _PAIR_SLOT_BITS)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _parse_model(serialized: bytes) -> ModelProto:
    model = ModelProto.FromString(serialized)
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
        or any(entry.type == _PieceType.UNUSED for entry in model.pieces)
    ):
        raise ValueError(
            "Only unigram and BPE models are supported, with spaces before words and without "
            "unused pieces"
        )
    return model


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    serialized = Path(model_file).read_bytes()
    _parse_model(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)


@lru_cache(maxsize=1)
def _load_codec(serialized: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(serialized)
