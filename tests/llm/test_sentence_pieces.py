import itertools
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fundwright.llm import queries
from fundwright.llm.sentence_pieces import SentencePieceCodec, decode_ids, encode_texts
from fundwright.llm.viterbi import Lattice
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, run_sql
from tests.support import make_df, rows

MODEL_PATH = queries.get_vocabulary_path(queries.PIECE_VOCABULARY)
TEXT_FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "the",
    "ing",
    "a",
    "aa",
    "==",
    "-",
    ".",
    "7",
    "é",
    "漢",
    "🙂",
    "▁",
    "<s>",
]
# Synthetic chat-format tokens. Some overlap or are prefixes of others.
USER_DEFINED_SYMBOLS = ["<t>", "<t>>", "t><", "▁<t>", "\n", "\n\n", "a.a", "🙂7"]


def build_unigram_model(byte_fallback):
    """Return a serialized unigram model whose random log probabilities sum exactly in float32."""
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    for piece in model.pieces:
        piece.score = -rng.randrange(3000, 12000) / 1024
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def ours_and_library(request):
    is_bpe = request.param == "bpe"
    model = (
        Path(MODEL_PATH).read_bytes()
        if is_bpe
        else build_unigram_model(request.param == "unigram")
    )
    return SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join) | st.text(),
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(ours_and_library, texts):
    codec, library = ours_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    decoded = [
        library.decode(row_ids).encode() if row_ids else b""
        for row_ids in ids.to_pylist()
    ]
    assert codec.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("adds_space", [True, False])
def test_blockwise_encoding_matches_full_text_encoding(monkeypatch, adds_space):
    monkeypatch.setattr("fundwright.llm.sentence_pieces.BLOCK_SIZE", 7)
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    rng = random.Random(4)
    model.normalizer_spec.add_dummy_prefix = adds_space
    model.pieces.add(piece="a▁a", type=ModelProto.SentencePiece.USER_DEFINED)
    serialized = model.SerializeToString()
    codec = SentencePieceCodec(serialized)
    library = SentencePieceProcessor(model_proto=serialized)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "a a", "a the"], k=size))
        for size in range(200)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == library.decode(
        library.encode(texts)
    )


def test_viterbi_finds_the_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = ["a", "b", *("".join(rng.choices("ab", k=n)) for n in (2, 2, 3, 3, 4))]
    scores = {piece: -rng.uniform(1, 4) for piece in pieces}

    def iter_path_scores(text):
        if not text:
            yield 0
        for piece in filter(text.startswith, scores):
            yield from (
                scores[piece] + rest for rest in iter_path_scores(text[len(piece) :])
            )

    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randrange(18)))
        path = list(Lattice(scores, is_bpe=False).segment(text))
        assert "".join(path) == text
        assert sum(map(scores.get, path)) == pytest.approx(max(iter_path_scores(text)))


def test_unbounded_stream_is_segmented_incrementally(ours_and_library):
    lattice = ours_and_library[0].lattice
    rng = random.Random(2)
    chars_read = itertools.count()
    stream = (rng.choice("etaoinshr") for _ in chars_read)
    chars_emitted = sum(map(len, itertools.islice(lattice.segment(stream), 5000)))
    assert next(chars_read) - chars_emitted <= 3 * lattice.longest


def test_edge_case_rows_round_trip_with_columns_preserved():
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " two  spaces "),
        (9, "again"),
        (9, "again"),
    ]
    result_df = decode_ids(encode_texts(documents(records), MODEL_PATH), MODEL_PATH)
    assert rows(result_df, "doc_id", *CONFLICTING_COLUMNS) == rows(
        documents(records), "doc_id", *CONFLICTING_COLUMNS
    )
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    for text, ids, decoded in rows(result_df, "text", "ids", "decoded"):
        assert (ids, decoded) == (library.encode(text or ""), text or "")
    assert (
        decode_ids(encode_texts(documents([]), MODEL_PATH), MODEL_PATH).collect() == []
    )


def test_decode_handles_malformed_id_lists():
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    word_id, byte_id = library.piece_to_id(["▁the", "<0xFF>"])
    id_lists = [None, [], [1, word_id, None, word_id, 2], [byte_id], [-1], [10**6]]
    decoded = rows(
        decode_ids(
            make_df("n int, ids array<int>", enumerate(id_lists)), MODEL_PATH
        ).drop("ids")
    )
    assert [text for _, text in decoded] == ["", "", "the the", "\ufffd", " ⁇ ", " ⁇ "]


@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_symbols_are_not_split_and_match_sentencepiece(is_bpe):
    model = ModelProto.FromString(
        Path(MODEL_PATH).read_bytes() if is_bpe else build_unigram_model(True)
    )
    for symbol in USER_DEFINED_SYMBOLS:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    serialized = model.SerializeToString()
    rng = random.Random(3)
    codec = SentencePieceCodec(serialized)
    library = SentencePieceProcessor(model_proto=serialized)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *USER_DEFINED_SYMBOLS, "<", ">"], k=12))
        for _ in range(2000)
    ]
    ids = codec.encode(pa.array(texts))
    expected = library.encode(texts)
    assert set(library.piece_to_id(USER_DEFINED_SYMBOLS)) <= set(
        itertools.chain(*expected)
    )
    for paths in zip(ids.to_pylist(), expected):
        if paths[0] != paths[1]:
            scores, ref_scores = (
                map(codec.lattice.scores.get, library.id_to_piece(p)) for p in paths
            )
            assert not is_bpe and Counter(scores) == Counter(
                ref_scores
            ), "Only exact ties may differ"
    assert codec.decode(ids).cast(pa.string()).to_pylist() == library.decode(expected)


def test_model_with_unused_pieces_is_rejected():
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.pieces[500].type = model.pieces[500].UNUSED
    with pytest.raises(ValueError, match="unused"):
        SentencePieceCodec(model.SerializeToString())


def test_piece_encoding_query_matches_sentencepiece(spark, data_folder):
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    texts = rows(
        run_sql(data_folder, "SELECT doc_id, coalesce(text, '') AS text FROM documents")
    )
    result = rows(
        queries.piece_encoding(spark, data_folder), "doc_id", "ids", "round_trips"
    )
    assert result == [(n, library.encode(text), True) for n, text in texts]
