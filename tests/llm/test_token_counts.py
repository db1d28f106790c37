import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from fundwright.llm import queries
from fundwright.llm.chunk_encoder import chunk_encoder
from fundwright.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql
from tests.support import in_order, rows

BYTE_LEVEL_VOCABULARY_PATH = queries.get_vocabulary_path(queries.COUNTING_VOCABULARY)
# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'ll",
    "'",
    "l",
    "word",
    "12",
    "<|endoftext|>",
    "<|",
    "!",
    "é",
]
EDGE_CASE_FRAGMENTS += ["e\u0301", "漢", "🙂", "İ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_LEVEL_VOCABULARY_PATH)


def count_tokens_reference(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "vocabulary", [queries.COUNTING_VOCABULARY, "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(vocabulary):
    path = queries.get_vocabulary_path(vocabulary)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(600)))
        for _ in range(150)
    ]
    result = rows(
        count_tokens(documents(enumerate(texts)), path, 61, 50).drop("n_bytes")
    )
    tokenizer = Tokenizer.from_file(path)
    assert [n for _, n, _ in result] == [
        count_tokens_reference(tokenizer, text) for text in texts
    ]
    assert max(n_chunks for *_, n_chunks in result) > 15


def test_overlaps_widen_only_at_unresolved_chunk_boundaries(library):
    prose = generate_prose(random.Random(2), 60)
    texts = [
        prose,
        f"{prose[:900]}{'ab' * 150} {prose[:2000]}",
        "xyz" * 900,
        " " * 2000,
    ]
    result = rows(
        count_tokens(
            documents(enumerate(texts)), BYTE_LEVEL_VOCABULARY_PATH, 100, 64
        ).drop("n_bytes")
    )
    assert [n for _, n, _ in result] == [
        count_tokens_reference(library, text) for text in texts
    ]
    chunk_counts = [count for *_, count in result]
    assert chunk_counts[0] >= len(prose) // 100 and chunk_counts[2:] == [1, 1]
    # The 300-letter word eliminates three chunk boundaries; all others are preserved.
    assert chunk_counts[1] == len(range(0, len(texts[1]) - 64, 100)) - 3


def test_boundary_is_revalidated_when_previous_chunk_is_widened(tmp_path):
    # Digits split into groups of three, so misaligned chunks agree with each other but are wrong.
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_VOCABULARY_PATH)
    digit_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}|\D+"), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([digit_splitter, byte_level])
    tokenizer.save(path := str(tmp_path / "threes.json"))
    digits = "".join(random.Random(4).choices("0123456789", k=1500))
    text = f"x{digits}{' 12 apples' * 600}"
    result = rows(
        count_tokens(documents([(None, text)] * 2), path, 90, 60).drop("n_bytes")
    )
    assert [n for _, n, _ in result] == [count_tokens_reference(tokenizer, text)] * 2
    assert result[0][2] == len(range(0, len(text) - 60, 90)) - (1 + 4 + 16)


def test_edge_case_and_duplicate_rows_are_counted_independently(library):
    long_text = generate_prose(random.Random(3), 2500)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[9:]),
        (None, long_text),
    ]
    records += [(None, "b" * 40_000), (21, "twice"), (21, "twice")]
    expected = [
        (n, len((text or "").encode()), count_tokens_reference(library, text))
        for n, text in records
    ]
    counts_df = count_tokens(documents(records), BYTE_LEVEL_VOCABULARY_PATH)
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == in_order(expected)
    assert rows(count_tokens(documents([]), BYTE_LEVEL_VOCABULARY_PATH)) == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_counts(library, texts):
    encoder = chunk_encoder(
        Path(BYTE_LEVEL_VOCABULARY_PATH).read_text(encoding="utf-8")
    )
    assert encoder.counts(pa.array(texts)).tolist() == [
        count_tokens_reference(library, t) for t in texts
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, data_folder, library):
    texts = rows(run_sql(data_folder, "SELECT doc_id, text FROM documents"))
    counts = [(n, count_tokens_reference(library, text)) for n, text in texts]
    result = rows(
        queries.token_counts(spark, data_folder), "doc_id", "n_tokens", "over_limit"
    )
    assert result == [(n, count, count > 1024) for n, count in counts]
