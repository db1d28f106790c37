import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwright.llm.words import Words, hash_words, shingle_sets, word_count
from fundwright.llm.workers import SLICE_BYTES, map_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import rows


def build_shingles_reference(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    } - {()}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbéÉ\x00 \n\u00a0", max_size=60), max_size=6), st.integers(1, 5)
)
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashes, offsets = shingle_sets(
        *hash_words(pa.array(["cut off", *texts])[1:]), width
    )
    hashed = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    reference = [build_shingles_reference(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference))
    for actual, expected in zip(hashed, reference):
        assert [len(actual & other) for other in hashed] == [
            len(expected & other) for other in reference
        ]


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        "x" * n for n in range(1, 42)
    ]
    assert len(set(Words.split(pa.array(variants)).hashes())) == len(variants)


def test_splits_words_on_ascii_whitespace_only():
    counts_df = documents(enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count("text").alias("n")
    )
    assert [n for _, n in rows(counts_df)] == [0, 0, 0, 1, 1, 3, 1]


def test_batch_slicing_preserves_texts_and_row_order():
    sizes = [3, 2 * SLICE_BYTES, 0, SLICE_BYTES - 1, 5]
    docs_df = documents((n, "a" * size) for n, size in enumerate(sizes)).coalesce(1)
    length_col = map_texts(
        "text", lambda texts: pa.array(map(len, texts.to_pylist())), "long"
    )
    assert rows(docs_df.select("doc_id", length_col.alias("n"))) == list(
        enumerate(sizes)
    )
