"""Tests for peak memory usage on a single very long text, relative to its size."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fundwright.llm import queries
from fundwright.llm.chain_crf import ChainCrf
from fundwright.llm.sentence_pieces import SentencePieceCodec
from fundwright.llm.text_measures import TextMeasures
from fundwright.llm.text_statistics import transformed_statistics
from fundwright.llm.toxicity import TokenFeatures, ToxicityTagger
from fundwright.llm.words import hash_words, shingle_sets
from tests.llm.corpus import generate_prose


def tag(text):
    crf = ChainCrf(np.array([20.0]), np.array([-10.0, -10.0]))
    tagger = ToxicityTagger(TokenFeatures.of(pa.array(["zorp"])).features[0], crf)
    assert sum(len(spans.starts) for spans in tagger.find(text)) == 1


def there_and_back(text):
    codec = SentencePieceCodec(
        Path(queries.get_vocabulary_path(queries.PIECE_VOCABULARY)).read_bytes()
    )
    assert codec.decode(codec.encode(text)).equals(text.cast(pa.binary()))


@pytest.mark.parametrize(
    "work",
    [
        tag,
        there_and_back,
        transformed_statistics,
        lambda text: shingle_sets(*hash_words(text), 5),
        lambda text: TextMeasures(text).n_repeat_words,
    ],
)
def test_peak_memory_is_under_nine_times_text_size(work):
    text = pa.array([generate_prose(random.Random(1), 500) * 1000 + "zorp"])
    tracemalloc.start()
    try:
        work(text)
        assert tracemalloc.get_traced_memory()[1] < 9 * text.nbytes
    finally:
        tracemalloc.stop()


def test_statistics_are_independent_of_chunk_boundaries(monkeypatch):
    rng = random.Random(2)
    texts = pa.array(
        [generate_prose(rng, num_sentences) * 2 for num_sentences in range(12)]
    )
    expected = transformed_statistics(texts)
    monkeypatch.setattr("fundwright.llm.workers.SLICE_BYTES", 20)
    assert transformed_statistics(texts) == pytest.approx(expected)
