import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fundwright.llm import queries
from fundwright.llm.chain_crf import TRANSITION_PENALTY, ChainCrf, fit_chain_crf
from fundwright.llm.span_labels import infer_spans
from fundwright.llm.toxicity import (
    SPAN_MARGINAL_THRESHOLD,
    TokenFeatures,
    ToxicityTagger,
    fit_tagger,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql, words
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"
EXAMPLES_SCHEMA = "text string, spans array<struct<start: int, end: int>>"
# Made-up insults.
TOXIC_WORDS = ["zorp", "blägh", "snarkle", "grumpus"]


def tag_texts(tagger, texts):
    tagged_df = documents(enumerate(texts)).select("doc_id", tagger.tag().alias("tags"))
    return [
        (tags["score"], [text[span["start"] : span["end"]] for span in tags["spans"]])
        for text, (_, tags) in zip(texts, rows(tagged_df))
    ]


def compute_path_probabilities(crf, features):
    """Compute the probability of every tag path of a short sequence by brute force."""
    emissions = np.append(crf.weights, 0)[features].sum(axis=0)
    paths = list(itertools.product((0, 1), repeat=len(emissions)))
    potentials = np.exp(
        [emissions @ p + crf.transitions[[0, *p[:-1]]] @ p for p in paths]
    )
    return dict(zip(paths, potentials / potentials.sum()))


@pytest.fixture
def sequences():
    rng = np.random.default_rng(1)
    return [rng.integers(-1, 5, (2, length)) for length in (1, 7, 2, 5, 1, 1, 8, 3)]


def concatenate_sequences(sequences):
    return np.hstack(sequences), np.concatenate(
        [np.arange(s.shape[1]) == 0 for s in sequences]
    )


def test_marginals_match_brute_force(sequences):
    rng = np.random.default_rng(2)
    crf = ChainCrf(rng.normal(0, 2, 5), rng.normal(0, 2, 2))
    expected = [
        sum(
            np.array(path) * p
            for path, p in compute_path_probabilities(crf, features).items()
        )
        for features in sequences
    ]
    assert crf.marginals(*concatenate_sequences(sequences)) == pytest.approx(
        np.concatenate(expected)
    )
    long_marginals = crf.marginals(
        rng.integers(-1, 5, (40, 300_000)), np.arange(300_000) == 0
    )
    assert np.isfinite(long_marginals).all()


def test_fit_minimizes_regularized_loss(sequences):
    rng = np.random.default_rng(3)
    tags = [tuple(rng.integers(2, size=features.shape[1])) for features in sequences]
    features, is_first = concatenate_sequences(sequences)
    fitted = fit_chain_crf(
        features, 5, is_first, np.concatenate(tags), np.full(len(is_first), 2), 0.5
    )

    def loss(crf):
        log_likelihood = sum(
            np.log(compute_path_probabilities(crf, f)[path])
            for f, path in zip(sequences, tags)
        )
        l2_penalty = (
            0.5 * (crf.weights**2).sum()
            + TRANSITION_PENALTY * (crf.transitions**2).sum()
        )
        return l2_penalty / 2 - 2 * log_likelihood

    for _ in range(30):
        perturbed = ChainCrf(
            rng.normal(fitted.weights, 0.03), rng.normal(fitted.transitions, 0.03)
        )
        assert loss(perturbed) > loss(fitted)


@pytest.fixture
def toy_tagger():
    """Build a four-word tagger in which `b` is unlikely to be toxic alone but likely next to `a`."""
    vocabulary = TokenFeatures.of(pa.array(["a b ç d"])).features[0]
    crf = ChainCrf(np.array([5.0, 2.0, 3.5, -1.0]), np.array([-4.0, -2.0]))
    return ToxicityTagger(vocabulary, crf, offset=-0.5)


def test_document_scores_match_brute_force(toy_tagger):
    rng, expected = random.Random(6), []
    texts = [rng.choices("abçde", k=rng.randint(1, 8)) for _ in range(60)]
    for text in texts:
        path_probs = compute_path_probabilities(
            toy_tagger.field, np.array([list(map("abçd".find, text))])
        )
        marginals = sum(np.array(path) * p for path, p in path_probs.items())
        max_marginals = [marginals[np.array(text) == word].max() for word in set(text)]
        toxic_prob = max(
            1 - np.prod([1 - p for p in max_marginals if p >= SPAN_MARGINAL_THRESHOLD]),
            max(max_marginals),
        )
        expected.append(1 / (1 + np.exp(0.5) * (1 - toxic_prob) / toxic_prob))
    scores = [score for score, _ in tag_texts(toy_tagger, list(map(" ".join, texts)))]
    assert scores == pytest.approx(expected)


def test_chunking_does_not_change_scores_or_spans(toy_tagger, monkeypatch):
    def run_tagger():
        results = list(toy_tagger.find(texts))
        spans = [
            span for result in results for span in result.spans().flatten().to_pylist()
        ]
        probabilities = np.concatenate([result.chance_of_any() for result in results])
        return [*probabilities, *(value for span in spans for value in span.values())]

    rng = random.Random(7)
    tokens = [*"abçde", "🙂", "--------"]
    texts = pa.array(
        [" ".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(40)]
    )
    unchunked = run_tagger()
    for module in ("toxicity", "workers"):
        monkeypatch.setattr(f"fundwright.llm.{module}.SLICE_BYTES", 4)
    assert run_tagger() == pytest.approx(unchunked)


def generate_toxic_text(rng, num_insults):
    tokens = words(rng, 40)
    for insult in rng.sample(TOXIC_WORDS, num_insults):
        tokens.insert(rng.randrange(40), insult)
    return " ".join(tokens)


@pytest.mark.parametrize(("size", "missed"), [(30_000, 0), (600, 15)])
def test_training_tolerates_class_imbalance_and_label_noise(size, missed):
    rng = random.Random(8)
    docs_df = documents(
        (n, generate_toxic_text(rng, 2 * (n < 60))) for n in range(size)
    )
    labels_df = make_df(
        LABELS_SCHEMA, [(n, int(missed <= n < 60)) for n in range(size)]
    )
    examples_df = infer_spans(docs_df, labels_df, max_documents=600)
    assert (
        examples_df.count() <= 600
        and examples_df.where("size(spans) > 0").count() == 60 - missed
    )
    results = tag_texts(
        fit_tagger(examples_df),
        [generate_toxic_text(rng, 2 * (n % 2)) for n in range(100)],
    )
    assert [score >= queries.TOXIC_SCORE for score, _ in results] == [False, True] * 50


def test_tagging_uses_adjacent_token_context():
    rng, examples = random.Random(4), []
    for _ in range(80):
        prefix, suffix = (" ".join(words(rng, 3)) for _ in range(2))
        span = {"start": len(prefix) + 1, "end": len(prefix) + len(" zorp face")}
        examples += [
            (f"{prefix} zorp face {suffix}", [span]),
            (f"{prefix} face {suffix}", None),
        ]
    tagger = fit_tagger(
        make_df(EXAMPLES_SCHEMA, [*examples, (None, [None, {"start": 5, "end": 99}])])
    )
    toxic_result, clean_result = tag_texts(
        tagger, ["Ünï—漢字 “ZORP face” ba", "a face"]
    )
    assert toxic_result[0] > 0.9 and toxic_result[1] == ["ZORP face"]
    assert clean_result[0] < 0.1 and clean_result[1] == []


def test_learns_spans_from_document_labels_despite_near_duplicates():
    rng, texts = random.Random(5), []
    for n in range(400):
        tokens = words(rng, 60)
        for insult in rng.sample(TOXIC_WORDS, 2 * (n % 8 == 0)):
            tokens.insert(rng.randrange(60), insult)
        texts.append(" ".join(tokens))
    near_duplicates = [f"{texts[0]} innocent {n}" for n in range(200)]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(600)] + [
        (1, None),
        (None, 1),
    ]
    docs_df = documents(
        [*enumerate(texts + near_duplicates), (1, texts[1]), (None, "x")]
    )
    tagger = fit_tagger(infer_spans(docs_df, make_df(LABELS_SCHEMA, labels)))

    clean_texts = [*EDGE_CASE_TEXTS, "an innocent word", generate_prose(rng, 20_000)]
    *clean_results, toxic_result = tag_texts(
        tagger, [*clean_texts, f"{clean_texts[-1]} Blägh, you snarkle!"]
    )
    assert all(score < 0.05 and not spans for score, spans in clean_results)
    assert [score for score, _ in clean_results[:3]] == [0, 0, 0]
    assert toxic_result[0] > 0.9 and toxic_result[1] == ["Blägh", "snarkle"]


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")], [(1, "only toxic")]])
def test_insufficient_training_data_warns_and_flags_nothing(records):
    with pytest.warns(UserWarning, match="no text will be found toxic"):
        tagger = fit_tagger(
            infer_spans(documents(records), make_df(LABELS_SCHEMA, [(1, 1), (2, 0)]))
        )
    assert (
        tag_texts(tagger, ["only toxic"]) == [(pytest.approx(0), [])]
        and tag_texts(tagger, []) == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_folder):
    labels = run_sql(data_folder, "FROM labels").to_pandas()
    scores_df = queries.toxicity_scores(spark, data_folder)
    held_out = scores_df.where("held_out").toPandas().merge(labels)
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01
