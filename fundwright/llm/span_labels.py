"""Infer token-level toxicity labels from document-level labels.

A toxic document must contain at least one toxic token. The best candidates are tokens that match a
cue: a word or prefix significantly more frequent in toxic documents than in clean ones. Annotators
miss some toxic documents, so cue precision is estimated jointly with the cues.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import to_list_array, offsets_to_row_indices
from fundwright.llm.frames import create_small_df
from fundwright.llm.toxicity import SPANS_SCHEMA, TokenFeatures
from fundwright.llm.words import hash_words, shingle_sets
from fundwright.llm.workers import map_texts
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize

# Reserve up to 1/N of the sample for toxic documents, regardless of class imbalance.
TOXIC_ONE_IN = 4
# Shingle size in words. A text is a near-duplicate if most of its shingles occur in earlier texts.
SHINGLE_WORDS = 3


def infer_spans(
    documents: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> DataFrame:
    """Build a training sample of `text` and inferred toxic `spans` for `fit_tagger`.

    `labels` maps `doc_id` to a `label` of 1 (toxic) or 0 (clean). Other values and null ids are
    ignored, and an id with both labels is treated as toxic. Duplicate rows and exact or
    near-duplicate texts count once, since their benign words would otherwise be mistaken for cues.
    Other columns are ignored. Documents whose cues contradict their label are dropped, and empty
    inputs produce no rows.

    Args:
        max_documents: Maximum sample size. Each class is sampled by hash; texts are not truncated.
    """
    sample = _deduplicate_sample(
        _sample_labelled_documents(documents, labels, max_documents)
    )
    cues = _find_cues(sample)

    def tag_cues(texts: pa.Array) -> pa.Array:
        tokens = TokenFeatures.of(texts)
        result = tokens.findings(
            (tokens.numbered(cues) >= 0).any(axis=0).astype(np.float64)
        )
        fields = {"spans": result.spans(), "words": result.distinct_words()}
        return pa.record_batch(fields).to_struct_array()

    cue_matches = map_texts(
        "text", tag_cues, f"spans {SPANS_SCHEMA}, words long"
    ).alias("marks")
    tagged = materialize(sample.select("text", "label", cue_matches))
    toxic = tagged.filter("label = 1 AND marks.words > 0")
    # A clean document with as many cue words as the median toxic one may be mislabelled.
    cue_threshold = toxic.selectExpr("greatest(median(marks.words), 2)").first()[0]
    clean = tagged.filter(f"label = 0 AND marks.words < {cue_threshold}")
    return toxic.select("text", "marks.spans").union(clean.select("text", F.lit(None)))


def is_cue(toxic: np.ndarray, clean: np.ndarray, n_features: np.ndarray) -> np.ndarray:
    """Return a mask of the (`toxic`, `clean`) occurrence counts that indicate a cue.

    `n_features` is the number of features with each pair of counts. A cue's likelihood ratio must
    exceed a threshold corrected for multiple testing. The ratio depends on cue precision (the
    fraction of occurrences that are toxic), so the two are updated alternately until convergence.
    """
    total = toxic + clean
    if not (toxic.any() and clean.any()):
        return np.zeros(len(total), bool)
    prior = n_features @ toxic / (n_features @ total)
    # By Zipf's law, about 1/n^2 of all features occur n times.
    threshold = np.log(np.maximum(n_features.sum() / total**2, np.e))
    precision, seen = 1 - (1 - prior) / 10, set()
    while True:
        llr = toxic * np.log(precision / prior) + clean * np.log(
            (1 - precision) / (1 - prior)
        )
        selected = llr > threshold
        if not selected.any() or selected.tobytes() in seen:
            return selected
        seen.add(selected.tobytes())
        precision = np.average(
            (toxic + prior) / (total + 1), weights=n_features * selected
        )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for a stratified sample of up to `max_documents` rows."""
    valid_labels = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL")
    doc_labels = materialize(
        aggregate(valid_labels, ["doc_id"], label="INT(max(label))")
    )
    n_toxic, n_clean = doc_labels.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    n_toxic = min(n_toxic, max(max_documents // TOXIC_ONE_IN, max_documents - n_clean))

    def sample_class(label: int, n: int) -> DataFrame:
        return (
            doc_labels.filter(f"label = {label}")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(n)
        )

    sampled_labels = sample_class(1, n_toxic).union(
        sample_class(0, max_documents - n_toxic)
    )
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    return materialize(aggregate(labelled, ["doc_id", "label"], text="min(text)"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep documents whose shingles are mostly new within their label, in `doc_id` order."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(*shingle_sets(*hash_words(texts), SHINGLE_WORDS))

    shingled = sample.select(
        "doc_id",
        "label",
        map_texts("text", extract_shingles, "array<long>").alias("own"),
    )
    with_size = materialize(shingled.selectExpr("*", "size(own) AS shingles"))
    exploded = with_size.selectExpr("doc_id", "label", "explode(own) AS shingle")
    first_seen_counts = (
        aggregate(exploded, ["label", "shingle"], doc_id="min(doc_id)")
        .groupBy("doc_id")
        .count()
    )
    # Both broadcasts have at most one row per sampled document.
    deduped = with_size.join(F.broadcast(first_seen_counts), "doc_id").filter(
        "2 * count > shingles"
    )
    return sample.join(
        F.broadcast(materialize(deduped.select("doc_id"))), "doc_id", "left_semi"
    )


def _find_cues(sample: DataFrame) -> np.ndarray:
    def extract_distinct_word_features(texts: pa.Array) -> pa.Array:
        tokens = TokenFeatures.of(texts)
        offsets = tokens.words.bounds
        first_indices = np.sort(
            np.unique(
                tokens.features[0] + offsets_to_row_indices(offsets), return_index=True
            )[1]
        )
        features = tokens.features.T[first_indices]
        return to_list_array(
            features.ravel(),
            np.searchsorted(first_indices, offsets) * features.shape[1],
        )

    feature_col = F.explode(
        map_texts("text", extract_distinct_word_features, "array<long>")
    ).alias("feature")
    exploded = sample.select("label", feature_col)
    counts = materialize(
        aggregate(exploded, ["feature"], toxic="sum(label)", clean="sum(1 - label)")
    )
    histogram = np.array(
        counts.groupBy("toxic", "clean").count().collect(), np.int64
    ).reshape(-1, 3)
    cue_counts = list(map(tuple, histogram[is_cue(*histogram.T), :2].tolist()))
    cue_counts_df = F.broadcast(
        create_small_df(sample.sparkSession, cue_counts, "toxic long, clean long")
    )
    return (
        counts.join(cue_counts_df, ["toxic", "clean"])
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )
