"""Corpus pipeline that filters, deduplicates, mixes and encodes raw documents into token IDs.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose
labelled documents train the two classifiers. All stages but the last return rows of `docs`
unchanged. Every stage handles nulls, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.llm import queries
from fundwright.llm.jaccard_join import drop_near_duplicates
from fundwright.llm.sentence_pieces import encode_texts
from fundwright.llm.words import word_count
from fundwright.operators.intermediate import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the tagger scores as toxic. Null and empty texts are kept."""
    tagger = queries.train_toxicity_tagger(spark, sf_dir)
    return docs.filter(tagger.tag("text").score < queries.TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank texts."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score("text") >= queries.GOOD_SCORE
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate group. Blank texts are not grouped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Texts without words are never sampled."""
    mix, _ = queries.plan_word_mix(docs)
    return mix.select(docs, F.array("source"), word_count("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids` and `n_tokens`. A null text has no token IDs."""
    encoded_df = encode_texts(
        docs, queries.get_vocabulary_path(queries.PIECE_VOCABULARY)
    )
    return encoded_df.selectExpr("doc_id", "ids", "BIGINT(size(ids)) AS n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
