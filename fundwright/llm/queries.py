"""Corpus queries with production settings. Each takes a SparkSession and an input folder.

The folder holds `documents`, `labels`, `embeddings`, `pages` and `benchmark`, as `<name>.parquet`.
Vocabulary files are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.llm.collision_search import nearest_by_inner_product
from fundwright.llm.collocations import mine_collocations
from fundwright.llm.frames import create_small_df
from fundwright.llm.hamming_search import nearest_codes, binary_quantize
from fundwright.llm.jaccard_join import similarity_components
from fundwright.llm.lexical_search import rank_documents
from fundwright.llm.mixing import MixPlan, plan_mix, cyclic_weights
from fundwright.llm.quality import QualityModel, fit_quality
from fundwright.llm.quality_rules import BASE_RULES, fit_cascade
from fundwright.llm.sentence_pieces import encode_and_check
from fundwright.llm.sharding import write_shards
from fundwright.llm.span_labels import infer_spans
from fundwright.llm.token_counts import count_tokens
from fundwright.llm.toxicity import ToxicityTagger, fit_tagger
from fundwright.llm.url_filter import RULE_SCHEMA, apply_url_rules
from fundwright.llm.words import word_count
from fundwright.operators.intermediate import materialize
from fundwright.session import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
# Minimum scores for classifying a document as toxic and as good quality, respectively.
TOXIC_SCORE, GOOD_SCORE = 0.7, 0.3
# Holdout predicates. Labels of matching documents are excluded from training for evaluation.
TOXICITY_HOLDOUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
QUALITY_HOLDOUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARD_BYTES = 32 * 2**20
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def train_toxicity_tagger(spark: SparkSession, folder: str) -> ToxicityTagger:
    """Train the toxicity tagger on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({TOXICITY_HOLDOUT})")
    documents = read_table(spark, folder, "documents")
    return fit_tagger(
        infer_spans(documents, labels.selectExpr("doc_id", "toxic AS label"))
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({QUALITY_HOLDOUT})")
    documents = read_table(spark, folder, "documents")
    return fit_quality(documents, labels.selectExpr("doc_id", "quality AS label"))


def plan_word_mix(documents: DataFrame) -> tuple[MixPlan, DataFrame]:
    """Plan a mix with the corpus word count as its budget. Return the plan and document sizes."""
    sources = F.array(F.col("source").cast("string"))
    size = word_count("text")
    sizes = materialize(
        documents.select("doc_id", sources.alias("sources"), size.alias("size"))
    )
    return (
        plan_mix(sizes, cyclic_weights(*SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS),
        sizes,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and return its toxic spans."""
    tags = train_toxicity_tagger(spark, folder).tag("text").alias("tags")
    documents = read_table(spark, folder, "documents")
    tagged = documents.select("doc_id", tags).select("doc_id", "tags.*")
    return tagged.select(*_prediction_columns(TOXICITY_HOLDOUT, TOXIC_SCORE), "spans")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(documents, get_vocabulary_path(COUNTING_VOCABULARY)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_by_inner_product(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    plan, sizes = plan_word_mix(read_table(spark, folder, "documents"))
    # One row per source. The number of sources was already checked when planning the mix.
    source_totals = create_small_df(
        spark,
        [([source], size, plan.targets[source]) for source, size in plan.sizes.items()],
        "sources array<string>, source_size long, target double",
    )
    sampled = plan.with_draws(sizes, F.col("sources"), F.col("size"))
    return sampled.join(F.broadcast(source_totals), "sources").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(draws) AS taken",
        "size(draws) AS copies",
        "sources[0] AS source",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality."""
    score = train_quality_model(spark, folder).score("text").alias("score")
    scored = read_table(spark, folder, "documents").select("doc_id", score)
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT, GOOD_SCORE))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards, then read back each document's shard and size in bytes."""
    documents = read_table(spark, folder, "documents")
    sharded = write_shards(
        documents, f"{new_scratch_path(spark, 'shards')}/documents", SHARD_BYTES
    )
    return sharded.selectExpr(
        "doc_id", "shard", "BIGINT(nvl(octet_length(text), 0)) AS n_bytes"
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether they decode back to its text."""
    documents = read_table(spark, folder, "documents")
    return encode_and_check(
        documents, get_vocabulary_path(PIECE_VOCABULARY)
    ).selectExpr("doc_id", "ids", "BIGINT(size(ids)) AS n_tokens", "round_trips")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return similarity_components(read_table(spark, folder, "documents")).drop("n_rows")


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest binary codes for every 50th embedding, including its own code."""
    codes = binary_quantize(read_table(spark, folder, "embeddings"))
    return nearest_codes(codes, codes.filter("vec_id % 50 = 0"), k=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL. Pages that match no rule are allowed."""
    rules = create_small_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text measures for every document and flag those that pass all prose rules."""
    documents = read_table(spark, folder, "documents")
    result = (
        fit_cascade(documents, reported=REPORTED_MEASURES).judge("text").alias("judged")
    )
    measures = documents.select("doc_id", result).select("doc_id", "judged.*")
    # The rules are plain arithmetic, so they work on Spark columns as well as NumPy arrays.
    base_failed = reduce(or_, (rule(measures) for rule in BASE_RULES.values()))
    passed = F.col("rejected_by").isNull().alias("kept")
    return measures.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), passed
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_documents(documents, items, k=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    phrases = mine_collocations(read_table(spark, folder, "documents"), language)
    return phrases.withColumnRenamed("group", "lang")


def _prediction_columns(holdout: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        F.expr(holdout).alias("held_out"),
        F.col("score"),
        predicted,
    ]
