import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundwright.llm import queries
from fundwright.llm.sentence_pieces import decode_ids
from fundwright.operators.intermediate import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    run_sql,
    with_edge_case_columns,
)
from tests.support import rows


def test_only_clean_distinct_documents_are_encoded(spark, data_folder):
    model_path = queries.get_vocabulary_path(queries.PIECE_VOCABULARY)
    decoded_df = decode_ids(corpus_pipeline.run(spark, data_folder), model_path)
    counts = Counter(rows(decoded_df, "doc_id", "decoded"))
    assert counts.keys() <= set(
        rows(run_sql(data_folder, "SELECT doc_id, text FROM documents"))
    )
    assert len({text for _, text in counts}) == len(counts)
    assert 1 < max(counts.values()) <= queries.MAX_EPOCHS
    bad_ids = rows(
        run_sql(data_folder, "SELECT doc_id FROM labels WHERE toxic = 1 OR quality = 0")
    )
    assert len({(n,) for n, _ in counts} & set(bad_ids)) <= 0.05 * len(bad_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_folder, name, stage
):
    query = """SELECT text FROM documents JOIN labels USING (doc_id)
               WHERE quality = 1 AND toxic = 0 AND length(text) > 900 ORDER BY doc_id LIMIT 1"""
    [(clean_text,)] = rows(run_sql(data_folder, query))
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None),
        (8, generate_prose(random.Random(1), 9000)),
    ]
    df = documents([*edge_cases, (9, clean_text, "Best"), (9, clean_text, "Best")])
    result_df = materialize(stage(spark, df, data_folder))
    expected = {"near_duplicates": 1, "source_mix": 6}.get(name, 2)
    assert result_df.where("doc_id = 9").count() == expected
    if name != "piece_encoding":
        assert result_df.dtypes == df.dtypes and set(rows(result_df)) <= set(rows(df))
    assert stage(spark, documents([]), data_folder).collect() == []


def test_stages_preserve_columns_of_any_name_and_type(spark, data_folder):
    df = with_edge_case_columns(
        queries.read_table(spark, data_folder, "documents").limit(40)
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    filtered_df = df
    for _, stage in filters:
        filtered_df = materialize(stage(spark, filtered_df, data_folder))
        assert filtered_df.dtypes == df.dtypes
    assert (
        encode(spark, filtered_df, data_folder).where("n_tokens > 0").count()
        == filtered_df.count()
        > 0
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_folder, tmp_path, query, label, folds, fold
):
    labels = run_sql(data_folder, "FROM labels").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    labels.loc[held_out, label] = 1 - labels[label]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    without_metadata = run_sql(data_folder, "SELECT doc_id, text FROM documents")
    pq.write_table(without_metadata, tmp_path / "documents.parquet")
    baseline, altered = (
        query(spark, str(folder)).toPandas().set_index("doc_id").sort_index()
        for folder in (data_folder, tmp_path)
    )
    assert list(altered.score) == pytest.approx(list(baseline.score))
    assert list(baseline.held_out[labels.doc_id]) == list(held_out)
