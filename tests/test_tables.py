import zipfile
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fundwright.session import new_scratch_path, distribute_library
from fundwright.sources.buckets import BucketedTable
from fundwright.sources.retries import Retries
from fundwright.sources.tables import KeyedTable, Table
from tests.support import make_df, rows, stopping_before_commit

SCHEMA = "part string, n int"


def some(*records):
    return make_df(SCHEMA, records)


def test_labeled_append_is_idempotent_and_uncommitted_writes_are_invisible(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "facts", SCHEMA)
    assert rows(table.read()) == [] and not table.exists()
    with stopping_before_commit("facts"):
        table.append(some(("lost", 0)), "a.b/c")
    assert rows(table.read()) == []
    for _ in range(2):
        table.append(some(("kept", 1)), "a.b/c")
    assert rows(table.read()) == [("kept", 1)]
    assert table.labels() == ["a.b/c"] and len(table.unused_folders()) == 1


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(some(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("part", "n + 1 AS n"))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])


def test_partitions_are_replaced_and_dropped_independently(spark, tmp_path):
    special_char_partition = "x/y z=%41:*"
    table = Table(spark, tmp_path, SCHEMA, partition="part")
    table.append(
        some(
            ("007", 1),
            (special_char_partition, 2),
            (None, 3),
            ("emptied", 4),
            ("dropped", 5),
        )
    )
    table.replace_partitions(some(("007", 6)), ["emptied"])
    table.replace_partition(special_char_partition, some(("ignored", 7)))
    table.replace_partition("dropped", None)
    assert rows(table.read()) == [(None, 3), ("007", 6), (special_char_partition, 7)]
    assert (
        special_char_partition in table.partitions()
        and "dropped" not in table.partitions()
    )
    assert "dropped" in table.partitions(with_empty=True)
    assert len(table.unused_folders()) == 4


@pytest.mark.parametrize("partition", [None, "part"])
def test_published_view_returns_current_rows_once_across_sessions(
    spark, tmp_path, partition
):
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS dashboards LOCATION '{tmp_path / 'catalog'}'"
    )
    table = Table(spark, tmp_path / "facts", SCHEMA, partition)
    reader_session = spark.newSession()
    for view_name in ("facts", "dashboards.facts"):
        table.publish(view_name)

    def assert_view_rows(*expected):
        assert rows(spark.sql("SELECT * FROM facts")) == list(expected)
        assert rows(reader_session.sql("SELECT * FROM dashboards.facts")) == list(
            expected
        )

    assert_view_rows()
    other_writer = Table(spark, tmp_path / "facts", SCHEMA, partition)
    special_char_row = ("x/y z=%41+,{}é", 2)
    for _ in range(2):
        other_writer.replace(some((None, 1), special_char_row))
        assert_view_rows((None, 1), special_char_row)
    with stopping_before_commit("facts"):
        table.append(some(("lost", 3)))
    table.append(some(("a", 4)))
    assert_view_rows((None, 1), ("a", 4), special_char_row)


def test_upserts_replace_older_rows_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["part"], max_pending=2)
    expected = {}
    for version, keys in enumerate(["ab", "bc", "c", "ad", "b"]):
        table.upsert(some(*((key, version) for key in keys)))
        expected.update(dict.fromkeys(keys, version))
        assert rows(table.read()) == sorted(expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 4


def test_buckets_can_be_emptied_and_bucket_count_scales_with_table_size(
    spark, tmp_path
):
    table = BucketedTable(spark, tmp_path, SCHEMA, "n", bucket_bytes=2000)
    table.append(some(("gone", 1), ("null key", None)))
    table.update(
        make_df("n bigint", [(1,)]), lambda bucket_df: bucket_df.filter("n IS NULL")
    )
    assert rows(table.read()) == [("null key", None)]

    table.append(
        spark.range(2, 2500).selectExpr("md5(STRING(id)) AS part", "INT(id) AS n")
    )
    for expect_rebucketing in (True, False):
        existing_files = set(table.read().inputFiles())
        table.update(
            some(("new", 7)), lambda bucket_df: bucket_df.union(some(("new", 7)))
        )
        new_files = set(table.read().inputFiles()) - existing_files
        assert len(new_files) > 32 if expect_rebucketing else len(new_files) == 1
    assert table.read().count() == 2501


def test_commit_history_is_retained_without_listing_old_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fundwright.sources.tables.MARKERS_PER_PAGE", 2)
    table = Table(spark, tmp_path / "facts", SCHEMA)
    labels = [f"../{n}*" for n in range(9)]
    for n, label in enumerate(labels[:8]):
        table.replace(some(("old", n)), label)
    with stopping_before_commit("facts"):
        table.append(some(("lost", 0)), labels[8])
    for label in labels:
        table.append(some(("new", 8)), label)
    assert rows(table.read()) == [("new", 8), ("old", 7)] and table.labels() == labels

    list_names, listed_dirs = table._names, []
    monkeypatch.setattr(
        table,
        "_names",
        lambda directory: listed_dirs.append(directory) or list_names(directory),
    )
    table.append(some(("newest", 9)), "newest")
    assert table.read().count() == 3
    assert {
        directory for directory in listed_dirs if directory.startswith("_pages/")
    } == {"_pages/4", "_pages/5"}


def test_indexed_but_uncommitted_label_can_be_reused(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fundwright.sources.tables.MARKERS_PER_PAGE", 1)
    table = Table(spark, tmp_path, SCHEMA)
    table._create("_labels/label-first/1", overwrite=False)
    assert not (table.exists() or table.has_label("first"))
    table.append(some(("a", 1)), "first")
    assert table.has_label("first") and rows(table.read()) == [("a", 1)]


def test_retry_policy_limits_attempts_and_skips_non_retryable_errors(spark):
    calls = []

    def raise_storage_error():
        calls.append("storage")
        raise OSError("storage is away")

    def divide_by_zero():
        calls.append("data")
        spark.sql("SELECT 1 / 0").collect()

    for action, message in (
        (raise_storage_error, "storage is away"),
        (divide_by_zero, "DIVIDE_BY_ZERO"),
    ):
        with pytest.raises(Exception, match=message):
            Retries(attempts=3, wait_seconds=0).run(action)
    assert calls == ["storage"] * 3 + ["data"]


def test_library_is_distributed_to_executors_as_importable_zip(spark):
    distribute_library(spark)
    [archive_uri] = spark.sparkContext.listFiles
    with zipfile.ZipFile(urlparse(archive_uri).path) as archive:
        assert "fundwright/sources/files.py" in archive.namelist()


def test_scratch_path_requires_shared_storage_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")
