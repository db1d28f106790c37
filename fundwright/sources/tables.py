"""Output tables with atomic commits, stored as plain Parquet or CSV files.

Spark's overwrite mode deletes the old files before the new ones exist, and an interrupted append
leaves a partial batch. Each write therefore goes to its own folders and commits by creating a
single empty marker file:

    <root>/[<partition>=<value>/]commit=<id>/part-...
    <root>/_commits/<id>.<mode>.<label>

Readers only see committed folders. A write whose label is already committed is skipped, which makes
job restarts idempotent. Nothing is renamed or deleted. Concurrent writers are not supported.

Streaming jobs grow the commit log indefinitely, so later markers are paginated into numbered
folders under `_pages`, and `_labels` indexes those pages by label. A write then lists only a page
or two, and a read only scans back to the last full overwrite.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fundwright.operators.sequences import latest_per_key
from fundwright.sources.views import define_view

# RFC 4180 quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MARKERS_PER_PAGE = 1000


class _Commit(NamedTuple):
    id: str
    mode: str
    label: str

    @property
    def number(self) -> int:
        return int(self.id.partition("-")[0])


def _page_folder(page: int) -> str:
    return f"_pages/{page}" if page else "_commits"


def _label_folder(label: str) -> str:
    return f"_labels/label-{quote(label, safe='')}"


class Table:
    """A table with an explicit schema, optionally partitioned by the `partition` column.

    With `rebalance`, a shuffle writes each small partition as one file and splits large ones across
    tasks. The shuffle is not worth its cost if there are only a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._format = file_format
        self._options = dict(options or {})
        self._rebalance = rebalance
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path(str(root))).toString()

    def append(
        self, df: DataFrame, label: str = "", partitions: Iterable[object] = ()
    ) -> None:
        """Append rows. The given `partitions` are created even if `df` has no rows for them."""
        self._write(df, "append", label, partitions)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, "replace", label)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object] = (), label: str = ""
    ) -> None:
        """Overwrite the partitions present in `df`, plus any listed in `values`."""
        self._write(df, "partitions", label, values)

    def replace_partition(self, value: object, df: DataFrame | None) -> None:
        """Overwrite one partition with `df`, preserving row order. `None` drops the partition."""
        commit = self._next_commit("partitions", "")
        folder = self._folder(commit, value)
        if df is None:
            self._files.mkdirs(self._path(folder))
        else:
            data_schema = StructType(
                [field for field in self.schema if field.name != self.partition]
            )
            self._writer(df.to(data_schema)).save(folder)
        self._mark(commit)

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered by commit `labels`. Later writes are not visible."""
        return self._scan(self._live_commits(labels)).drop("commit")

    def publish(self, name: str) -> str:
        """Publish this Parquet table as a SQL view and return the view's qualified name.

        The view is persisted in the catalog, for all sessions that share it. Its name is recorded
        under the table root, so any job that writes to the table also refreshes the view.
        """
        if self._format != "parquet" or not all(map(str.isidentifier, name.split("."))):
            raise ValueError(f"A {self._format} table cannot be published as {name!r}")
        name = name if "." in name else f"{self.spark.catalog.currentDatabase()}.{name}"
        define_view(name, self.read(), self.root, self.partition)
        self._create(f"_views/{name}", overwrite=True)
        return name

    def refresh_views(self) -> None:
        """Refresh published views. Skipped writes call this too, in case a crash left one stale."""
        for name in self._names("_views"):
            define_view(name, self.read(), self.root, self.partition)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return any(self._newest_first())

    def has_label(self, label: str) -> bool:
        """Return whether a write with `label` has been committed."""
        return any(
            commit.label == label for commit in self._newest_first(_label_folder(label))
        )

    def labels(self, last: int | None = None) -> list[str]:
        """Return committed labels, oldest first, optionally limited to the `last` N."""
        labels = (commit.label for commit in self._newest_first() if commit.label)
        return list(islice(labels, last))[::-1]

    def partitions(
        self, labels: Iterable[str] | None = None, with_empty: bool = False
    ) -> list[str]:
        """Return current partition values as strings. `with_empty` includes those without files."""
        return sorted(
            value
            for value, folders in self._partition_folders(
                self._live_commits(labels)
            ).items()
            if with_empty
            or any(self._files.listStatus(self._path(folder)) for folder in folders)
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, for a retention job to expire."""
        all_folders = self._matching("*=*/commit=*" if self.partition else "commit=*")
        return sorted(set(all_folders) - set(self._folders(self._live_commits())))

    def _write(
        self, df: DataFrame, mode: str, label: str, values: Iterable[object] = ()
    ) -> None:
        if label and self.has_label(label):
            self.refresh_views()
            return
        commit = self._next_commit(mode, label)
        output_df = df.to(self.schema)
        if self.partition is None:
            self._writer(output_df).save(self._folder(commit))
        else:
            if self._rebalance:
                output_df = output_df.hint("rebalance", self.partition)
            output_df = output_df.withColumn("commit", F.lit(commit.id))
            self._writer(output_df).mode("append").partitionBy(
                self.partition, "commit"
            ).save(self.root)
        for value in values:
            self._files.mkdirs(self._path(self._folder(commit, value)))
        self._mark(commit)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self._format).options(**self._options)

    def _folder(self, commit: _Commit, value: object = None) -> str:
        partition = (
            f"{self.partition}={quote(str(value), safe='')}/" if self.partition else ""
        )
        return f"{self.root}/{partition}commit={commit.id}"

    def _next_commit(self, mode: str, label: str) -> _Commit:
        last_number = next((commit.number for commit in self._newest_first()), 0)
        # The random suffix prevents a retry from reusing the folders of a failed attempt.
        return _Commit(f"{last_number + 1:08d}-{uuid.uuid4().hex[:12]}", mode, label)

    def _mark(self, commit: _Commit) -> None:
        page = commit.number // MARKERS_PER_PAGE
        if page and commit.label:
            self._create(f"{_label_folder(commit.label)}/{page}", overwrite=True)
        marker_name = f"{commit.id}.{commit.mode}.{quote(commit.label, safe='')}"
        self._create(f"{_page_folder(page)}/{marker_name}", overwrite=False)
        self.refresh_views()

    def _create(self, relative_path: str, overwrite: bool) -> None:
        self._files.create(
            self._path(f"{self.root}/{relative_path}"), overwrite
        ).close()

    def _newest_first(self, index_folder: str = "_pages") -> Iterator[_Commit]:
        """Yield commits newest first, lazily listing the pages in `index_folder`, then page 0."""
        for page in sorted((0, *map(int, self._names(index_folder))), reverse=True):
            for marker_name in sorted(self._names(_page_folder(page)), reverse=True):
                commit_id, mode, label = marker_name.split(".", 2)
                yield _Commit(commit_id, mode, unquote(label))

    def _live_commits(self, labels: Iterable[str] | None = None) -> list[_Commit]:
        label_filter = None if labels is None else set(labels)
        live_commits = []
        for commit in self._newest_first():
            if label_filter is None or commit.label in label_filter:
                live_commits.append(commit)
            if commit.mode == "replace":
                break
        return live_commits[::-1]

    def _names(self, folder: str) -> list[str]:
        return [path.rpartition("/")[2] for path in self._matching(f"{folder}/*")]

    def _matching(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(f"{self.root}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as one string, since Py4J calls are slow. Newlines in paths are escaped.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")

    def _partition_folders(self, commits: Sequence[_Commit]) -> dict[str, list[str]]:
        folders_by_commit = defaultdict(list)
        for folder in self._matching(f"{self.partition}=*/commit=*"):
            value, commit_id = (
                part.partition("=")[2] for part in folder.split("/")[-2:]
            )
            folders_by_commit[commit_id].append((unquote(value), folder))
        folders_by_partition = defaultdict(list)
        for commit in commits:
            for value, folder in folders_by_commit[commit.id]:
                if commit.mode != "append":
                    folders_by_partition[value].clear()
                folders_by_partition[value].append(folder)
        return folders_by_partition

    def _folders(self, commits: Sequence[_Commit]) -> list[str]:
        if self.partition is None:
            return [self._folder(commit) for commit in commits]
        return [
            folder
            for group in self._partition_folders(commits).values()
            for folder in group
        ]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = self._folders(commits)
        schema = StructType([*self.schema, StructField("commit", StringType())])
        reader = (
            self.spark.read.schema(schema).format(self._format).options(**self._options)
        )
        if self._format == "csv":
            # A non-default nullValue makes quoted empty fields read as empty strings, not nulls.
            reader = reader.option("nullValue", "\0")
        if folders:
            reader = reader.option("basePath", self.root)
        return reader.load(folders).to(schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, suited to small upserts.

    An upsert writes only the changed rows, which supersede older rows at read time. Once more than
    `max_pending` upserts accumulate, the table is compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        max_pending: int = 16,
    ) -> None:
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self._max_pending = max_pending

    def upsert(self, updates_df: DataFrame, label: str = "") -> None:
        """Insert or update rows from `updates_df`, which must have unique keys."""
        self.append(updates_df, label)
        if len(self._live_commits()) - 1 > self._max_pending:
            self.replace(self.read())

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Return the latest row for each key."""
        commits = self._live_commits(labels)
        df = self._scan(commits[:1])
        if len(commits) > 1:
            updates_df = latest_per_key(self._scan(commits[1:]), self.keys, ["commit"])
            df = df.join(updates_df, self.keys, "left_anti").unionByName(updates_df)
        return df.to(self.schema)
