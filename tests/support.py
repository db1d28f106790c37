"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.sources.schemas import SCHEMAS
from fundwright.sources.tables import Table
from fundwright.sources.warehouse import Warehouse

# Force small inputs through the large-table code paths: shuffling, salting and splitting.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, records: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build a table for a DDL schema or table name. Dates, timestamps and decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
        for r in records
    ]
    typed_rows = [
        {k: _cast_value(v, arrow_schema.field(k).type) for k, v in record.items()}
        for record in row_dicts
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def make_df(schema: str, records: Iterable[Mapping | Sequence] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, records))


def write_warehouse(folder: Path, **tables: Iterable[Mapping | Sequence]) -> Warehouse:
    """Write a Parquet warehouse with the given rows, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return Warehouse(SparkSession.active(), str(folder))


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement on the tables of a warehouse folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return in_order(
        zip(
            *(
                _get_column_values(arrow_table, name)
                for name in columns or arrow_table.column_names
            )
        )
    )


def in_order(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right)
    assert_rows_close(rows(left), rows(right))


def assert_rows_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@contextmanager
def configured(settings: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_settings = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every query executed in the block, including writes."""
    spark, plans = SparkSession.active(), []

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    baseline_id = next(
        (run.executionId() for run in iter_executions_newest_first()), -1
    )
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    new_executions = takewhile(
        lambda run: run.executionId() > baseline_id, iter_executions_newest_first()
    )
    plans += [run.physicalPlanDescription() for run in new_executions]


def count_rows_written(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including files no longer in use."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_before_commit(table: str) -> Iterator[None]:
    """Inject a crash between writing and committing a table's files; expect the block to raise it."""
    original_mark = Table._mark

    def mark_or_crash(self: Table, commit: object) -> None:
        if self.root.endswith(f"/{table}"):
            raise SimulatedCrash(table)
        original_mark(self, commit)

    with patch.object(Table, "_mark", mark_or_crash), pytest.raises(SimulatedCrash):
        yield


def make_entity(
    entity_id: int, kind: str, key: str | None = None, **fields: object
) -> dict:
    return (
        dict(db_name="warehouse", entity_id=entity_id, kind=kind, natural_key=key)
        | fields
    )


def make_link(link_id: int, kind: str, **fields: object) -> dict:
    return (
        dict(link_id=link_id, kind=kind, start_date=OPEN_START, end_date=OPEN_END)
        | fields
    )


def log(log_id: int, kind: str, logged_at: str | datetime, **fields: object) -> dict:
    return (
        dict(log_id=log_id, kind=kind, logged_at=logged_at, ingested_at=logged_at)
        | fields
    )


def _cast_value(value: object, kind: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(kind):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(kind):
        return day(value) if pa.types.is_date(kind) else instant(value)
    return value


def _get_column_values(table: pa.Table, name: str) -> list:
    values = table[name].to_pylist()
    if name == "payload":
        return [
            text and json.dumps(json.loads(text), sort_keys=True) for text in values
        ]
    return values


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, str(f.type).replace("Etc/UTC", "UTC")) for f in table.schema]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
