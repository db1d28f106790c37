"""Test fund dimension loads with hand-calculated cases, a reference implementation and restarts."""

import random
from datetime import timedelta

import pytest

from fundwright import catalog
from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.plans.funds.loader import (
    FundLoader,
    LoadFailed,
    LoadRequest,
    LoadStatus,
)
from fundwright.sources.schemas import FUND_ATTRIBUTES
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    day,
    make_df,
    rows,
    run_sql,
    stopping_before_commit,
    write_warehouse,
)

JAN_1, JAN_31, FEB_29, MAR_1 = map(
    day, ["2024-01-01", "2024-01-31", "2024-02-29", "2024-03-01"]
)
MAY_31 = day("2024-05-31")
JUN_1 = day("2024-06-01")
REQUEST = LoadRequest.from_registry("B")
COMPARED_COLUMNS = (
    "fund_id",
    "start_date",
    "end_date",
    "fund_type",
    "hash_key",
    "batch_id",
    "load_action",
)


def make_stored_version(
    version_id, fund_id, start_date, end_date, hash_key, fund_type="old"
):
    return dict(
        version_id=version_id,
        batch_id="past",
        load_action=1,
        fund_id=fund_id,
        start_date=start_date,
        end_date=end_date,
        hash_key=hash_key,
        fund_type=fund_type,
    )


def staged(
    stage_id,
    fund_id,
    effective_date,
    hash_key,
    fund_type="new",
    is_valid=True,
    batch_id="B",
):
    return dict(
        stage_id=stage_id,
        batch_id=batch_id,
        is_valid=is_valid,
        fund_id=fund_id,
        effective_date=effective_date,
        hash_key=hash_key,
        fund_type=fund_type,
    )


EXISTING_VERSIONS = [
    make_stored_version(1, 1, JAN_1, OPEN_END, "h1"),
    make_stored_version(2, 2, OPEN_START, MAY_31, "h1"),
    make_stored_version(3, 2, JUN_1, OPEN_END, "h3"),
    make_stored_version(4, 3, OPEN_START, OPEN_END, "h1"),
    make_stored_version(5, 5, JAN_1, OPEN_END, None),
    make_stored_version(6, 6, JAN_1, OPEN_END, None),
    make_stored_version(7, 7, OPEN_START, OPEN_END, "h1"),
    make_stored_version(8, 8, OPEN_START, JAN_31, "h1"),
]
STAGED_CHANGES = [
    staged(1, 1, JAN_1, "h2"),
    staged(2, 2, MAR_1, "h2", fund_type=None),
    staged(3, 3, MAR_1, "h1"),
    staged(4, 4, JUN_1, "h1", fund_type="superseded"),
    staged(5, 4, None, "h2"),
    staged(6, 5, JAN_1, "h2"),
    staged(7, 6, MAR_1, None),
    staged(8, 7, MAR_1, None),
    staged(9, 8, MAR_1, "h2"),
    staged(10, 9, MAR_1, "h2", is_valid=False),
    staged(11, 1, MAR_1, "h9", is_valid=None),
    staged(12, None, MAR_1, "h2"),
    staged(13, 3, MAR_1, "h2", batch_id=""),
]
EXPECTED_VERSIONS = [
    (1, JAN_1, OPEN_END, "new", "h2", "B", 2),
    (2, OPEN_START, FEB_29, "old", "h1", "B", 2),
    (2, MAR_1, MAY_31, "old", "h2", "B", 1),
    (2, JUN_1, OPEN_END, "old", "h3", "past", 1),
    (3, OPEN_START, OPEN_END, "old", "h1", "past", 1),
    (4, OPEN_START, OPEN_END, "new", "h2", "B", 1),
    (5, JAN_1, OPEN_END, "old", None, "past", 1),
    (6, JAN_1, FEB_29, "old", None, "B", 2),
    (6, MAR_1, OPEN_END, "new", None, "B", 1),
    (7, OPEN_START, OPEN_END, "old", "h1", "past", 1),
    (8, OPEN_START, JAN_31, "old", "h1", "past", 1),
]


@pytest.fixture
def loader(spark, tmp_path):
    loader = FundLoader(spark, tmp_path, make_df("fund_attrs", EXISTING_VERSIONS))
    loader.stage(make_df("fund_stage", STAGED_CHANGES), "delivery")
    return loader


def test_load_is_idempotent_when_interrupted_before_each_commit(loader):
    request = LoadRequest.from_registry("B")
    for table in ("dimension", "audit", "staging"):
        with stopping_before_commit(table):
            loader.load(request)
        assert loader.versions().count() == len(
            EXISTING_VERSIONS if table == "dimension" else EXPECTED_VERSIONS
        )
    assert loader.load(request) == LoadStatus.WARNING
    assert rows(loader.versions(), *COMPARED_COLUMNS) == EXPECTED_VERSIONS
    assert rows(
        loader.audit.read(), "batch_id", "load_status", "added", "updated", "message"
    ) == [("B", 3, 3, 3, "Load passed but some invalid records")]
    assert rows(loader.staged(), "stage_id", "batch_id") == [(13, "")]


def test_rejected_batch_raises_after_audit_and_purge_without_blocking_other_batches(
    loader,
):
    with pytest.raises(LoadFailed, match="invalid records"):
        loader.load(LoadRequest.from_registry("B", atomic=True))
    assert not loader.dimension.exists()
    assert loader.load_waiting(LoadRequest.from_registry) == {"": LoadStatus.PASSED}
    audit_rows = rows(
        loader.audit.read(), "batch_id", "load_status", "added", "updated"
    )
    assert audit_rows == [("", 1, 1, 1), ("B", 2, 0, 0)]


def test_batch_id_is_reusable_after_empty_load(spark, tmp_path):
    loader = FundLoader(spark, tmp_path, make_df("fund_attrs", EXISTING_VERSIONS))
    for staged_rows in ([], STAGED_CHANGES):
        loader.stage(make_df("fund_stage", staged_rows), "delivery")
        loader.load(REQUEST)
    assert rows(loader.versions(), *COMPARED_COLUMNS) == EXPECTED_VERSIONS
    assert rows(loader.audit.read(), "added", "updated") == [(0, 0), (3, 3)]


def test_late_arriving_rows_are_quarantined_and_duplicates_are_ignored(loader):
    with stopping_before_commit("audit"):
        loader.load(REQUEST)
    for late_ids in ([20], [20, 21]):
        loader.stage(
            make_df(
                "fund_stage",
                [*STAGED_CHANGES[:5], *(staged(n, n, MAR_1, "h") for n in late_ids)],
            )
        )
        loader.load(REQUEST)
    assert rows(loader.versions(), *COMPARED_COLUMNS) == EXPECTED_VERSIONS
    assert rows(loader.set_aside.read(), "stage_id") == [(20,), (21,)]
    assert loader.audit.read().count() == 1 and rows(loader.staged(), "stage_id") == [
        (13,)
    ]


def test_data_error_is_audited_with_truncated_message(spark, tmp_path):
    versions_df = write_warehouse(tmp_path / "in", fund_attrs=EXISTING_VERSIONS).table(
        "fund_attrs"
    )
    invalid_cast = "CAST(repeat(fund_type, 500) AS DATE) AS fund_commencement_date"
    initial_df = versions_df.selectExpr(
        "* EXCEPT (fund_commencement_date)", invalid_cast
    )
    loader = FundLoader(spark, tmp_path / "out", initial_df)
    loader.stage(make_df("fund_stage", STAGED_CHANGES[:1]), "delivery")
    with pytest.raises(LoadFailed, match="CAST_INVALID_INPUT"):
        loader.load(LoadRequest.from_registry("B"))
    assert rows(loader.audit.read().selectExpr("load_status", "length(message)")) == [
        (2, 1000)
    ]


def test_single_fund_batch_rewrites_one_bucket_atomically(spark, tmp_path):
    initial_df = make_df(
        "fund_attrs",
        [make_stored_version(n, n, JAN_1, OPEN_END, "h1") for n in range(800)],
    )
    loader = FundLoader(spark, tmp_path, initial_df)
    loader.dimension.replace(initial_df)
    before_df = loader.versions()
    loader.stage(make_df("fund_stage", [staged(1, 5, MAR_1, "h2")]))
    with stopping_before_commit("dimension"):
        loader.load(REQUEST)
    assert_tables_equal(loader.versions(), initial_df)

    loader.load(REQUEST)
    after_df = loader.versions()
    [rewritten_file] = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert (
        len(after_df.inputFiles()) == 8
        and spark.read.parquet(rewritten_file).count() < 140
    )
    assert rows(after_df.exceptAll(before_df), "fund_id", "end_date") == [
        (5, FEB_29),
        (5, OPEN_END),
    ]
    assert len(set(rows(after_df, "version_id"))) == 801
    assert_tables_equal(before_df, initial_df)


def load_batch_reference(versions, batch):
    """Apply a batch row by row as a reference SCD Type 2 load. New versions get no version_id."""
    valid_rows = [
        row for row in batch if row["is_valid"] and row["fund_id"] is not None
    ]
    changes = {
        row["fund_id"]: row
        for row in sorted(valid_rows, key=lambda row: row["stage_id"])
    }
    insert_meta, update_meta = (
        {"batch_id": batch[0]["batch_id"], "load_action": n} for n in (1, 2)
    )

    def get_non_null_values(change, *extra_columns):
        columns = (*FUND_ATTRIBUTES, "hash_key", *extra_columns)
        return {
            column: change[column] for column in columns if change[column] is not None
        }

    result = []
    for version in versions:
        change = changes.get(version["fund_id"], {})
        effective_date = change.get("effective_date")
        hashes = {version["hash_key"], change.get("hash_key")}
        hash_changed = len(hashes - {None}) == 2
        in_range = (
            effective_date is not None
            and version["start_date"] < effective_date <= version["end_date"]
        )
        if effective_date == version["start_date"] and hash_changed:
            result.append(version | update_meta | get_non_null_values(change))
        elif in_range and (hash_changed or version["hash_key"] is None):
            values = get_non_null_values(change, "provider", "data_source")
            result.append(
                version | update_meta | {"end_date": effective_date - timedelta(days=1)}
            )
            result.append(
                version
                | insert_meta
                | values
                | {"version_id": None, "start_date": effective_date}
            )
        else:
            result.append(version)
    for fund_id in changes.keys() - {version["fund_id"] for version in versions}:
        values = get_non_null_values(
            changes[fund_id], "fund_id", "provider", "data_source"
        )
        date_range = {"start_date": OPEN_START, "end_date": OPEN_END}
        result.append({"hash_key": None} | insert_meta | values | date_range)
    return result


def load_all_batches_reference(folder, atomic=False, only=None):
    versions = run_sql(folder, "FROM fund_attrs").to_pylist()
    staged_rows = run_sql(folder, "FROM fund_stage").to_pylist()
    audit_rows = []
    for batch_id in (
        [only] if only else sorted({row["batch_id"] for row in staged_rows})
    ):
        batch = [row for row in staged_rows if row["batch_id"] == batch_id]
        is_rejected = atomic and any(row["is_valid"] is False for row in batch)
        versions = versions if is_rejected else load_batch_reference(versions, batch)
        actions = [
            v["load_action"]
            for v in versions
            if v["batch_id"] == batch_id and not is_rejected
        ]
        audit_rows.append(
            (batch_id, 2 if is_rejected else 1, actions.count(1), actions.count(2))
        )
    return make_arrow_table("fund_attrs", versions), audit_rows


@pytest.mark.parametrize(
    ("name", "only", "tables"),
    [
        ("fund_dimension_load", "BATCH-01", "data_folder"),
        ("fund_dimension_backfill", None, "data_folder"),
        ("fund_dimension_backfill", None, "tangled_folder"),
        ("stream_fund_dimension_load", None, "data_folder"),
    ],
)
def test_loads_match_reference_implementation(spark, request, name, only, tables):
    folder = request.getfixturevalue(tables)
    loaded_rows = catalog.queries()[name](spark, folder).toArrow().to_pylist()
    assert len({row["version_id"] for row in loaded_rows} - {None}) == len(loaded_rows)
    existing_ids = set(run_sql(folder, "FROM fund_attrs")["version_id"].to_pylist())
    masked_rows = [
        row if row["version_id"] in existing_ids else row | {"version_id": None}
        for row in loaded_rows
    ]
    assert_tables_equal(
        make_arrow_table("fund_attrs", masked_rows),
        load_all_batches_reference(folder, only=only)[0],
    )


def test_atomic_load_audit_matches_reference_implementation(spark, data_folder):
    audit_df = catalog.queries()["fund_dimension_atomic_loads"](spark, data_folder)
    expected = load_all_batches_reference(data_folder, atomic=True)[1]
    assert rows(audit_df, "batch_id", "load_status", "added", "updated") == expected
    lineage = rows(
        audit_df,
        "file_name",
        "provider",
        "data_source",
        "table_name",
        "archive_file_name",
    )
    assert lineage == [
        (
            f"{batch_id}.csv",
            "registry",
            "fund_master",
            "fund_attrs",
            f"archive/{batch_id}.csv",
        )
        for batch_id, *_ in expected
    ]


@pytest.mark.parametrize(
    "name",
    [
        "fund_version_compaction",
        "fund_attribute_changes",
        "fund_history_repair",
        "version_integrity_check",
    ],
)
def test_history_queries_match_reference_sql_on_inconsistent_versions(
    spark, tmp_path, as_if_large, name
):
    rng, versions = random.Random(5), []
    for version_id in rng.sample(range(0, 2**18, 100), 600):
        start_date = JAN_1 + timedelta(rng.randrange(12))
        end_date = start_date + timedelta(rng.choice([-1, 0, 0, 0, 1]))
        fund_id = rng.choice([0, rng.randrange(40)])
        versions.append(
            make_stored_version(
                version_id,
                fund_id,
                start_date,
                end_date,
                None,
                rng.choice(["a", "a", None]),
            )
        )
    write_warehouse(tmp_path, fund_attrs=versions)
    expected = run_sql(tmp_path, catalog.load_expected_sql(name))
    assert_tables_equal(catalog.queries()[name](spark, str(tmp_path)), expected)
