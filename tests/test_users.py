import json
import os
import time

import pytest

from fundwright.operators.loading import Lineage
from fundwright.plans.users.store import ServiceLoader, UserDirectory
from fundwright.sources.files import read_landed_files
from fundwright.streaming.landing import ServiceExtractListener
from tests.support import (
    day,
    make_entity,
    make_df,
    instant,
    rows,
    stopping_before_commit,
)

TODAY = day("2024-10-31")


def user(user_ref, family_name="Example", **overrides):
    # All user data in these tests is synthetic.
    return {
        "userRef": user_ref,
        "name": {"family": family_name},
        "birthDate": "1990-01-01",
    } | overrides


@pytest.fixture
def products():
    return make_df(
        "entities", [make_entity(8, "product", "P"), make_entity(7, "product", "P")]
    )


def test_loads_valid_records_quarantines_invalid_ones_and_reports_unreadable_files(
    spark, products, tmp_path
):
    services = [
        {"productCode": " P ", "startDate": "2024-10-31", "endDate": "2024-10-31"},
        {"productCode": "p", "startDate": "2024-02-30"},
        "not a service",
    ]
    users = [
        user(" U1 ", services=services),
        user(12, services={"productCode": "P"}),
        user("U3", name="Example", birthDate="1990-1-1"),
        None,
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "day 1+2.json").write_text(json.dumps({"users": users}, indent=2))
    (landing_dir / "cut.json").write_text('{"users": [')
    (landing_dir / "no list.json").write_text('{"users": {}}')
    (landing_dir / "_empty.json").touch()
    (landing_dir / "nobody.json").write_text('{"users": []}')

    loader = ServiceLoader(spark, tmp_path / "out")
    load_args = (
        read_landed_files(spark, str(landing_dir)),
        products,
        TODAY,
        Lineage("B", "api", "files"),
    )
    with stopping_before_commit("services"):
        loader.load(*load_args)
    assert not loader.services.exists()
    loader.load(*load_args)

    loaded_services = loader.services.read().toArrow()
    assert set(rows(loaded_services, "batch_id", "file_name", "user_ref")) == {
        ("B", "day 1+2.json", "U1")
    }
    assert rows(
        loaded_services, "service_index", "product_id", "start_date", "is_active"
    ) == [
        (0, 7, TODAY, True),
        (1, None, None, False),
        (2, None, None, False),
    ]
    assert rows(
        loader.quarantine.read(), "user_index", "service_index", "missing_fields"
    ) == [
        (1, None, ["user_ref"]),
        (2, None, ["family_name", "birth_date"]),
        (3, None, ["user_ref", "family_name", "birth_date"]),
    ]
    unreadable_files = rows(loader.unreadable.read(), "file_name")
    assert unreadable_files == [("_empty.json",), ("cut.json",), ("no list.json",)]


def test_landed_files_are_archived_and_audited_exactly_once(spark, products, tmp_path):
    valid_json, missing_ref_json = (
        json.dumps({"users": [user("U"), user(user_ref)]}).encode()
        for user_ref in ("V", "")
    )
    initial_files = {"a.json": valid_json, "_b.json": valid_json, "empty": b""}
    late_files = {".c %20+é.gz": missing_ref_json, "below/not text": b"\xff{}"}
    landing_dir = tmp_path / "landing here"
    (landing_dir / "below").mkdir(parents=True)
    listener = ServiceExtractListener(
        spark, landing_dir, tmp_path / "out", products, TODAY, "api"
    )

    for name, content in initial_files.items():
        (landing_dir / name).write_bytes(content)
    for table_name in ("taken", "services", "audit"):
        with stopping_before_commit(table_name):
            listener.poll()
    for name, content in late_files.items():
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (0, 0))
    query = listener.start("1 hour")
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    listener.poll()

    assert rows(listener.audit.read()) == [
        (".c %20+é.gz", len(missing_ref_json), 3, 1, 1, None),
        ("_b.json", len(valid_json), 1, 2, 0, None),
        ("a.json", len(valid_json), 1, 2, 0, None),
        ("below/not text", 3, 2, 0, 0, "not_utf8"),
        ("empty", 0, 2, 0, 0, "malformed"),
    ]
    assert listener.loader.services.read().count() == 5
    for name, content in (initial_files | late_files).items():
        assert (tmp_path / "out" / "archive" / name).read_bytes() == content


def test_file_merge_is_idempotent_and_order_independent(spark, products, tmp_path):
    old_extract = (
        "old",
        "2024-10-01",
        json.dumps({"users": [user("U", services=[{}, {}])]}),
    )
    new_extract = (
        "new",
        "2024-10-02",
        json.dumps({"users": [user("U"), user("U", "Changed")]}),
    )
    user_directory = UserDirectory(spark, tmp_path)
    user_directory.merge(make_df("api_extracts", [new_extract]), products, TODAY)
    with stopping_before_commit("users"):
        user_directory.merge(make_df("api_extracts", [old_extract]), products, TODAY)
    user_directory.merge(
        make_df("api_extracts", [old_extract, new_extract]), products, TODAY
    )
    assert rows(user_directory.read()) == [
        ("U", "new", "Changed", day("1990-01-01"), 0, 0, 3, instant("2024-10-01"))
    ]
