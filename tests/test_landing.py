"""Tests for landing folder ingestion with edge-case files. All file contents are synthetic."""

import json
import os
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext

from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.plans.funds.changes import (
    FILE_COLUMNS,
    validate_changes,
    staging_report,
)
from fundwright.plans.funds.loader import FundLoader, LoadRequest, LoadStatus
from fundwright.sources import files
from fundwright.sources.folders import Folder, MountedFolder, RemoteFolder
from fundwright.streaming import landing as listeners
from tests.support import day, make_df, instant, rows, stopping_before_commit

PERSON = {"userRef": "U", "name": {"family": "Example"}, "birthDate": "1990-01-01"}
EXTRACT = json.dumps({"users": [PERSON]}).encode()


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_file(folder, name, content, hours_ago=0):
    path = folder / os.fsdecode(name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (time.time() - 3600 * hours_ago,) * 2)


def remove_after_listing(monkeypatch, path):
    def list_and_remove(*args):
        listing = files.list_files(*args)
        path.unlink(missing_ok=True)
        return listing

    monkeypatch.setattr(listeners, "list_files", list_and_remove)


def test_bad_files_are_isolated_and_every_file_is_audited(
    spark, landing, tmp_path, monkeypatch
):
    names = {
        b"caf\xe9": r"caf\xe9",
        rb"caf\xe9": r"caf\\xe9",
        b"\xff/a\nb": "\\xff/a\nb",
    }
    names["漢".encode() * 85] = "漢" * 85
    for name in (*names, b"gone"):
        write_file(landing, name, EXTRACT)
    write_file(landing, b"huge", EXTRACT + b" " * 3_000_000)
    os.mkfifo(landing / "pipe")
    (landing / "circle").symlink_to(landing)
    monkeypatch.setattr(files, "MAX_TEXT_BYTES", 2_000_000)
    monkeypatch.setattr(listeners, "LOADS_PER_MERGE", 2)
    args = (landing, tmp_path / "out", make_df("entities"), day("2024-10-31"), "api")
    listener = listeners.ServiceExtractListener(spark, *args)

    with monkeypatch.context() as patched:
        remove_after_listing(patched, landing / "gone")
        listener.poll()
    loaded = [(name, 1, 1, None) for name in names.values()]
    faults = {
        "circle": "unreadable",
        "gone": "vanished",
        "huge": "too_large",
        "pipe": "unreadable",
    }
    expected = loaded + [(name, 2, 0, fault) for name, fault in faults.items()]
    columns = ("file_name", "load_status", "added", "fault")
    assert rows(listener.audit.read(), *columns) == sorted(expected)
    for name in map(os.fsdecode, (*names, b"huge")):
        assert (tmp_path / "out" / "archive" / name).read_bytes() == (
            landing / name
        ).read_bytes()

    write_file(landing, b"gone", EXTRACT)
    for _ in range(2):
        listener.poll()
    assert rows(listener.audit.read(), *columns) == sorted(
        [*expected, ("gone", 1, 1, None)]
    )
    assert (
        listener.loader.services.read().count() == 5
        and len(listener.audit.labels()) == 2
    )


def test_subfolders_are_listed_in_parallel(spark, landing):
    names = [
        f"{month}/{day_index}/file".encode()
        for month in range(12)
        for day_index in range(5)
    ]
    for name in names:
        write_file(landing, name, b"")
    listing = files.list_files(
        spark, landing, known=make_df("path binary", [(names[0],)])
    )
    assert rows(listing, "path") == [(name,) for name in sorted(names[1:])]
    assert len(listing.inputFiles()) == 4
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.list_files(spark, landing / "mistyped")


def test_flat_folder_mtimes_are_read_in_parallel_for_new_files_only(
    spark, landing, tmp_path, monkeypatch
):
    class SpyFolder(MountedFolder):
        def modified_nanos(self, path):
            (
                tmp_path / f"asked-{path.decode()}-{TaskContext.get().partitionId()}"
            ).touch()
            # Simulate a sender using milliseconds as seconds: an mtime about 50,000 years ahead.
            return super().modified_nanos(path) * (1000 if path == b"0" else 1)

    sent_at = instant("2024-10-25 10:00")
    for index in range(400):
        write_file(landing, str(index), b"")
        os.utime(landing / str(index), (sent_at.timestamp(),) * 2)
    known = make_df("path binary", [(b"%d" % index,) for index in range(40, 400)])
    archive = tmp_path / "archive"
    folders = {
        landing: SpyFolder(os.fsencode(landing)),
        archive: Folder.at(spark, archive),
    }
    monkeypatch.setattr(Folder, "at", lambda _, name: folders[name])

    listing = files.list_files(spark, landing, known)
    assert rows(listing, "landed_at") == [(None,)] * 40
    expected = [(None, None)] + [(sent_at, None)] * 39
    assert (
        rows(files.archive_files(listing, landing, archive), "landed_at", "fault")
        == expected
    )
    assert rows(files.read_files(listing, landing), "landed_at", "fault") == expected
    _, checked_files, tasks = zip(
        *(marker.name.split("-") for marker in tmp_path.glob("asked-*"))
    )
    assert set(map(int, checked_files)) == set(range(40)) and len(set(tasks)) == 4


def test_archive_renames_files_with_names_the_store_does_not_support(
    spark, landing, tmp_path, monkeypatch
):
    write_file(landing, b"plain/\xe9", b"odd")
    write_file(landing, "plain/é".encode(), b"usual")
    archive = tmp_path / "remote store"
    mounted = Folder.at(spark, landing)
    folders = {landing: mounted, archive: RemoteFolder(archive.as_uri())}
    monkeypatch.setattr(Folder, "at", lambda _, name: folders[name])
    faults = rows(
        files.archive_files(files.list_files(spark, landing), landing, archive), "fault"
    )
    stored = dict(
        rows(files.read_landed_files(spark, archive), "file_text", "file_name")
    )
    assert faults == [(None,)] * 2
    assert stored["usual"] == "plain/é" and stored["odd"].startswith("renamed-")


def make_fund_csv(*records, columns=FILE_COLUMNS):
    defaults = {"batch_id": "B", "fund_id": "7", "effective_date": "2024-03-01"}
    lines = (
        ",".join((defaults | record).get(name, "") for name in columns)
        for record in records
    )
    return "\r\n".join([",".join(columns), *lines, ""]).encode()


def test_fund_files_are_staged_atomically_then_loaded(
    spark, landing, tmp_path, monkeypatch
):
    quoted = {"stage_id": "1", "fund_type": '" é,""x""\r\n\n "', "fund_status": '""'}
    bad_ratio = {"stage_id": "2", "total_expense_ratio": "n/a"}
    bad_batches = (
        {"stage_id": "3", "batch_id": ""},
        {"stage_id": "4", "batch_id": "漢" * 99},
    )
    valid_csv = make_fund_csv(*({"stage_id": str(n)} for n in range(10, 30_000)))
    contents = {
        b"caf\xe9.csv": b"\xef\xbb\xbf"
        + make_fund_csv(quoted, columns=[*FILE_COLUMNS[::-1], "more"]),
        b"mixed": make_fund_csv(bad_ratio, *bad_batches),
        b"header only": make_fund_csv(),
        b"cut": valid_csv[:-9],
        b"open quote": valid_csv + b'"',
        b"latin-1": valid_csv + b"\xe9",
        b"other header": b"a,b\n1,2\n",
        b"empty": b"",
        b"gone": valid_csv,
    }
    for name, content in contents.items():
        write_file(landing, name, content)
    remove_after_listing(monkeypatch, landing / "gone")
    loader = FundLoader(spark, tmp_path / "funds", make_df("fund_attrs"))
    listener = listeners.FundFileListener(spark, landing, tmp_path / "files", loader)
    for table, staged_count in (("staging", 0), ("audit", 4)):
        with stopping_before_commit(table):
            listener.poll()
        assert loader.staged().count() == staged_count
    listener.poll()

    assert rows(listener.audit.read().drop("byte_count")) == [
        (r"caf\xe9.csv", 1, 1, 0, None),
        ("cut", 2, 0, 0, "malformed"),
        ("empty", 2, 0, 0, "malformed"),
        ("gone", 2, 0, 0, "vanished"),
        ("header only", 1, 0, 0, None),
        ("latin-1", 2, 0, 0, "not_utf8"),
        ("mixed", 3, 0, 3, None),
        ("open quote", 2, 0, 0, "malformed"),
        ("other header", 2, 0, 0, "malformed"),
    ]
    report = staging_report(loader.staging.read())
    assert rows(report, "stage_id", "reject_reason", "batch_rows") == [
        (1, None, 2),
        (2, "bad_value", 2),
        (3, "missing_field", None),
        (4, "bad_value", 1),
    ]
    assert loader.load_waiting(LoadRequest.from_registry) == {"B": LoadStatus.WARNING}
    columns = ("start_date", "end_date", "fund_type", "fund_status", "provider")
    assert rows(loader.versions(), *columns) == [
        (OPEN_START, OPEN_END, ' é,"x"\r\n\n ', "", None)
    ]


def test_oversized_record_or_duplicate_header_fails_only_that_file(
    spark, landing, monkeypatch
):
    class InfiniteFileFolder(MountedFolder):
        def open(self, path):
            return open("/dev/zero", "rb") if path == b"endless" else super().open(path)

    contents = {
        "endless": b"",
        "long field": b'a,b\n1,"' + b"line\n" * 300 + b'"\n',
        "many fields": b"a,b\n" + b"," * 2000,
        "named twice": b"a,b,a\n1,2,3\n",
        "sound": b"b,a,c,c\n" + (b"x" * 995 + b",1,,\n\n") * 3,
    }
    for name, content in contents.items():
        write_file(landing, name, content)
    listing = files.list_files(spark, landing)
    monkeypatch.setattr(
        Folder, "at", lambda *_: InfiniteFileFolder(os.fsencode(landing))
    )
    monkeypatch.setattr(files, "MAX_TEXT_BYTES", 1000)
    assert rows(files.read_csv_files(listing, landing, ["a"])) == [
        *[
            (name, "too_large", None)
            for name in ("endless", "long field", "many fields")
        ],
        ("named twice", "malformed", None),
        *[("sound", None, "1")] * 3,
    ]


def test_archive_skips_files_still_being_written(spark, landing, tmp_path, monkeypatch):
    class ConcurrentWriteFolder(MountedFolder):
        def open(self, path):
            if path == b"resumed":
                os.utime(landing / "resumed")
            return super().open(path)

    ages = {"done": 2, "fresh": 0, "fast clock": -0.5, "far ahead": -9000, "resumed": 2}
    for name, hours_ago in ages.items():
        write_file(landing, name, b"text", hours_ago)
    archive = tmp_path / "archive"
    folders = {
        landing: ConcurrentWriteFolder(os.fsencode(landing)),
        archive: Folder.at(spark, archive),
    }
    monkeypatch.setattr(Folder, "at", lambda _, name: folders[name])
    listing = files.list_files(spark, landing)
    archived = files.archive_files(
        listing, landing, archive, quiet_for=timedelta(hours=1)
    )
    assert rows(archived, "file_name", "byte_count") == [("done", 4), ("far ahead", 4)]


def test_corrected_file_is_staged_once_and_loaded_file_is_not_restaged(
    spark, landing, tmp_path
):
    loader = FundLoader(spark, tmp_path / "funds", make_df("fund_attrs"))
    listener = listeners.FundFileListener(
        spark, landing, tmp_path, loader, timedelta(hours=1)
    )
    for name in ("corrected", "left", "removed"):
        write_file(landing, name, b"cut", hours_ago=5)
    write_file(landing, "sound", make_fund_csv({"stage_id": "1"}), hours_ago=5)
    write_file(landing, "uploading", make_fund_csv({"stage_id": "2"}))
    listener.poll()

    (landing / "removed").unlink()
    write_file(landing, "sound", make_fund_csv({"stage_id": "3"}), hours_ago=4)
    write_file(landing, "corrected", make_fund_csv({"stage_id": "4"}), hours_ago=4)
    with stopping_before_commit("audit"):
        listener.take_corrected()
    write_file(landing, "corrected", make_fund_csv({"stage_id": "5"}), hours_ago=3)
    listener.take_corrected()

    assert rows(loader.staged(), "stage_id") == [(1,), (4,)]
    assert rows(listener.audit.read(), "file_name", "fault") == [
        ("corrected", None),
        *[(name, "malformed") for name in ("corrected", "left", "removed")],
        ("sound", None),
    ]
    copies = sorted(
        file.read_bytes() for file in (tmp_path / "archive").rglob("corrected")
    )
    assert copies == [make_fund_csv({"stage_id": "4"}), b"cut"]


@pytest.mark.parametrize(
    ("folder", "root"),
    [("in", "in"), ("in/", "other/../in/out"), ("out/archive/new", "out")],
)
def test_listener_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, folder, root
):
    loader = FundLoader(spark, tmp_path / "funds", make_df("fund_attrs"))
    with pytest.raises(ValueError, match="its own files"):
        listeners.FundFileListener(
            spark, f"file:{tmp_path}/{folder}", tmp_path / root, loader
        )
    listeners.FundFileListener(spark, tmp_path / folder, tmp_path / "in-order", loader)


def test_validate_changes_casts_values_strictly():
    by_column = {
        "fund_id": {"-7": -7, "7.0": None, " 7": None, "9" * 19: None, "": None},
        "effective_date": {
            "0001-01-01": day("0001-01-01"),
            "2024-02-30": None,
            "2024": None,
        },
        "reg28_compliant": {"TRUE": True, "0": False, "yes": None},
        "total_expense_ratio": {
            ".5000000": Decimal("0.5"),
            "0.1234567": None,
            "1000": None,
        },
    }
    defaults = {"batch_id": "B", "fund_id": "1", "effective_date": "2024-03-01"}
    cases = [
        (name, *case) for name, casts in by_column.items() for case in casts.items()
    ]
    records = [
        defaults | {"stage_id": str(n), name: raw}
        for n, (name, raw, _) in enumerate(cases)
    ]
    raw_df = make_df(", ".join(f"{name} string" for name in FILE_COLUMNS), records)
    validated = validate_changes(raw_df).orderBy("stage_id").toArrow().to_pylist()
    for row, (name, _, value) in zip(validated, cases, strict=True):
        assert (row[name], row["reject_reason"]) == (
            value,
            "bad_value" if value is None else None,
        )
