import pytest

from fundwright import catalog
from fundwright.cli import main

LINEAGE_ARGS = "--batch-id BATCH-01 --provider p --data-source d"


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == catalog.queries().keys()
        and "None" not in descriptions.values()
    )


@pytest.mark.parametrize(
    ("command", "exit_status", "written"),
    [
        ("query queue_depth", 0, "*.parquet"),
        (
            f"load-funds {LINEAGE_ARGS} --file-name f --archive-file-name a --atomic",
            1,
            "audit/*/*",
        ),
        ("update-summary", 0, "month_end=2024-12-31/*/*.parquet"),
        (
            "reconcile-events --as-of 2024-10-28T23:30Z",
            0,
            "reports/day=2024-10-29/*/*.csv",
        ),
        (
            "export-runs --first-day 2024-10-26 --last-day 2024-10-26",
            0,
            "reporting/*/*/*.parquet",
        ),
        (
            "accrue-expenses --view fees --first-day 2024-02-01 --last-day 2024-02-01",
            0,
            "*02-29/*",
        ),
    ],
)
def test_commands_write_their_output(
    data_folder, tmp_path, command, exit_status, written
):
    output = tmp_path / "out"
    path_args = ["--warehouse", data_folder, "--output", str(output)]
    assert main([*command.split(), *path_args]) == exit_status
    assert list(output.glob(written))


def test_ingests_landed_files_and_publishes_reporting_views(
    spark, data_folder, tmp_path
):
    path_args = ["--warehouse", data_folder, "--output", str(tmp_path / "out")]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "_empty").touch()
    landing_args = [
        "--files",
        str(tmp_path / "landing"),
        "--provider",
        "p",
        "--as-of",
        "2024-10-31",
    ]
    assert main(["take-landed", *landing_args, *path_args]) == 0
    assert (tmp_path / "out" / "archive" / "_empty").exists()

    fund_args = ["--warehouse", data_folder, "--output", str(tmp_path / "funds")]
    assert (
        main(
            [
                "stage-fund-files",
                "--quiet",
                "3600",
                "--corrected",
                *landing_args[:2],
                *fund_args,
            ]
        )
        == 0
    )
    assert not (tmp_path / "funds" / "files" / "archive").exists()
    assert main(["stage-fund-files", *landing_args[:2], *fund_args]) == 0
    assert (tmp_path / "funds" / "files" / "archive" / "_empty").exists()

    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path / 'catalog'}'")
    assert main(["refresh-reporting", "--database", "reports", *path_args]) == 0
    assert not spark.newSession().table("reports.transaction_summary").isEmpty()
