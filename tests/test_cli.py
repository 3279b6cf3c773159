import pytest

from placetally.cli import LIVE_TABLES, build_parser, main
from placetally.jobs import find_jobs
from placetally.sources.register import SchemaError
from tests.support import (
    address,
    get_expected_rows,
    collect_sorted_rows,
    write_register,
    write_table,
)

DATE = ["--run-date", "2023-02-28"]


def test_every_job_has_a_command_that_defaults_to_today():
    parser = build_parser()
    for name in find_jobs():
        assert (
            getattr(parser.parse_args(["run", name, "--data", "x"]), "run_date", None)
            is None
        )


def test_report_command_publishes_report(spark, messy_dir, tmp_path, capsys):
    main(["report", "--data", messy_dir, *DATE, "--to", str(tmp_path), "--show", "500"])
    published_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(published_df) == get_expected_rows(
        "population_report", messy_dir
    )
    assert "Grand Total" in capsys.readouterr().out


def test_report_is_not_published_when_source_column_is_missing(spark, tmp_path):
    folder = write_register(tmp_path / "data")
    write_table(tmp_path / "data" / "persons.parquet", "mortality", [])
    with pytest.raises(SchemaError, match="persons lacks the column date_of_birth"):
        main(["report", "--data", folder, "--to", str(tmp_path / "report")])
    assert not (tmp_path / "report").exists()


def test_run_command_accepts_job_specific_option(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "suburbs")
    main(
        [
            "run",
            "top_suburbs",
            "--data",
            messy_dir,
            *DATE,
            "--per-place=1",
            "--save",
            output_path,
        ]
    )
    top_ranked = [
        row for row in get_expected_rows("top_suburbs", messy_dir) if row[2] == 1
    ]
    assert collect_sorted_rows(spark.read.parquet(output_path)) == top_ranked


def test_merge_addresses_command_is_idempotent(spark, tmp_path, capsys):
    write_table(tmp_path / "batch.parquet", "addresses", [address(1)])
    for outcome in ("inserted", "unchanged"):
        main(
            [
                "merge-addresses",
                f"--batch={tmp_path}/batch.parquet",
                f"--store={tmp_path}/store",
            ]
        )
        assert outcome in capsys.readouterr().out


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_follow_command_handles_empty_inbox(
    spark, empty_dir, tmp_path, capsys, live_table
):
    for source in ("addresses", "geocodes", "mortality"):
        (tmp_path / source).mkdir()
    path_args = [
        f"--data={empty_dir}",
        f"--inbox={tmp_path}",
        f"--store={tmp_path}/kept",
    ]
    main(["follow", live_table, *path_args])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 1
    )
