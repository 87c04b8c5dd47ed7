"""Tests for the command-line interface."""

import pytest

from tests.support import (
    TABLE_JOBS,
    day,
    read_output,
    collect_sorted_rows,
    shop,
    write_tables,
)
from tillbook import cli


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_every_job_has_subcommand_with_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "--output-dir" in capsys.readouterr().out


def test_compute_only_job_result_is_saved_as_table(spark, tmp_path):
    tables_dir = write_tables(tmp_path, shops=[shop(1), shop(2, left_on=day(31, 5))])
    cli.main(
        [
            "active_in_month",
            tables_dir,
            "--months",
            "2024-05-17",
            "2024-06-01",
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )
    output_df = read_output(spark, tmp_path, "out/tables/active_in_month")
    assert collect_sorted_rows(output_df, "month", "shop_id") == [
        (day(1, 5), 1),
        (day(1, 5), 2),
        (day(1, 6), 1),
    ]


def test_strict_mode_failure_exits_with_message_instead_of_traceback(spark, tmp_path):
    tables_dir = write_tables(tmp_path, shops=[shop(7), shop(7)])
    with pytest.raises(
        SystemExit,
        match="registry_audit stopped: The registry repeats shop ids, such as 7",
    ):
        cli.main(
            [
                "registry_audit",
                tables_dir,
                "--strict",
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )


def test_output_dir_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report_turnover", "tables"])
    assert "required: --output-dir" in capsys.readouterr().err
