"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_tables
from tillbook import cli
from tillbook.jobs import get_all_jobs
from tillbook.sources.shop import Shop


@pytest.mark.parametrize("arguments", [[], ["adjust_salaries"], ["stream_cashback"]])
def test_help_is_available(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: tillbook" in capsys.readouterr().out


def test_every_job_requires_only_data_dir():
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "folder"]).job is job


def test_options_are_parsed_to_declared_types():
    arguments = cli.build_parser().parse_args(
        ["stock_cover", "folder", "--as-of", "2024-02-29"]
    )
    assert arguments.as_of == date(2024, 2, 29)


@pytest.mark.parametrize(
    "command",
    ["payroll_by_role folder --percent 5,5", "adjust_salaries folder --adjustments 5"],
)
def test_malformed_options_are_rejected(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command.split())


def test_job_updates_store_and_writes_or_prints_result(
    spark, tmp_path, shop_dir, capsys
):
    data_dir = write_tables(
        tmp_path / "data", employees=[{"id": 1, "role": "CEO", "salary": 100}]
    )
    output_dir = str(tmp_path / "result")
    adjustment_args = ["--adjustments", "ceo=10", "CEO=-2.5"]
    cli.main(
        [
            "adjust_salaries",
            data_dir,
            "--shop-dir",
            shop_dir,
            "--output",
            output_dir,
            *adjustment_args,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "old_salary", "salary"
    ) == [(100, Decimal("107.25"))]
    assert Shop(spark, shop_dir).version == 1

    cli.main(["payroll_by_role", shop_dir, "--percent", "100"])
    assert "214.50" in capsys.readouterr().out
