"""Tests for the command-line interface."""

import inspect
import re
from datetime import date
from pathlib import Path

import pytest

from ledgerspark import Period, Scope, Store
from ledgerspark.cli import build_parser, build_job_kwargs, main
from ledgerspark.jobs import discover_jobs
from tests.builders import entry, ledger, line
from tests.comparing import rows

JOBS = discover_jobs()
PARSER = build_parser()


def parse_job_arguments(command: str) -> dict:
    name, *options = command.split()
    return build_job_kwargs(
        JOBS[name], PARSER.parse_args([name, *options, "--data", "books"])
    )


def test_jobs_use_their_defaults_when_no_options_given():
    for name, job in JOBS.items():
        _, _, *parameters = inspect.signature(job).parameters.values()
        defaults = {
            parameter.name: parameter.default
            for parameter in parameters
            if parameter.name != "output"
        }
        assert parse_job_arguments(name) == defaults, name


def test_options_are_parsed_into_typed_arguments():
    kwargs = parse_job_arguments(
        "tax_report --period 2023-Q4 --comparisons 2022 --no-by-account --state all --partners 1 2 --units u"
    )
    assert kwargs["period"] == Period.quarter(2023, 4) and kwargs["comparisons"] == [
        Period.year(2022)
    ]
    assert kwargs["scope"] == Scope(state="all", partners=[1, 2], units=["u"])
    assert kwargs["by_account"] is False
    assert parse_job_arguments("aged_payables --as-of 2024-01-31")["as_of"] == date(
        2024, 1, 31
    )


@pytest.mark.parametrize("job", ["trial_balance", "chart_balances"])
def test_job_result_is_stored_and_printed(spark, books_dir, output, capsys, job):
    data_dir = books_dir(
        **ledger(entry(1, line("bank", 5), line("sales", -5, "trade")))
    )
    assert (
        main(
            [
                job,
                "--data",
                data_dir,
                "--output",
                output,
                "--period",
                "2024",
                "--units",
                "trade",
            ]
        )
        == 0
    )
    assert rows(
        Store(spark, output).read(job).where("closing != 0"), "account_key"
    ) == [("sales",)]
    assert "-5.00" in capsys.readouterr().out


def test_user_error_is_reported_in_one_line(spark, tmp_path, capsys):
    assert main(["trial_balance", "--data", str(tmp_path)]) == 2
    assert capsys.readouterr().err.startswith(
        "ledgerspark: There is no table journal_items"
    )


def test_exports_result_as_csv(spark, books_dir, output):
    data_dir = books_dir(partners=[{"partner_id": 1}])
    assert (
        main(
            [
                "partner_hierarchy",
                "--data",
                data_dir,
                "--output",
                output,
                "--export",
                "csv",
            ]
        )
        == 0
    )
    (csv_path,) = Path(output).glob("partner_hierarchy_csv/commit=1/*.csv")
    assert csv_path.read_text() == "ancestor_id,partner_id,hops,is_root\n1,1,0,true\n"


def test_job_docs_match_help_text():
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    descriptions = dict(
        re.findall(r"^\| `(\w+)` \|.*\| (.+) \|$", markdown, re.MULTILINE)
    )
    assert descriptions == {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
