"""Tests for the command-line interface."""

import inspect

import pytest

from reviewmill import cli
from reviewmill.sources.inputs import read
from reviewmill.sources.warehouse import AUDIT_LOG, Y_REVIEWS
from tests.support import land_json_lines


def run(spark, *args: object) -> int:
    return cli.run_command(
        spark, cli.build_parser().parse_args([str(arg) for arg in args])
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_required_argument_has_an_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([name, "--help"])
    help_text = capsys.readouterr().out
    _, *params = inspect.signature(cli.COMMANDS[name]).parameters.values()
    required = [
        param.name.replace("_", "-") for param in params if param.default is param.empty
    ]
    assert all(
        ("--onnx-model" if option == "model" else f"--{option}") in help_text
        for option in required
    )


def test_report_accepts_options_and_saves_output(spark, awkward, tmp_path):
    options = (
        "--data",
        awkward,
        "--years",
        1970,
        2020,
        "--selection",
        '{"year": [1970]}',
        "--save",
        tmp_path / "out",
    )
    assert run(spark, "filter-facets", *options) == 0
    assert {
        review.year for review in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {1970}


def test_report_on_warehouse_table_does_not_require_raw_data(
    spark, awkward, warehouse, capsys
):
    assert (
        run(
            spark,
            "enrich-scored-reviews",
            "--data",
            awkward,
            "--warehouse",
            warehouse.root,
        )
        == 0
    )
    assert (
        run(
            spark,
            "dashboard-kpis",
            "--input",
            f"topic_input=warehouse:{warehouse.root}",
        )
        == 0
    )
    assert "net_rating" in capsys.readouterr().out


def test_failed_dataset_returns_nonzero_exit_code(
    spark, awkward, warehouse, tmp_path, capsys
):
    options = (
        "--input",
        f"y_reviews=json-lines:{tmp_path}/absent",
        "--now",
        "2024-01-05 01:00",
    )
    assert (
        run(
            spark,
            "load-history",
            "--data",
            awkward,
            "--warehouse",
            warehouse.root,
            *options,
        )
        == 1
    )
    assert "y_reviews" in capsys.readouterr().err
    assert warehouse.read(AUDIT_LOG).filter("log_date = '2024-01-05'").count() == 4


def test_stream_processes_available_data_and_exits(spark, awkward, warehouse, tmp_path):
    landing = land_json_lines(read(spark, awkward, "y_reviews"), tmp_path / "landing")
    options = (
        "--data",
        awkward,
        "--input",
        f"y_reviews=json-lines:{landing.path}",
        "--warehouse",
        warehouse.root,
    )
    assert run(spark, "stream-y-reviews", *options) == 0
    assert not warehouse.read(Y_REVIEWS).isEmpty()


def test_missing_location_error_includes_dataset_name(spark, capsys):
    assert run(spark, "empty-elite-share") == 1
    assert "y_users" in capsys.readouterr().err


def test_rejects_unknown_input_format(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["profile-tables", "--input", "y_users=pickle:users"]
        )
    assert "json-lines" in capsys.readouterr().err
