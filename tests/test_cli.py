"""Tests for the CLI. Star schema commands are covered by the star schema tests."""

from pathlib import Path

import pytest

from claimdesk.cli import main
from claimdesk.jobs import JOBS
from claimdesk.plans.tables import LOSS_FACT
from claimdesk.sinks.versions import VersionStore
from tests.support.comparison import assert_same_rows, run_named_statement
from tests.support.source_files import write_source_files
from tests.support.tables import (
    list_parquet_files,
    append_landing_files,
    found,
    loss,
    station,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*args, "--log-file", str(tmp_path / "run.log")])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_every_job_is_documented():
    catalog = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        job for job in JOBS if f"`{job.__name__.replace('_', '-')}`" not in catalog
    ] == []


def test_save_option_writes_result_to_parquet(spark, run, small_sample, tmp_path):
    assert (
        run(
            "recovery-by-property",
            "--data",
            small_sample,
            "--save",
            str(tmp_path / "result"),
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_named_statement("recovery_by_property", small_sample),
    )


def test_job_parameters_are_exposed_as_cli_options(spark, run, small_sample, tmp_path):
    assert (
        run(
            "top-stations-by-losses",
            "--data",
            small_sample,
            "--top",
            "3",
            "--save",
            str(tmp_path / "top"),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert (
        run("station-catchment-clusters", "--data", small_sample, "--radius-km", "0.1")
        == 2
    )
    assert "too small for the grid" in (tmp_path / "run.log").read_text()


def test_check_exits_nonzero_on_failures_but_not_on_repairs(
    run, small_sample, awkward, capsys
):
    assert run("check", "--data", small_sample) == 0
    assert capsys.readouterr().out.count(": check ") == 11
    assert run("check", "--data", awkward) == 1


def test_daily_workflow_appends_compacts_and_refreshes_dashboard(
    spark, run, warehouse, tmp_path
):
    losses = [
        loss("2020-01-01", exported="2020-01-02"),
        loss("2020-01-02", exported="2020-01-03"),
    ]
    dimensions = {"station_records": [station("001")], "county_temperatures": []}
    data_dir = append_landing_files(
        tmp_path, loss_reports=losses, found_objects=[], **dimensions
    )
    path_args = ["--data", data_dir, "--warehouse", warehouse.folder]
    fact_table = LOSS_FACT.within(warehouse)

    assert run("append-loss-exports", *path_args, "--export-date", "2020-01-02") == 0
    assert fact_table.read().count() == 1
    assert run("append-loss-exports", *path_args) == 0
    assert run("compact-table", "--warehouse", warehouse.folder) == 0
    assert (fact_table.read().count(), len(list_parquet_files(fact_table.folder))) == (
        2,
        1,
    )
    assert run("refresh-daily-dashboard", *path_args) == 0
    assert (
        VersionStore(warehouse, "daily_dashboard").open()["daily_dashboard"].count()
        == 2
    )


def test_preview_can_disable_cell_truncation(run, tmp_path, capsys):
    data_dir = append_landing_files(
        tmp_path,
        found_objects=[
            found("2020-01-01", nature="a rather long description of a scarf")
        ],
    )
    assert run("preview-found-objects", "--data", data_dir, "--no-cut-cells") == 0
    assert "a rather long description of a scarf" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("file", "options", "expected"),
    [
        (
            "losses.csv",
            ["--key", "Date"],
            ["CodeUIC:string", "|CodeUIC|5|1|", "|5|1|2|"],
        ),
        (
            "temperatures.csv",
            [],
            ["Date:date", "CodeINSEEdépartement:string", "TMin(°C):double", "|2|0|0|"],
        ),
        (
            "stations.json",
            ["--select", "fields.*", "--key", "gare_nbpltf"],
            ["|wgs_84|2|2|", "|2|0|1|"],
        ),
    ],
)
def test_explore_profiles_raw_file(run, tmp_path, capsys, file, options, expected):
    assert (
        run(
            "explore",
            "--file",
            f"{write_source_files(tmp_path / 'in')}/{file}",
            *options,
        )
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert [text for text in expected if text not in output] == []
