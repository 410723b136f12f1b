"""Tests for loading the star schema from source files. All input files and their data errors are synthetic."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.operators.quality import QualityError
from claimdesk.plans.audit import count_keys, verify_star
from claimdesk.plans.facts import build_found_fact, build_loss_fact
from claimdesk.plans.star import Sources, load_star
from claimdesk.plans.stations import build_stations_dim
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT, STAR_TABLES, STATIONS, TIME
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.reports.headline import stored_rankings
from claimdesk.sources.feeds import FOUND_FEED, LOSS_FEED
from claimdesk.sources.landing import Landing
from tests.support.comparison import (
    assert_same_rows,
    to_sorted_rows,
    run_named_statement,
)
from tests.support.faults import Stopped, stop_at_move
from tests.support.source_files import (
    DEFAULT_FILES,
    STATION_RECORDS,
    run,
    write_source_files,
)
from tests.support.tables import (
    to_dataframe,
    parse_timestamp,
    list_parquet_files,
    append_landing_files,
    found,
    loss,
    station,
)


def list_star_table_files(warehouse) -> list[set[Path]]:
    return [list_parquet_files(spec.within(warehouse).folder) for spec in STAR_TABLES]


def test_load_builds_star_schema_used_by_rankings(spark, warehouse, tmp_path, capsys):
    assert (
        run(
            tmp_path,
            "load",
            "--input",
            write_source_files(tmp_path / "in"),
            "--output",
            warehouse.folder,
        )
        == 0
    )

    stations_df, time_df, losses_df, found_df = (
        spec.within(warehouse).read() for spec in STAR_TABLES
    )
    assert to_sorted_rows(stations_df) == [
        ("0087", "Central", 48.5, None, None, None, "07", None, None, 2, None),
        ("0088", "Central", None, None, None, None, "4X", None, None, 2, None),
        (
            UNKNOWN_STATION,
            UNKNOWN_STATION,
            -999.0,
            -999.0,
            *[UNKNOWN_STATION] * 5,
            -999,
            UNKNOWN_STATION,
        ),
    ]
    assert to_sorted_rows(time_df) == [
        (parse_timestamp("2016-01-01T11:00:00"), 12, 1, 53, 1, 2016, "Fri"),
        (parse_timestamp("2019-03-30T11:00:00"), 12, 30, 13, 3, 2019, "Sat"),
        (parse_timestamp("2019-03-31T10:00:00"), 12, 31, 13, 3, 2019, "Sun"),
        (parse_timestamp("2019-12-31T23:30:00"), 0, 1, 1, 1, 2020, "Wed"),
        (None,) * 7,
    ]
    assert to_sorted_rows(losses_df.drop(LOSS_FACT.key)) == [
        (
            parse_timestamp("2016-01-01T11:00:00"),
            UNKNOWN_STATION,
            "bag",
            "a/b: c",
            None,
            None,
            None,
        ),
        *[
            (
                parse_timestamp("2019-12-31T23:30:00"),
                "0087",
                "bag",
                "a/b: c",
                4.5,
                4.5,
                3.25,
            )
        ]
        * 2,
        (None, "0088", "bag", None, None, None, None),
    ]
    assert to_sorted_rows(
        found_df.select("recovery_date", "delay_before_recovery")
    ) == [
        (parse_timestamp("2019-03-31T10:00:00"), 0.0),
        (parse_timestamp("2019-03-31T10:00:00"), 23.0),
        *[(None, None)] * 2,
    ]
    assert list_parquet_files(f"{warehouse.folder}/time/year=2020/month=1")
    assert list_parquet_files(
        f"{warehouse.folder}/declared_and_found/station_id=0087/property_type=bags"
    )

    rankings = [
        to_sorted_rows(ranking_df) for ranking_df in stored_rankings(warehouse).values()
    ]
    assert rankings == [
        [("Central", 3)],
        [(2016, 1), (2020, 2), (None, 1)],
        [("Central", 50.0)],
    ]
    assert run(tmp_path, "rankings", "--warehouse", warehouse.folder) == 0
    assert run(tmp_path, "verify", "--warehouse", warehouse.folder) == 0

    for output in (capsys.readouterr().out, (tmp_path / "run.log").read_text()):
        assert "table temperature: check range repaired (observed 1)" in output
        assert "table declared_and_found: check range repaired (observed 1)" in output
        assert "table time: check unique_key passed" in output


@pytest.mark.parametrize(
    ("changes", "statuses"),
    [
        ({"stations.json": ["[]"]}, ["failed", "skipped", "skipped", "skipped"]),
        (
            {"losses.csv": [LOSS_FEED.header]},
            ["written", "written", "failed", "skipped"],
        ),
        (
            {
                "temperatures.csv": [
                    *DEFAULT_FILES["temperatures.csv"],
                    "2020-01-01;07;;;;",
                ]
            },
            ["written", "written", "failed", "skipped"],
        ),
        (
            {"found.csv": [FOUND_FEED.header]},
            ["written", "written", "written", "failed"],
        ),
    ],
    ids=["no stations", "no losses", "a reading twice", "no finds"],
)
def test_failed_quality_check_aborts_load_and_skips_remaining_tables(
    spark, warehouse, tmp_path, changes, statuses
):
    load_star(
        Sources.from_files(spark, write_source_files(tmp_path / "good")), warehouse
    )
    files_before = list_star_table_files(warehouse)
    result = load_star(
        Sources.from_files(spark, write_source_files(tmp_path / "bad", changes)),
        warehouse,
    )

    assert [table.status for table in result.tables] == statuses
    assert [table.row_count is None for table in result.tables] == [
        status != "written" for status in statuses
    ]
    assert [
        old == new for old, new in zip(files_before, list_star_table_files(warehouse))
    ] == [s != "written" for s in statuses]
    with pytest.raises(QualityError):
        result.raise_on_failure()


def test_load_command_exits_nonzero_on_failed_quality_check(spark, warehouse, tmp_path):
    input_dir = write_source_files(
        tmp_path / "in", {"register.json": [json.dumps([station("1", platforms=0)])]}
    )
    assert (
        run(
            tmp_path,
            "load",
            "--input",
            input_dir,
            "--output",
            warehouse.folder,
            "--stations",
            "register.json",
        )
        == 1
    )
    assert (
        "table stations: check min failed (observed 0)"
        in (tmp_path / "run.log").read_text()
    )


@pytest.mark.parametrize(
    "header", [FOUND_FEED.header.upper(), ";".join(reversed(FOUND_FEED.labels))]
)
def test_invalid_header_aborts_load_before_any_write(
    spark, warehouse, tmp_path, header
):
    input_dir = write_source_files(
        tmp_path / "in", {"found.csv": [header, *DEFAULT_FILES["found.csv"][1:]]}
    )
    assert (
        run(tmp_path, "load", "--input", input_dir, "--output", warehouse.folder) == 2
    )
    assert not any(list_star_table_files(warehouse))


def test_interrupted_load_resumes_without_rewriting_completed_tables(
    spark, warehouse, tmp_path
):
    sources = Sources.from_files(spark, write_source_files(tmp_path / "in"))
    with stop_at_move(when=lambda target: LOSS_FACT.name in target), pytest.raises(
        Stopped
    ):
        load_star(sources, warehouse, "nightly")
    dimension_files = list_star_table_files(warehouse)[:2]
    assert not LOSS_FACT.within(warehouse).exists()

    resumed_result = load_star(sources, warehouse, "nightly")
    assert [
        (table.finished_in_run, table.row_count) for table in resumed_result.tables
    ] == [(1, 3), (1, 5), (2, 4), (2, 4)]
    assert list_star_table_files(warehouse)[:2] == dimension_files
    assert all(
        row_count == key_count
        for _, row_count, key_count in to_sorted_rows(count_keys(warehouse))
    )

    reload_result = load_star(sources, warehouse)
    assert [
        (table.finished_in_run, table.row_count) for table in reload_result.tables
    ] == [(1, 3), (1, 5), (1, 4), (1, 4)]


def test_verify_star_detects_orphaned_fact_rows(spark, warehouse, tmp_path):
    load_star(Sources.from_files(spark, write_source_files(tmp_path / "in")), warehouse)
    stations_table = STATIONS.within(warehouse)
    time_table = TIME.within(warehouse)
    stations_table.write(stations_table.read().filter("station_id != '0087'"))
    time_table.write(time_table.read().filter("year != 2019"))
    assert to_sorted_rows(verify_star(warehouse))[:2] == [
        (FOUND_FACT.name, 4, 2, 2, 4),
        (LOSS_FACT.name, 4, 3, 2, 1),
    ]
    assert run(tmp_path, "verify", "--warehouse", warehouse.folder) == 1


@pytest.mark.parametrize(
    ("records", "failing"),
    [
        ([station("1"), station("1", recordid="again")], "unique_key"),
        ([station("1"), station(None)], "unique_key"),
        ([station("1"), station("2", platforms=0)], "min"),
        ([station("1", platforms=None), station("2", platforms=2**40)], "min"),
    ],
)
def test_invalid_station_records_do_not_overwrite_dimension(
    spark, warehouse, tmp_path, records, failing
):
    initial_rows = to_sorted_rows(
        build_stations_dim(
            spark,
            append_landing_files(tmp_path / "good", station_records=STATION_RECORDS),
            warehouse.folder,
        )
    )
    with pytest.raises(QualityError, match=f"table stations: check {failing} failed"):
        build_stations_dim(
            spark,
            append_landing_files(tmp_path / "bad", station_records=records),
            warehouse.folder,
        )
    assert to_sorted_rows(STATIONS.within(warehouse).read()) == initial_rows


def test_repair_count_excludes_dropped_fact_rows(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "claimdesk")
    found_objects = [
        found("2019-01-02", "2019-01-01", station_id)
        for station_id in ("0087", None, "unlisted")
    ]
    build_found_fact(
        spark,
        append_landing_files(
            tmp_path,
            found_objects=found_objects,
            station_records=STATION_RECORDS,
            county_temperatures=[],
        ),
    )
    assert "table declared_and_found: check range repaired (observed 2)" in caplog.text


def test_stored_rankings_match_reference_sql_on_landing_tables(
    spark, warehouse, small_sample
):
    load_star(
        Sources.from_landing(Landing(spark, small_sample)), warehouse
    ).raise_on_failure()
    statement_names = [
        "top_stations_by_losses",
        "top_years_by_losses",
        "station_recovery_rate",
    ]
    for ranking_df, statement_name in zip(
        stored_rankings(warehouse).values(), statement_names, strict=True
    ):
        assert_same_rows(ranking_df, run_named_statement(statement_name, small_sample))


def test_time_dimension_null_member_is_optional(spark):
    losses_df = to_dataframe(
        spark, "loss_reports", [loss(None), loss(None), loss("2019-01-01")]
    )
    assert [
        build_time_dimension(losses_df, keep_null_member=keep).count()
        for keep in (True, False)
    ] == [2, 1]


def test_time_dimension_preserves_microsecond_precision(spark):
    timestamps = [
        "1969-12-31T23:59:00",
        "1969-12-31T23:59:59.999999",
        "2020-01-01T00:00:59",
        "2020-01-01T00:00:59.5",
        None,
    ]
    time_df = build_time_dimension(
        to_dataframe(spark, "loss_reports", map(loss, timestamps * 2))
    )
    assert to_sorted_rows(time_df.select(TIME.key)) == [
        (parse_timestamp(ts),) for ts in timestamps
    ]


def test_time_dimension_files_are_sorted_and_zstd_compressed(
    spark, warehouse, tmp_path
):
    losses = [loss(f"2020-01-01T12:{n % 60:02}:{n // 60:02}") for n in range(3600)]
    tables = {
        "found_objects": [found("2020-01-02")],
        "station_records": [station("001")],
        "county_temperatures": [],
    }
    load_star(
        Sources.from_landing(
            Landing(
                spark, append_landing_files(tmp_path, loss_reports=losses, **tables)
            )
        ),
        warehouse,
    )
    files = [
        pq.ParquetFile(file)
        for file in list_parquet_files(TIME.within(warehouse).folder)
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    assert all(
        (timestamps := file.read()[TIME.key].to_pylist()) == sorted(timestamps)
        for file in files
    )
