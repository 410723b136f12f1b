"""Tests for loading source files into the landing folder. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest

from claimdesk.ingest.csv_lines import ingest_loss_csv
from claimdesk.ingest.headers import audit_export_headers
from claimdesk.ingest.json_files import ingest_station_json
from claimdesk.maintenance.daily_losses import append_loss_exports
from claimdesk.maintenance.station_editions import station_history
from claimdesk.maintenance.temperatures import upsert_temperatures
from claimdesk.profiling.raw_sources import profile_null_counts, profile_sources
from claimdesk.sources.landing import Landing
from claimdesk.streaming.losses import stream_export_monitor, stream_loss_fact
from claimdesk.streaming.recoveries import stream_recovery_state
from tests.support.comparison import to_sorted_rows
from tests.support.source_files import DEFAULT_FILES, run, write_source_files
from tests.support.tables import parse_timestamp


def run_land_command(tmp_path, input_dir: str, export_date: str) -> int:
    return run(
        tmp_path,
        "land",
        "--input",
        input_dir,
        "--data",
        str(tmp_path / "data"),
        "--export-date",
        export_date,
    )


def publish(tmp_path, table: str, lines: list[str], publish_date: str) -> None:
    file = tmp_path / "publication"
    file.write_text("\n".join(lines), encoding="utf-8")
    options = [
        "--file",
        str(file),
        "--table",
        table,
        "--published",
        publish_date,
        "--data",
        str(tmp_path / "data"),
    ]
    assert run(tmp_path, "land-publication", *options) == 0


def test_profiles_raw_landed_sources(spark, tmp_path):
    assert (
        run_land_command(tmp_path, write_source_files(tmp_path / "in"), "2020-01-02")
        == 0
    )
    data_dir = str(tmp_path / "data")
    assert to_sorted_rows(
        profile_sources(spark, data_dir).select("source", "n_rows", "duplicate_rows")
    ) == [
        ("county_temperatures", 2, 0),
        ("found_objects", 4, 1),
        ("loss_reports", 5, 1),
        ("station_records", 2, 0),
    ]
    assert ("loss_reports", "station_id", 5, 1) in to_sorted_rows(
        profile_null_counts(spark, data_dir)
    )


def test_each_export_is_landed_and_streamed_exactly_once(spark, warehouse, tmp_path):
    input_dir = write_source_files(tmp_path / "in")
    for export_date in ("2020-01-02", "2020-01-03", "2020-01-02"):
        assert run_land_command(tmp_path, input_dir, export_date) == 0
        exports_df = stream_export_monitor(
            spark, str(tmp_path / "data"), warehouse.folder
        )
    assert to_sorted_rows(exports_df.select("export_date", "n_rows")) == [
        (date(2020, 1, 2), 5),
        (date(2020, 1, 3), 5),
    ]


def test_append_does_not_duplicate_loaded_snapshot(spark, warehouse, tmp_path):
    input_dir = write_source_files(tmp_path / "in")
    data_dir = str(tmp_path / "data")
    assert (
        run(tmp_path, "load", "--input", input_dir, "--output", warehouse.folder) == 0
    )
    for export_date in ("2020-01-02", "2020-01-03", "2020-01-04"):
        run_land_command(tmp_path, input_dir, export_date)

    with pytest.raises(ValueError, match="Name the first export date"):
        append_loss_exports(spark, data_dir, warehouse.folder)
    assert (
        append_loss_exports(spark, data_dir, warehouse.folder, date(2020, 1, 3)).count()
        == 2 * 4
    )
    assert append_loss_exports(spark, data_dir, warehouse.folder).count() == 3 * 4


def test_append_rejects_table_written_by_stream(spark, warehouse, tmp_path):
    run_land_command(tmp_path, write_source_files(tmp_path / "in"), "2020-01-02")
    assert (
        stream_loss_fact(spark, str(tmp_path / "data"), warehouse.folder).count() == 4
    )
    with pytest.raises(ValueError, match="fed by a stream"):
        append_loss_exports(spark, str(tmp_path / "data"), warehouse.folder)


def test_publications_land_once_with_dates_and_sequential_ids(spark, tmp_path):
    run_land_command(tmp_path, write_source_files(tmp_path / "in"), "2020-01-02")
    data_dir = str(tmp_path / "data")
    header = DEFAULT_FILES["temperatures.csv"][0]
    for publish_date, avg_temperature in [
        ("2020-03-01", 8),
        ("2020-02-01", 7),
        ("2020-03-01", 9),
    ]:
        publish(
            tmp_path,
            "temperature_revisions",
            [header, f"2020-01-01;07;Seven;1;9;{avg_temperature}"],
            publish_date,
        )
        publish(tmp_path, "found_updates", DEFAULT_FILES["found.csv"][:2], publish_date)
        publish(
            tmp_path, "station_editions", DEFAULT_FILES["stations.json"], publish_date
        )

    readings_df = upsert_temperatures(spark, data_dir)
    assert to_sorted_rows(readings_df.select("revision_id", "avg_temperature")) == [
        (1, 8),
        (None, 0.5),
    ]
    assert to_sorted_rows(
        Landing(spark, data_dir)["found_updates"].select("update_id")
    ) == [(1,), (2,)]
    states_df = stream_recovery_state(spark, data_dir).select(
        "published_at", "state", "n_updates"
    )
    assert to_sorted_rows(states_df) == [
        (parse_timestamp("2020-03-01T00:00+01:00"), "recovered", 2)
    ]
    assert (
        to_sorted_rows(station_history(spark, data_dir).select("valid_from"))
        == [(2020,)] * 2
    )


def test_empty_snapshot_does_not_overwrite_existing_data(spark, tmp_path):
    run_land_command(tmp_path, write_source_files(tmp_path / "full"), "2020-01-02")
    assert (
        run_land_command(
            tmp_path,
            write_source_files(
                tmp_path / "empty", {"found.csv": DEFAULT_FILES["found.csv"][:1]}
            ),
            "2020-01-03",
        )
        == 1
    )
    assert Landing(spark, str(tmp_path / "data"))["found_objects"].count() == 4


def test_ingest_jobs_read_landed_raw_downloads(spark, tmp_path):
    downloads = {
        "losses/monday.csv": DEFAULT_FILES["losses.csv"],
        "losses/tuesday.csv": DEFAULT_FILES["losses.csv"][1:],
        "found/monday.csv": DEFAULT_FILES["found.csv"],
        "stations/page-1.json": DEFAULT_FILES["stations.json"],
        "stations/page-2.json": ["Try", "later."],
    }
    for name, lines in downloads.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
    data_dir = str(tmp_path / "data")
    assert (
        run(
            tmp_path,
            "land-downloads",
            "--input",
            str(tmp_path / "in"),
            "--data",
            data_dir,
        )
        == 0
    )

    audit_df = audit_export_headers(spark, data_dir).select(
        "feed", "verdict", "data_lines"
    )
    assert to_sorted_rows(audit_df) == [
        ("found", "ok", 4),
        ("losses", "missing", 4),
        ("losses", "ok", 5),
    ]
    assert ingest_loss_csv(spark, data_dir).count() == 5
    assert to_sorted_rows(
        ingest_station_json(spark, data_dir).select("station_id")
    ) == [("0087",), ("0088",)]
