"""Tests for incremental star schema refreshes, atomic versioning and stable IDs. All input files are synthetic."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.maintenance.daily_losses import append_loss_exports
from claimdesk.maintenance.dashboard import DASHBOARD_TABLE, refresh_daily_dashboard
from claimdesk.maintenance.found_updates import MERGED_TABLE, merge_found_updates
from claimdesk.maintenance.reconciliation import reconcile_loss_fact
from claimdesk.maintenance.refresh import refresh_star_schema
from claimdesk.operators.quality import QualityError
from claimdesk.plans.downloads import QUARANTINE_TABLE, load_raw_downloads
from claimdesk.plans.facts import build_found_fact
from claimdesk.plans.numbering import number_loss_exports
from claimdesk.plans.star import facts_with_dimensions
from claimdesk.plans.star_versions import (
    STAR_STORE,
    open_star,
    publish_star_version,
    star_summary,
)
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT, TIME
from claimdesk.reports.headline import stored_rankings
from claimdesk.sinks.versions import VersionStore
from claimdesk.streaming.losses import MONITOR_TABLE, stream_export_monitor
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import (
    assert_same_rows,
    to_sorted_rows,
    run_named_statement,
)
from tests.support.faults import Stopped, stop_at_move
from tests.support.source_files import DEFAULT_FILES, run
from tests.support.tables import (
    parse_timestamp,
    list_parquet_files,
    append_landing_files,
    found,
    loss,
    make_reading,
    make_revision,
    station,
    update,
)

NOON = "2020-01-01T12:00"
INITIAL_BATCH = {
    "loss_reports": [
        loss(NOON, exported="2020-01-02"),
        *[loss(NOON, "closed", exported="2020-01-02")] * 2,
    ],
    "found_objects": [found(NOON), found(NOON, nature="hat")],
    "station_records": [station("001", "Open")],
    "county_temperatures": [make_reading("2020-01-01")],
    **dict.fromkeys(("found_updates", "temperature_revisions", "station_editions"), []),
}
INCREMENTAL_BATCH = {
    "found_updates": [update(1, "2021-01-02", found(NOON, "2021-01-01T12:00"))],
    "temperature_revisions": [
        make_revision(1, "2020-02-01", make_reading("2020-01-01", mean=7.0))
    ],
    "station_editions": [
        station("closed", "Gone", platforms=0, year=2019),
        station("001", "Old name", year=2019),
    ],
}


def test_refresh_applies_updates_revisions_and_closed_stations(
    spark, warehouse, tmp_path
):
    def collect_rankings():
        return [
            to_sorted_rows(ranking_df)
            for ranking_df in stored_rankings(warehouse).values()
        ]

    data_dir = append_landing_files(tmp_path, **INITIAL_BATCH)
    refresh_star_schema(spark, data_dir, warehouse.folder)
    assert collect_rankings() == [[("Open", 1)], [(2020, 1)], []]

    facts_df = refresh_star_schema(
        spark, append_landing_files(tmp_path, **INCREMENTAL_BATCH), warehouse.folder
    )
    assert to_sorted_rows(facts_df.select("avg_temperature")) == [(7.0,)] * 5
    assert collect_rankings() == [
        [("Gone", 2), ("Open", 1)],
        [(2020, 3)],
        [("Open", 50.0)],
    ]

    # Subsequent appends and rebuilds must preserve the incremental changes.
    append_landing_files(
        tmp_path, loss_reports=[loss(NOON, "closed", exported="2020-01-03")]
    )
    assert (
        to_sorted_rows(
            append_loss_exports(spark, data_dir, warehouse.folder).select(
                "avg_temperature"
            )
        )
        == [(7.0,)] * 4
    )
    assert {
        row[-1]
        for row in to_sorted_rows(
            reconcile_loss_fact(spark, data_dir, warehouse.folder)
        )
    } == {"same"}
    rebuilt_df = build_found_fact(spark, data_dir, warehouse.folder).select(
        "delay_before_recovery", "avg_temperature"
    )
    assert to_sorted_rows(rebuilt_df) == [(366 * 24, 7.0), (None, 7.0)]


def test_load_downloads_loads_valid_data_and_records_rejects(
    spark, warehouse, tmp_path
):
    downloads = {
        "losses/monday.csv": DEFAULT_FILES["losses.csv"],
        "losses/headless file.csv": DEFAULT_FILES["losses.csv"][1:],
        "losses/empty.csv": [],
        "temperatures/old.csv": DEFAULT_FILES["temperatures.csv"],
        "temperatures/new.csv": [
            DEFAULT_FILES["temperatures.csv"][0],
            "2020-01-01;07;;1;9;5",
            "2020-01-01;07;;1;9;6",
        ],
        "stations/old.json": DEFAULT_FILES["stations.json"],
        "stations/new.json": [
            json.dumps(station("0087", name)) for name in ("Renamed", "Renamed again")
        ],
        "stations/error.json": ["Try later."],
    }
    for mtime, (name, lines) in enumerate(downloads.items()):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    assert (
        run(
            tmp_path,
            "load-downloads",
            "--input",
            str(tmp_path / "in"),
            "--output",
            warehouse.folder,
        )
        == 0
    )

    assert to_sorted_rows(
        facts_with_dimensions(warehouse).select(
            "station_name", "year", "avg_temperature"
        )
    ) == [
        ("Central", None, None),
        (UNKNOWN_STATION, 2016, None),
        *[("Renamed again", 2020, 6.0)] * 2,
    ]
    assert to_sorted_rows(
        warehouse.table(QUARANTINE_TABLE).read().select("station_id", "line_no")
    ) == [("0099", 6)]
    rejected_files_df = (
        warehouse.table("refused_losses_files").read().select("file_id", "reason")
    )
    assert to_sorted_rows(rejected_files_df) == [(2, "wrong_header"), (3, "no_header")]
    assert to_sorted_rows(warehouse.table("refused_station_files").read()) == [
        (8, "not_json_records")
    ]
    assert (
        f"table {FOUND_FACT.name}: check non_empty noted"
        in (tmp_path / "run.log").read_text()
    )


@pytest.mark.parametrize(
    "job, name, table",
    [
        (refresh_daily_dashboard, DASHBOARD_TABLE, DASHBOARD_TABLE),
        (merge_found_updates, MERGED_TABLE, MERGED_TABLE),
        (publish_star_version, STAR_STORE, LOSS_FACT.name),
    ],
)
def test_snapshot_isolation_across_interrupted_and_successful_publishes(
    spark, warehouse, tmp_path, job, name, table
):
    job(spark, append_landing_files(tmp_path, **INITIAL_BATCH), warehouse.folder)
    store = VersionStore(warehouse, name)
    snapshot_df = store.open()[table]
    parquet_dfs = [spark.read.parquet(folder) for folder in store.open().folders(table)]
    initial_rows = to_sorted_rows(snapshot_df)
    initial_files = list_parquet_files(store.data_folder)

    data_dir = append_landing_files(
        tmp_path, loss_reports=[loss(NOON)], **INCREMENTAL_BATCH
    )
    with stop_at_move(), pytest.raises(Stopped):
        job(spark, data_dir, warehouse.folder)
    assert (store.latest_number(), to_sorted_rows(store.open()[table])) == (
        1,
        initial_rows,
    )

    with stop_at_move(1):
        job(spark, data_dir, warehouse.folder)
    assert (
        to_sorted_rows(snapshot_df)
        == to_sorted_rows(store.open(1)[table])
        == initial_rows
        != to_sorted_rows(store.open()[table])
    )
    assert sum(df.count() for df in parquet_dfs) == len(
        initial_rows
    ) and initial_files < list_parquet_files(store.data_folder)
    with pytest.raises(FileExistsError):
        store.publish(store.open(1).tables, after=1)


def test_failed_quality_check_blocks_publishing_all_star_tables(
    spark, warehouse, tmp_path, capsys
):
    initial_summary = to_sorted_rows(
        publish_star_version(
            spark,
            append_landing_files(tmp_path / "good", **INITIAL_BATCH),
            warehouse.folder,
        )
    )
    assert [row[1:] for row in initial_summary] == [
        (1, 2, parse_timestamp(NOON)),
        (1, 1, parse_timestamp(NOON)),
        (1, 2, None),
        (1, 2, parse_timestamp(NOON)),
    ]
    with pytest.raises(QualityError, match=FOUND_FACT.name):
        publish_star_version(
            spark,
            append_landing_files(
                tmp_path / "bad", **INITIAL_BATCH | {"found_objects": []}
            ),
            warehouse.folder,
        )
    assert to_sorted_rows(star_summary(open_star(warehouse))) == initial_summary
    assert (
        run(tmp_path, "open-version", "--warehouse", warehouse.folder, "--number", "1")
        == 0
    )
    assert "version 1 of table stations: 2 rows" in capsys.readouterr().out


def test_gapless_ids_are_independent_of_row_order_file_layout_and_batching(
    spark, warehouse, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    losses = tables["loss_reports"][::-1]
    cutoff_date = date(2019, 7, 7)
    data_dir = append_landing_files(tmp_path, **tables | {"loss_reports": []})
    for is_before_cutoff in (True, False):
        batch_rows = [
            row
            for row in losses
            if (row["export_date"] < cutoff_date) == is_before_cutoff
        ]
        for file_index in range(3):
            append_landing_files(tmp_path, loss_reports=batch_rows[file_index::3])
        files_before = list_parquet_files(LOSS_FACT.within(warehouse).folder)
        facts_df = number_loss_exports(spark, data_dir, warehouse.folder)
    assert files_before and files_before < list_parquet_files(
        LOSS_FACT.within(warehouse).folder
    )
    assert_same_rows(facts_df, run_named_statement("number_loss_exports", awkward))

    append_landing_files(tmp_path, loss_reports=[loss(NOON, exported="1990-01-01")])
    with pytest.raises(ValueError, match="too late"):
        number_loss_exports(spark, data_dir, warehouse.folder)


def test_export_monitor_reads_only_affected_month_partitions(
    spark, warehouse, tmp_path
):
    exports = [loss(NOON, exported=day) for day in ("2020-01-02", "2020-02-02")]
    stream_export_monitor(
        spark,
        append_landing_files(tmp_path, loss_reports=exports, station_records=[]),
        warehouse.folder,
    )
    [january_file] = list_parquet_files(
        f"{warehouse.folder}/{MONITOR_TABLE}/month=2020-01-01"
    )
    # Corrupt the January partition so the micro-batch fails if it reads it.
    january_file.write_bytes(b"no longer Parquet")
    monitor_df = stream_export_monitor(
        spark,
        append_landing_files(tmp_path, loss_reports=exports[1:]),
        warehouse.folder,
    )
    assert to_sorted_rows(monitor_df.filter("month = '2020-02-01'")) == [
        (date(2020, 2, 2), 2, 0, 0, 2, 2, 32)
    ]


def test_publish_preserves_time_dimension_range_partitioning(
    spark, warehouse, tmp_path
):
    losses = [loss(f"2020-01-01T{n % 24:02}:{n // 24:02}") for n in range(1440)]
    tables = {
        "found_objects": [found("2020-01-01")],
        "station_records": [station("001")],
        "county_temperatures": [],
    }
    publish_star_version(
        spark,
        append_landing_files(tmp_path, loss_reports=losses, **tables),
        warehouse.folder,
    )
    [year_dir] = [
        folder
        for folder in open_star(warehouse).folders(TIME.name)
        if folder.endswith("year=2020")
    ]
    timestamps_per_file = sorted(
        pq.ParquetFile(file).read()[TIME.key].to_pylist()
        for file in list_parquet_files(year_dir)
    )
    assert len(timestamps_per_file) == spark.sparkContext.defaultParallelism
    assert [ts for timestamps in timestamps_per_file for ts in timestamps] == sorted(
        row["date_and_time"] for row in losses
    )
