"""Tests that table maintenance is idempotent, handles out-of-order input and recovers from interruptions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from claimdesk.domain import OBJECT_KEY, TEMPERATURE_COLUMNS
from claimdesk.maintenance.compaction import compact, compact_facts
from claimdesk.maintenance.daily_losses import append_loss_exports
from claimdesk.maintenance.dashboard import DASHBOARD_TABLE, refresh_daily_dashboard
from claimdesk.maintenance.found_updates import (
    merge_found_updates,
    merge_updates,
    recovery_history,
)
from claimdesk.maintenance.new_instants import extend_time_dim
from claimdesk.maintenance.reconciliation import reconcile_loss_fact
from claimdesk.maintenance.station_editions import (
    gate_station_editions,
    merge_edition,
    upsert_station_editions,
)
from claimdesk.maintenance.temperatures import (
    backfill_fact_temperatures,
    merge_revisions,
    upsert_temperatures,
)
from claimdesk.operators.quality import QualityError
from claimdesk.plans.facts import build_loss_fact
from claimdesk.plans.tables import LOSS_FACT, STATIONS, TIME
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import WriteMode
from claimdesk.sources.landing import Landing
from tests.support.comparison import (
    assert_same_rows,
    sort_rows,
    to_sorted_rows,
    run_named_statement,
)
from tests.support.faults import Stopped, stop_at_move
from tests.support.tables import (
    to_dataframe,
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

DIMENSIONS = {
    "station_records": [station("001"), station("002", county="4X")],
    "county_temperatures": [make_reading("2020-01-01")],
}


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_restarted_daily_load_appends_rows_exactly_once(
    spark, warehouse, tmp_path, moves
):
    export_dates = ("2020-01-02", "2020-01-03")
    losses = [
        loss("2020-01-01", station_id, exported=day)
        for station_id in ("001", "001", "002")
        for day in export_dates
    ]
    data_dir = append_landing_files(tmp_path, loss_reports=losses, **DIMENSIONS)
    append_loss_exports(spark, data_dir, warehouse.folder, date(2020, 1, 2))
    with stop_at_move(moves), pytest.raises(Stopped):
        append_loss_exports(spark, data_dir, warehouse.folder, date(2020, 1, 3))
    facts_df = append_loss_exports(spark, data_dir, warehouse.folder, date(2020, 1, 3))
    assert facts_df.count() == facts_df.select(LOSS_FACT.key).distinct().count() == 6


def test_daily_loads_append_incrementally_after_full_build(spark, warehouse, tmp_path):
    data_dir = append_landing_files(
        tmp_path,
        loss_reports=[loss("2020-01-01", exported="2020-01-02")] * 2,
        **DIMENSIONS,
    )
    build_loss_fact(spark, data_dir, warehouse.folder)
    append_landing_files(
        tmp_path, loss_reports=[loss("2020-01-02", "unlisted", exported="2020-01-03")]
    )
    assert append_loss_exports(spark, data_dir, warehouse.folder).count() == 2
    append_landing_files(
        tmp_path, loss_reports=[loss("2020-01-01", exported="2020-01-04")]
    )
    facts_df = append_loss_exports(spark, data_dir, warehouse.folder)
    assert facts_df.count() == facts_df.select(LOSS_FACT.key).distinct().count() == 3


def test_maintenance_jobs_handle_empty_input(spark, warehouse, empty):
    for job in (
        append_loss_exports,
        backfill_fact_temperatures,
        reconcile_loss_fact,
        upsert_station_editions,
    ):
        result_df = job(spark, empty, warehouse.folder)
        assert result_df.isEmpty() and "station_id" in result_df.columns
    assert compact_facts(LOSS_FACT.within(warehouse)).isEmpty()


def test_merge_found_updates_is_idempotent(spark, warehouse, awkward):
    first_result = merge_found_updates(spark, awkward, warehouse.folder).toArrow()
    assert_same_rows(
        merge_found_updates(spark, awkward, warehouse.folder), first_result
    )


def test_merge_handles_out_of_order_updates(spark, warehouse, awkward):
    landing = Landing(spark, awkward)
    for day in (3, 1, 2):
        batch_df = landing["found_updates"].filter(
            col("published_at") == parse_timestamp(f"2020-01-0{day}T03:00:00")
        )
        merged_df = merge_updates(warehouse, batch_df, landing["found_objects"])
    expected = run_named_statement("merge_found_updates", awkward).drop_columns(
        "change"
    )
    assert_same_rows(merged_df.select(expected.column_names), expected)


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    snapshot_df = to_dataframe(
        spark, "found_objects", [found("2020-01-10"), found("2020-02-10", "2020-02-11")]
    )
    withdrawal_df = to_dataframe(
        spark, "found_updates", [update(1, "2020-03-01", found("2020-02-10"))]
    )
    before_df, after_df = (
        merge_updates(warehouse, updates_df, snapshot_df)
        for updates_df in (withdrawal_df.limit(0), withdrawal_df)
    )
    [shared_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "month=2020-01-01" in shared_file
    assert to_sorted_rows(after_df.select("recovery_date", "change")) == [
        (None, "unchanged"),
        (None, "updated"),
    ]
    assert to_sorted_rows(before_df.select("recovery_date")) == [
        (parse_timestamp("2020-02-11"),),
        (None,),
    ]


def test_recovery_history_starts_from_snapshot(spark, tmp_path):
    def make_record(nature, recovery_day):
        return found(
            "2020-01-01", recovery_day and f"2020-01-0{recovery_day}", nature=nature
        )

    snapshot = [
        make_record("bag", 2),
        make_record("hat", 2),
        make_record("key", None),
        make_record("pen", 2),
    ]
    incoming_rows = [
        make_record("bag", 3),
        make_record("hat", None),
        make_record("key", 4),
        make_record("pen", 2),
        make_record("toy", None),
    ]
    updates = [
        update(update_id, "2020-02-01", row)
        for update_id, row in enumerate(incoming_rows)
    ]
    history_df = recovery_history(
        spark,
        append_landing_files(tmp_path, found_objects=snapshot, found_updates=updates),
    )
    published_at = parse_timestamp("2020-02-01")
    assert to_sorted_rows(
        history_df.select(
            "property_nature", "version", "change", "valid_from", "valid_to"
        )
    ) == [
        ("bag", 1, "snapshot", None, published_at),
        ("bag", 2, "corrected", published_at, None),
        ("hat", 1, "snapshot", None, published_at),
        ("hat", 2, "withdrawn", published_at, None),
        ("key", 1, "snapshot", None, published_at),
        ("key", 2, "entered", published_at, None),
        ("pen", 1, "snapshot", None, None),
        ("toy", 1, "held", published_at, None),
    ]


def test_extend_time_dim_adds_each_new_timestamp_and_null_once(
    spark, warehouse, tmp_path
):
    updates = [
        update(1, "2020-03-01", found("2020-01-01")),
        update(2, "2020-03-01", found("2020-01-01", "2020-01-05")),
    ]
    objects = [found("2020-01-01", "2020-01-02")]
    data_dir = append_landing_files(
        tmp_path, loss_reports=[], found_objects=objects, found_updates=updates
    )
    added_df = extend_time_dim(spark, data_dir, warehouse.folder)
    assert to_sorted_rows(added_df) == [
        (parse_timestamp("2020-01-05"), 1, 5, 1, 1, 2020, "Sun"),
        (None,) * 7,
    ]

    files = list_parquet_files(TIME.within(warehouse).folder)
    assert extend_time_dim(spark, data_dir, warehouse.folder).isEmpty()
    assert (
        TIME.within(warehouse).read().count(),
        list_parquet_files(TIME.within(warehouse).folder),
    ) == (4, files)


def test_merge_handles_out_of_order_and_replayed_revisions(spark, warehouse, awkward):
    landing = Landing(spark, awkward)
    table = warehouse.table("temperature")
    for month in (3, 1, 2, 3):
        batch_df = landing["temperature_revisions"].filter(
            F.month("published_on") == month
        )
        merge_revisions(table, batch_df, landing["county_temperatures"])
    assert_same_rows(
        table.read().drop("published_on"),
        run_named_statement("upsert_temperatures", awkward),
    )


def test_backfill_updates_only_temperatures_and_is_idempotent(
    spark, warehouse, tmp_path
):
    losses = [
        loss("2020-01-02"),
        *(loss("2020-01-01", station_id) for station_id in ("001", "001", "002", None)),
    ]
    revisions = [
        make_revision(
            1, "2020-02-01", make_reading("2020-01-01", low=3.0, high=2.0, mean=None)
        )
    ]
    data_dir = append_landing_files(
        tmp_path, loss_reports=losses, temperature_revisions=revisions, **DIMENSIONS
    )
    table = LOSS_FACT.within(warehouse)
    original_keys = to_sorted_rows(
        build_loss_fact(spark, data_dir, warehouse.folder).select(
            LOSS_FACT.key, *OBJECT_KEY
        )
    )
    unaffected_files = list_parquet_files(table.folder) - list_parquet_files(
        f"{table.folder}/station_id=001"
    )

    assert backfill_fact_temperatures(spark, data_dir, warehouse.folder).count() == 2
    assert (
        to_sorted_rows(table.read().select(LOSS_FACT.key, *OBJECT_KEY)) == original_keys
    )
    assert (
        to_sorted_rows(table.read().select(*TEMPERATURE_COLUMNS))
        == [(3.0, 3.0, None)] * 2 + [(None, None, None)] * 3
    )
    files = list_parquet_files(table.folder)
    assert len(unaffected_files) == 2 and unaffected_files < files

    assert backfill_fact_temperatures(spark, data_dir, warehouse.folder).isEmpty()
    assert list_parquet_files(table.folder) == files


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_single_month_backfill_rewrites_only_affected_files(
    spark, warehouse, tmp_path, moves
):
    losses = [
        loss(parse_timestamp("2013-01-01T12:00") + timedelta(n), kind="a/b é%")
        for n in range(8 * 365)
    ]
    revisions = [
        make_revision(n, "2021-01-01", make_reading(f"2016-06-{n:02}", mean=7.0))
        for n in range(1, 31)
    ]
    data_dir = append_landing_files(
        tmp_path, loss_reports=losses, temperature_revisions=revisions, **DIMENSIONS
    )
    table = LOSS_FACT.within(warehouse)
    build_loss_fact(spark, data_dir, warehouse.folder)
    original_files = list_parquet_files(table.folder)
    with stop_at_move(
        moves, when=lambda target: "station_id=" in target
    ), pytest.raises(Stopped):
        backfill_fact_temperatures(spark, data_dir, warehouse.folder)
    for _ in ("while the commit is pending", "once it is finished"):
        assert to_sorted_rows(table.read().groupBy("avg_temperature").count()) == [
            (5.0, 1),
            (7.0, 30),
            (None, 8 * 365 - 31),
        ]
        table.finish_pending()
    assert (
        len(original_files)
        > 2
        >= len(original_files - list_parquet_files(table.folder))
        > 0
    )


def test_reconciliation_passes_only_when_table_is_up_to_date(spark, warehouse, awkward):
    def get_statuses() -> set[str]:
        return {
            row[-1]
            for row in to_sorted_rows(
                reconcile_loss_fact(spark, awkward, warehouse.folder)
            )
        }

    append_loss_exports(spark, awkward, warehouse.folder, date(2019, 7, 7))
    assert "rows_missing" in get_statuses()
    append_loss_exports(spark, awkward, warehouse.folder)
    assert get_statuses() == {"same"}
    upsert_temperatures(spark, awkward, warehouse.folder)
    assert get_statuses() == {"same", "values_differ"}
    backfill_fact_temperatures(spark, awkward, warehouse.folder)
    compact(LOSS_FACT.within(warehouse))
    assert get_statuses() == {"same"}
    backfilled = (
        LOSS_FACT.within(warehouse)
        .read()
        .select(*OBJECT_KEY, *TEMPERATURE_COLUMNS)
        .toArrow()
    )
    assert_same_rows(
        build_loss_fact(spark, awkward, warehouse.folder).drop(LOSS_FACT.key),
        backfilled,
    )


def test_stations_table_keeps_latest_valid_edition(spark, warehouse, tmp_path, caplog):
    editions = [
        station("1", "Old", year=2014),
        station("1", "New", year=2015),
        station("1", platforms=0, year=2016),
    ]
    validation_df = gate_station_editions(
        spark,
        append_landing_files(tmp_path, station_editions=editions),
        warehouse.folder,
    )
    assert to_sorted_rows(validation_df)[-1] == (2016, 2, 2, 0, "failed_min", 2015)
    assert to_sorted_rows(STATIONS.within(warehouse).read().select("station_name")) == [
        ("NOT_A_STATION",),
        ("New",),
    ]
    assert "edition 2016 refused: check min failed (observed 0)" in caplog.text


def test_merge_handles_out_of_order_and_replayed_editions(spark, warehouse, awkward):
    editions_df = Landing(spark, awkward)["station_editions"]
    table = warehouse.table("all_stations")
    for year in (2018, 2019, 2014, 2017, 2015, 2019, 2014):
        merge_edition(table, editions_df.filter(col("edition_year") == year), year)
    assert_same_rows(
        table.read(), run_named_statement("upsert_station_editions", awkward)
    )


def test_empty_dashboard_is_not_published(spark, warehouse, tmp_path):
    populated_dir = append_landing_files(
        tmp_path / "full",
        loss_reports=[loss("2020-01-01")],
        found_objects=[],
        **DIMENSIONS,
    )
    empty_dir = append_landing_files(
        tmp_path / "empty", loss_reports=[], found_objects=[], **DIMENSIONS
    )
    published_rows = to_sorted_rows(
        refresh_daily_dashboard(spark, populated_dir, warehouse.folder)
    )
    with pytest.raises(QualityError, match="non_empty"):
        refresh_daily_dashboard(spark, empty_dir, warehouse.folder)
    assert (
        to_sorted_rows(VersionStore(warehouse, DASHBOARD_TABLE).open()[DASHBOARD_TABLE])
        == published_rows
    )


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table built from three appends, with three files in each of two partitions and one file in a third."""
    table = LOSS_FACT.within(warehouse)
    for day in ("2020-01-01", "2020-01-02", None):
        rows = [
            loss(day, "007 ", kind="a/b=1%"),
            loss(day, "007", kind=None),
            loss(day, "007", kind=""),
        ]
        table.write(
            to_dataframe(
                spark, "loss_reports", rows + ([] if day else [loss(day, "8")])
            ),
            WriteMode.APPEND,
        )
    return table


def test_compaction_leaves_one_file_per_small_partition(fragmented):
    original_rows = to_sorted_rows(fragmented.read())
    unaffected_files = list_parquet_files(f"{fragmented.folder}/station_id=8")
    time_range = (parse_timestamp("2020-01-01"), parse_timestamp("2020-01-02"))
    assert to_sorted_rows(compact_facts(fragmented)) == sort_rows(
        [
            ("007", None, 6, *time_range, 3, 1),
            ("007 ", "a/b=1%", 3, *time_range, 3, 1),
            ("8", "clothes", 1, None, None, 1, 1),
        ]
    )
    assert to_sorted_rows(fragmented.read()) == original_rows
    files = list_parquet_files(fragmented.folder)
    assert unaffected_files < files
    compact(fragmented)
    assert list_parquet_files(fragmented.folder) == files


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented, moves):
    original_rows = to_sorted_rows(fragmented.read())
    with stop_at_move(
        moves, when=lambda target: "station_id=" in target
    ), pytest.raises(Stopped):
        compact(fragmented)
    assert to_sorted_rows(fragmented.read()) == original_rows
    compact(fragmented)
    assert (
        to_sorted_rows(fragmented.read()),
        len(list_parquet_files(fragmented.folder)),
    ) == (original_rows, 3)


def test_large_partition_is_compacted_into_multiple_files(spark, warehouse):
    table = warehouse.table("t", ["code"])
    df = spark.range(100_000, numPartitions=40).select(
        lit("hot").alias("code"), xxhash64("id").alias("noise")
    )
    table.commit(table.stage(df, rebalance=False))
    compact(table, target_bytes=200_000)
    assert 2 <= len(list_parquet_files(table.folder)) <= 5
    assert_same_rows(table.read(), df)
