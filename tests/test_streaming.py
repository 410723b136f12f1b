"""Tests that streaming jobs match their reference SQL regardless of arrival order, batching or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from claimdesk.sources.landing import Landing
from claimdesk.streaming import losses
from claimdesk.streaming.alerts import stream_match_alerts
from claimdesk.streaming.batches import start_stream
from claimdesk.streaming.recoveries import stream_recovery_state
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import (
    assert_same_rows,
    to_sorted_rows,
    run_named_statement,
)
from tests.support.faults import stop_at_move
from tests.support.tables import parse_timestamp, append_landing_files, found, loss

STREAMING_TABLES = ("loss_reports", "found_objects", "found_updates")


def run_with_restarts(spark, job, landing_dir: Path, warehouse):
    """Run the job on shuffled edge-case data in three batches, restarting after failures before and during a commit."""
    tables = generate_edge_case_tables()
    for name in STREAMING_TABLES:
        random.Random(1).shuffle(tables[name])
    data_dir = append_landing_files(
        landing_dir,
        **{name: rows for name, rows in tables.items() if name not in STREAMING_TABLES}
    )
    for batch_index, moves_before_failure in enumerate([0, 1, None]):
        append_landing_files(
            landing_dir,
            **{name: tables[name][batch_index::3] for name in STREAMING_TABLES}
        )
        if moves_before_failure is not None:
            with stop_at_move(moves_before_failure), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(spark, data_dir, warehouse.folder)
        result_df = job(spark, data_dir, warehouse.folder)
    return result_df


@pytest.mark.parametrize(
    "job",
    [
        losses.stream_distinct_losses,
        losses.stream_export_monitor,
        stream_recovery_state,
        stream_match_alerts,
    ],
)
def test_streaming_jobs_match_reference_sql(spark, warehouse, tmp_path, job):
    assert_same_rows(
        run_with_restarts(spark, job, tmp_path, warehouse),
        run_named_statement(job.__name__, tmp_path),
    )


def test_every_loss_is_counted_or_quarantined(spark, warehouse, tmp_path):
    counts_df = run_with_restarts(
        spark, losses.stream_hourly_station_counts, tmp_path, warehouse
    )
    assert_same_rows(
        counts_df, run_named_statement("stream_hourly_station_counts", tmp_path)
    )
    quarantined_count = warehouse.table(losses.SET_ASIDE_TABLE).read().count()
    assert counts_df.groupBy().sum("losses").first()[0] + quarantined_count == len(
        generate_edge_case_tables()["loss_reports"]
    )


def test_alert_matches_late_arriving_loss_and_updates_to_earlier_found_object(
    spark, warehouse, tmp_path
):
    def ingest_and_collect_alerts(**rows_by_table) -> list[tuple]:
        alerts_df = stream_match_alerts(
            spark, append_landing_files(tmp_path, **rows_by_table), warehouse.folder
        )
        return to_sorted_rows(alerts_df.select("first_found_at"))

    assert (
        ingest_and_collect_alerts(
            loss_reports=[], found_objects=[found("2019-02-02"), found("2020-12-01")]
        )
        == []
    )
    assert ingest_and_collect_alerts(loss_reports=[loss("2019-01-30")]) == [
        (parse_timestamp("2019-02-02"),)
    ]
    assert ingest_and_collect_alerts(
        found_objects=[found("2019-02-01"), found("2019-01-29")]
    ) == [(parse_timestamp("2019-02-01"),)]


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    landing = Landing(
        spark, append_landing_files(tmp_path, loss_reports=[loss("2020-11-30T10:15")])
    )
    query = losses.start_hourly_counts(
        landing.stream("loss_reports", maxFilesPerTrigger="1"), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        append_landing_files(tmp_path, loss_reports=[loss("2020-11-30T10:45")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(
        warehouse.table(losses.HOURLY_TABLE).read().drop("month")
    ) == [("001", parse_timestamp("2020-11-30T10:00"), 2)]


def test_table_rejects_stream_with_different_checkpoint(spark, warehouse, tmp_path):
    stream_df = Landing(
        spark, append_landing_files(tmp_path, loss_reports=[loss("2020-01-01")])
    ).stream("loss_reports")
    table = warehouse.table("copy")
    start_stream(
        stream_df, warehouse, "first", lambda batch: batch.append(table, batch.rows)
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_stream(
            stream_df,
            warehouse,
            "second",
            lambda batch: batch.append(table, batch.rows),
        ).awaitTermination()
    assert table.read().count() == 1
