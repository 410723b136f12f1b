"""Tests for the ingest jobs' side outputs and logs. All downloads, valid or malformed, are synthetic."""

from datetime import date

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.ingest.csv_lines import ingest_loss_csv, quarantine_bad_lines
from claimdesk.ingest.discovery import discover_station_json_fields
from claimdesk.ingest.headers import audit_export_headers
from claimdesk.ingest.json_files import ingest_station_json
from claimdesk.sources.feeds import FEEDS, LOSS_FEED, TEMPERATURE_FEED
from tests.support.comparison import to_sorted_rows
from tests.support.tables import (
    parse_timestamp,
    append_landing_files,
    make_export_lines,
)

VALID_LINE = "2019-07-04T08:15:00+02:00;;;bag;bags;declared"


def test_files_with_invalid_header_are_rejected_and_reported(
    spark, warehouse, tmp_path, caplog
):
    lines = [
        *make_export_lines(1, "losses", [LOSS_FEED.header, VALID_LINE]),
        *make_export_lines(2, "losses", [LOSS_FEED.header + " ", VALID_LINE]),
        *make_export_lines(3, "losses", [VALID_LINE], first_line_no=2),
        *make_export_lines(4, "found", [VALID_LINE]),
    ]
    losses_df = ingest_loss_csv(
        spark, append_landing_files(tmp_path, export_lines=lines), warehouse.folder
    )
    assert to_sorted_rows(losses_df) == [
        (
            1,
            parse_timestamp("2019-07-04T06:15:00"),
            UNKNOWN_STATION,
            UNKNOWN_STATION,
            "bag",
            "bags",
            "declared",
        )
    ]
    rejected_files = to_sorted_rows(warehouse.table("refused_losses_files").read())
    assert rejected_files == [(2, "losses", "wrong_header"), (3, "losses", "no_header")]
    assert "file_id 2, 3;" in caplog.text


def test_each_line_is_accepted_or_quarantined_with_first_error(
    spark, warehouse, tmp_path
):
    invalid_lines = [f"{VALID_LINE};", "soon;;;;bags;x", "soon;;;bag;bags;x"]
    lines = [
        *make_export_lines(
            1, "losses", [LOSS_FEED.header, VALID_LINE, *invalid_lines, " "]
        ),
        *make_export_lines(
            2,
            "temperatures",
            [TEMPERATURE_FEED.header, "2019-07-04;07;;1.5;;", "2019-07-04;07;;1,5;;"],
        ),
    ]
    quarantine_df = quarantine_bad_lines(
        spark, append_landing_files(tmp_path, export_lines=lines), warehouse.folder
    )
    assert to_sorted_rows(quarantine_df.select("file_id", "line_no", "reason")) == [
        (1, 3, "field_count"),
        (1, 4, "missing_required"),
        (1, 5, "bad_time"),
        (2, 3, "bad_number"),
    ]
    assert [
        to_sorted_rows(warehouse.table(f"accepted_{feed.name}").read())
        for feed in FEEDS
    ] == [
        [
            (
                1,
                2,
                parse_timestamp("2019-07-04T06:15:00"),
                UNKNOWN_STATION,
                UNKNOWN_STATION,
                "bag",
                "bags",
                "declared",
            )
        ],
        [],
        [(2, 2, date(2019, 7, 4), "07", None, 1.5, None, None)],
    ]


def test_accepted_and_quarantined_counts_sum_to_audited_count(
    spark, warehouse, awkward
):
    output_dfs = [quarantine_bad_lines(spark, awkward, warehouse.folder)]
    output_dfs += [warehouse.table(f"accepted_{feed.name}").read() for feed in FEEDS]
    stored_keys = [
        key
        for df in output_dfs
        for key in to_sorted_rows(df.select("file_id", "line_no"))
    ]
    audited_count = (
        audit_export_headers(spark, awkward)
        .filter("verdict = 'ok'")
        .groupBy()
        .sum("data_lines")
        .first()[0]
    )
    assert len(stored_keys) == len(set(stored_keys)) == audited_count


def test_malformed_station_files_are_reported_but_empty_array_is_valid(
    spark, warehouse, tmp_path, caplog
):
    payloads = [
        '[{"fields": {"uic_code": "007"}}]',
        "[]",
        "",
        '[{"fields": {"uic_code": "008"}}, {"fi',
        "Try later.",
    ]
    files = [
        {"download_id": n, "fetched_on": date(2020, 1, 1), "file_text": payload}
        for n, payload in enumerate(payloads)
    ]
    stations_df = ingest_station_json(
        spark, append_landing_files(tmp_path, station_files=files), warehouse.folder
    )
    assert to_sorted_rows(
        stations_df.select("download_id", "station_id", "station_name")
    ) == [(0, "007", UNKNOWN_STATION)]
    assert to_sorted_rows(warehouse.table("refused_station_files").read()) == [
        (n, "not_json_records") for n in (2, 3, 4)
    ]
    assert "download_id 2, 3, 4;" in caplog.text


def test_file_with_duplicate_json_keys_is_accepted(spark, tmp_path):
    payload = '[{"x": 1, "x": "two", "fields": {"uic_code": "006", "uic_code": "007"}}]'
    data_dir = append_landing_files(
        tmp_path,
        station_files=[
            {"download_id": 1, "fetched_on": date(2020, 1, 1), "file_text": payload}
        ],
    )
    assert to_sorted_rows(
        ingest_station_json(spark, data_dir).select("station_id")
    ) == [("007",)]
    fields_df = discover_station_json_fields(spark, data_dir).select(
        "path", "json_kind", "n_records"
    )
    assert to_sorted_rows(fields_df) == [
        ("fields", "object", 1),
        ("fields.uic_code", "string", 1),
        ("x", "string", 1),
    ]
