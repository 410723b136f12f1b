"""Tests for the source file readers. All file contents, including malformed inputs, are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.ingest.csv_lines import ingest_feed
from claimdesk.session import session_settings
from claimdesk.sources.feeds import FEEDS, LOSS_FEED, Extensions
from claimdesk.sources.files import explore_csv, read_csv, read_json, read_lines
from claimdesk.sources.register import listed_stations
from tests.support.comparison import to_sorted_rows
from tests.support.tables import (
    to_dataframe,
    parse_timestamp,
    make_export_lines,
    station,
)

READ_ERRORS = (Py4JJavaError, PySparkException)
RECORDS = [{"fields": {"code": "007", "size": 2}}, {"fields": {"size": 3}}]


def test_feed_read_casts_types_renames_columns_and_fills_nulls(spark, tmp_path):
    lines = [
        f"\ufeff{LOSS_FEED.header}",
        '2019-12-31T23:30:00+01:00;Halt ;0087;"wheel; 26""";a\\b;declared',
        "yesterday;;;bag;;declared",
        "2019-07-04T06:15:00Z;Halt",
    ]
    (tmp_path / "losses.csv").write_text("\r\n".join(lines), encoding="utf-8")
    losses_df = LOSS_FEED.read(spark, str(tmp_path / "losses.csv"))
    assert losses_df.columns == LOSS_FEED.columns
    assert to_sorted_rows(losses_df) == [
        (
            parse_timestamp("2019-07-04T06:15:00"),
            "Halt",
            UNKNOWN_STATION,
            None,
            None,
            None,
        ),
        (
            parse_timestamp("2019-12-31T22:30:00"),
            "Halt ",
            "0087",
            'wheel; 26"',
            "a\\b",
            "declared",
        ),
        (None, UNKNOWN_STATION, UNKNOWN_STATION, "bag", None, "declared"),
    ]


@pytest.mark.parametrize("header", ["b;a", "a;c", "1;2"])
def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path, header):
    (tmp_path / "rows.csv").write_text(f"{header}\n3;4\n")
    with pytest.raises(READ_ERRORS, match="rows.csv"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_csv_preserves_unmapped_column_names(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b\n,4\n")
    df = read_csv(
        spark,
        str(tmp_path),
        "a int, b int",
        rename={"a": "x", "absent": "y"},
        fill={"x": -1},
        sep=",",
    )
    assert (df.columns, to_sorted_rows(df)) == (["x", "b"], [(-1, 4)])


def test_explore_csv_infers_schema_but_keeps_codes_as_strings(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "Code UIC;n;Date\n0087;2;2019-07-04T08:15:00+02:00\n"
    )
    assert to_sorted_rows(explore_csv(spark, str(tmp_path), ["Code UIC"])) == [
        ("0087", 2, parse_timestamp("2019-07-04T06:15:00"))
    ]


@pytest.mark.parametrize("schema", [None, "fields struct<code: string, size: bigint>"])
@pytest.mark.parametrize(
    "text",
    [
        json.dumps(RECORDS),
        "\n" + json.dumps(RECORDS, indent=2),
        "\n".join(map(json.dumps, RECORDS)),
    ],
    ids=["array", "indented", "lines"],
)
def test_read_json_supports_array_multiline_and_json_lines(
    spark, tmp_path, text, schema
):
    (tmp_path / "records.json").write_text(text)
    select_exprs = ["fields.code AS code", "fields.size * 2 AS twice"]
    df = read_json(spark, str(tmp_path), schema, select_exprs, fill={"code": "none"})
    assert to_sorted_rows(df) == [("007", 4), ("none", 6)]


@pytest.mark.parametrize("schema", [None, "fields struct<size: bigint>"])
def test_read_json_supports_mixed_layouts_in_one_directory(spark, tmp_path, schema):
    json_array = json.dumps(RECORDS)
    json_lines = "\n".join(map(json.dumps, RECORDS))
    file_contents = [
        json_array,
        "\ufeff" + json.dumps(RECORDS, indent=2),
        json_lines,
        "\n".join([json_array] * 3),
        f"{json_array}\n{json_lines}",
        "[]",
    ]
    for file_index, text in enumerate(file_contents):
        (tmp_path / f"page {file_index}.json").write_text(text, encoding="utf-8")
    assert (
        to_sorted_rows(read_json(spark, str(tmp_path), schema, ["fields.size"]))
        == [(2,)] * 8 + [(3,)] * 8
    )


@pytest.mark.parametrize(
    "text",
    [
        json.dumps(RECORDS)[:-5],
        "[\n{}]\n[\n{}]",
        "[{}][{}]",
        "{} {}",
        "{},{}",
        '["{}"]',
    ],
)
def test_read_json_fails_on_malformed_input(spark, tmp_path, text):
    (tmp_path / "records.json").write_text(text)
    with pytest.raises(READ_ERRORS, match="records.json"):
        read_json(spark, str(tmp_path), "fields struct<size: bigint>").collect()


def test_timestamp_without_offset_uses_network_time_zone(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("t\n2019-07-04T08:15:00\n2019\n08:15:00\n")
    assert to_sorted_rows(read_csv(spark, str(tmp_path), "t timestamp")) == [
        (parse_timestamp("2019-07-04T06:15:00"),),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_files_and_stored_lines_parse_to_same_values(spark, warehouse, tmp_path, feed):
    datetime_values = [
        "2019",
        "08:15:00",
        "2019-07-04",
        "2019-02-30",
        "2019-07-04T08:15:00",
        "2019-07-04T08:15:00.5Z",
        "now",
    ]
    other_values = [
        "2019-07-04T08:15:00Z",
        "1.5f",
        "NaN",
        "1,5",
        " 2.5 ",
        "",
        '""',
        '"a;""b"""',
        '26" wheel',
        "#",
        "\\",
    ]
    lines = [
        feed.header,
        "  ",
        *(
            ";".join([value] * field_count)
            for value in datetime_values + other_values
            for field_count in (1, 6, 9)
        ),
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines), encoding="utf-8")
    file_rows = to_sorted_rows(feed.read(spark, str(tmp_path / "feed.csv")))
    export_lines_df = to_dataframe(
        spark, "export_lines", make_export_lines(1, feed.name, lines)
    )
    assert file_rows == to_sorted_rows(
        ingest_feed(export_lines_df, feed, warehouse).drop("file_id")
    )
    assert sum(row[0] is not None for row in file_rows) == 3


def test_multiline_record_requires_line_breaks_extension(spark, tmp_path):
    (tmp_path / "losses.csv").write_text(
        f'{LOSS_FEED.header}\n2019-07-04T06:15:00Z;;;"red\nbag";bags;declared\n'
    )
    with pytest.raises(READ_ERRORS, match="line break.*losses.csv"):
        LOSS_FEED.read(spark, str(tmp_path)).collect()
    losses_df = LOSS_FEED.read(spark, str(tmp_path), allow=Extensions(line_breaks=True))
    assert to_sorted_rows(losses_df) == [
        (
            parse_timestamp("2019-07-04T06:15:00"),
            UNKNOWN_STATION,
            UNKNOWN_STATION,
            "red\nbag",
            "bags",
            "declared",
        )
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "short": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        numbered_lines = to_sorted_rows(read_lines(spark, str(tmp_path)))
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert [
        (path.rpartition("/")[2], line_no, text)
        for path, line_no, text in numbered_lines
    ] == expected


def test_listed_stations_deduplicates_by_station_id(spark):
    records = [
        station("1", "Second", recordid="b"),
        station("1", None, recordid="a"),
        station(None),
    ]
    stations_df = listed_stations(to_dataframe(spark, "station_records", records))
    assert to_sorted_rows(
        stations_df.select("station_id", "station_name", "published_name")
    ) == [("1", UNKNOWN_STATION, None)]
