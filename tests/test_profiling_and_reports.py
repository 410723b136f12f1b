"""Test the estimates, printed output and auxiliary tables that the SQL comparison tests don't cover."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from claimdesk.operators.frames import literal_frame
from claimdesk.operators.profile import count_missing_values, count_duplicates
from claimdesk.profiling.feed_health import (
    type_distribution_drift,
    count_resent_rows,
    detect_outages,
)
from claimdesk.profiling.joins import unknown_station_audit
from claimdesk.profiling.raw_sources import (
    approx_distinct_profile,
    preview_found_objects,
)
from claimdesk.reports.headline import station_recovery_rate, top_stations_by_losses
from claimdesk.reports.loss_timing import nowcast
from claimdesk.reports.recovery import PERCENTILES, approx_delay_quantiles
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import listed_stations
from tests.support.comparison import to_sorted_rows, run_named_statement
from tests.support.tables import (
    to_dataframe,
    append_landing_files,
    found,
    loss,
    station,
)


def test_approx_distinct_counts_are_within_five_percent(spark, awkward, samples):
    for data_dir in (awkward, str(samples / "sf0.1")):
        exact_rows = to_sorted_rows(
            run_named_statement("exact_distinct_profile", data_dir)
        )
        for approx_row, exact_row in zip(
            to_sorted_rows(approx_distinct_profile(spark, data_dir)),
            exact_rows,
            strict=True,
        ):
            assert approx_row[:3] == exact_row[:3]
            assert all(
                abs(estimate - count) <= max(0.05 * count, 2)
                for estimate, count in zip(approx_row[3:], exact_row[3:])
            )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, awkward, samples):
    for data_dir in (awkward, str(samples / "sf0.1")):
        exact_rows = to_sorted_rows(
            run_named_statement("sorted_delays_by_type_and_year", data_dir)
        )
        for approx_row, (*group, hours) in zip(
            to_sorted_rows(approx_delay_quantiles(spark, data_dir)),
            exact_rows,
            strict=True,
        ):
            n = len(hours)
            assert approx_row[:3] == (*group, n)
            for percentile, estimate in zip(PERCENTILES, approx_row[3:], strict=True):
                min_rank = math.floor((percentile - 0.5) * n / 100)
                max_rank = math.ceil((percentile + 0.5) * n / 100)
                assert (
                    hours[max(min_rank, 1) - 1]
                    <= estimate
                    <= hours[min(max_rank, n) - 1]
                )


def test_profiling_supports_arbitrary_dataframes(spark):
    values = [(1, math.nan), (1, math.nan), (1, 2.0), (None, None), (None, 3.0)]
    df = literal_frame(spark, values, "`a.b` int, x double")
    assert to_sorted_rows(count_missing_values(df)) == [("a.b", 5, 2), ("x", 5, 3)]
    assert to_sorted_rows(count_duplicates(df, ["a.b"], {"key": col("`a.b`")})) == [
        (5, 1, 3, 1, 1)
    ]
    assert to_sorted_rows(count_duplicates(df.limit(0), ["a.b"])) == [(0, 0, 0)]


def test_preview_returns_five_source_rows(spark, data_dir):
    preview = Counter(to_sorted_rows(preview_found_objects(spark, data_dir)))
    assert preview.total() == 5
    assert preview <= Counter(to_sorted_rows(Landing(spark, data_dir)["found_objects"]))


def test_preview_truncates_only_printed_output(spark, tmp_path, capsys):
    data_dir = append_landing_files(
        tmp_path, found_objects=[found("2020-01-01T12:00", nature="x" * 50)]
    )
    preview_df = preview_found_objects(spark, data_dir)
    output = capsys.readouterr().out
    assert "|" + "x" * 17 + "...|" in output
    assert "date_and_time of the first row: 2020-01-01T04:00:00-08:00" in output
    assert to_sorted_rows(preview_df.select("property_nature")) == [("x" * 50,)]


def test_rankings_print_in_descending_order_without_truncating_names(
    spark, tmp_path, capsys
):
    names = [
        f"A station with a very long name, no. {number:02}" for number in range(25)
    ]
    data_dir = append_landing_files(
        tmp_path,
        station_records=[station(name, name) for name in names],
        loss_reports=[loss(None, name) for name in [*names, names[-1]]],
        found_objects=[
            *(found(None, "2020-01-01", name) for name in names),
            found(None, None, names[0]),
        ],
    )

    def read_printed_names() -> list[str]:
        return [
            line.split("|")[1]
            for line in capsys.readouterr().out.splitlines()
            if "long name" in line
        ]

    top_stations_by_losses(spark, data_dir)
    assert read_printed_names() == [names[-1], *names[:9]]
    assert station_recovery_rate(spark, data_dir).count() == 25
    assert read_printed_names() == names[1:21]


def test_nowcast_adjusts_for_late_arriving_rows(spark):
    """Each day has ten losses: six arrive after one day, three after two days and one after five days."""
    days = [date(2020, 3, 1) + timedelta(n) for n in range(20)]
    lags = [1] * 6 + [2] * 3 + [5]
    exports = [(day, day + timedelta(lag)) for day in days for lag in lags]
    losses = [
        loss(f"{day}T12:00", exported=str(exported))
        for day, exported in exports
        if exported <= days[-1]
    ]
    rows = to_sorted_rows(
        nowcast(to_dataframe(spark, "loss_reports", losses)).select(
            "day", "reported", "expected_losses"
        )
    )
    assert [reported for _, reported, _ in rows[-5:]] == [10, 9, 9, 9, 6]
    assert [expected for *_, expected in rows] == pytest.approx([10] * 19)


def test_reporting_gaps_are_outages_only_for_busy_stations(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(200)]
    busy, closed, sparse, single_day = (f"000000000{number}" for number in range(4))
    active_days = {
        busy: days[:100] + days[105:150] + days[160:],
        closed: days[:190],
        sparse: days[::30],
        single_day: days[:1],
    }
    active_days |= {"0 ": days[150:160], "stray": days[:60]}
    objects = [
        found(f"{day}T12:00", station=code)
        for code in active_days
        for day in active_days[code]
    ]
    register_df = to_dataframe(
        spark, "station_records", map(station, (busy, closed, sparse, single_day))
    )
    outages_df = detect_outages(
        to_dataframe(spark, "found_objects", objects), listed_stations(register_df)
    )
    # After 89 informative days, all active, a run of n inactive days is one of C(89 + n, n) equally likely orderings.
    assert to_sorted_rows(
        outages_df.select("station_id", "first_day", "n_days", "ongoing", "chance")
    ) == [
        (
            busy,
            days[100],
            5,
            False,
            pytest.approx(1 / math.comb(94, 5), rel=1e-9, abs=0),
        ),
        (
            closed,
            days[190],
            10,
            True,
            pytest.approx(1 / math.comb(99, 10), rel=1e-9, abs=0),
        ),
    ]


def test_renamed_type_is_reported_as_drift(spark):
    types_by_day = {
        "2019-05-10": ["bags", "bags", "bags", "keys"],
        "2020-05-10": ["luggage", "luggage", None, "keys"],
    }
    losses_df = to_dataframe(
        spark,
        "loss_reports",
        [
            loss(day, kind=property_type)
            for day in types_by_day
            for property_type in types_by_day[day]
        ],
    )
    assert to_sorted_rows(
        type_distribution_drift(losses_df.withColumn("source", lit("losses")))
    ) == [
        ("losses", date(2019, 5, 1), 4, 0, None, None, None),
        ("losses", date(2020, 5, 1), 4, 4, 0.75, "bags", -0.75),
    ]


def test_count_resent_rows_repartitions_by_row_count_before_aggregating(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("claimdesk.profiling.feed_health.DECLARATIONS_PER_TASK", 4)
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    losses = (
        [loss("2020-01-01", exported=day) for day in ("2020-01-02", "2020-01-05")]
        * 2
        * n_partitions
    )
    audit_df = count_resent_rows(to_dataframe(spark, "loss_reports", losses))
    audit_df.explain()
    assert (
        f", {n_partitions}), REPARTITION_BY_NUM"
        in capsys.readouterr().out.rpartition("Aggregate")[2]
    )
    assert to_sorted_rows(audit_df) == [
        (date(2020, 1, 2), 2 * n_partitions, 1, 2 * n_partitions - 1, 0, 0),
        (date(2020, 1, 5), 2 * n_partitions, 0, 0, 2 * n_partitions, 3),
    ]
