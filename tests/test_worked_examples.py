"""Report tests using small, hand-calculated examples with values on the boundaries of each rule."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.ingest import discovery
from claimdesk.maintenance.station_editions import diff_station_editions
from claimdesk.plans.audit import quality_check_report
from claimdesk.plans.weather import repair_temperature_range
from claimdesk.profiling.feed_health import audit_resent_losses
from claimdesk.reports import (
    desk_policy,
    loss_timing,
    places,
    recovery,
    temperature_effects,
)
from claimdesk.sources.feeds import LOSS_FEED, TEMPERATURE_FEED
from claimdesk.sources.landing import SCHEMAS
from tests.support.comparison import to_sorted_rows
from tests.support.tables import (
    parse_timestamp,
    append_landing_files,
    make_export_lines,
    found,
    loss,
    make_reading,
    station,
)

START = parse_timestamp("2020-01-01T12:00")


@pytest.fixture
def result(spark, tmp_path):
    """Provide a job runner that returns selected columns as sorted rows; station_records defaults to one station."""

    def run_job(job, columns: str = "*", **tables) -> list[tuple]:
        tables = (
            dict.fromkeys(SCHEMAS, []) | {"station_records": [station("001")]} | tables
        )
        return to_sorted_rows(
            job(spark, append_landing_files(tmp_path, **tables)).select(
                *columns.split()
            )
        )

    return run_job


def date_at_offset(days: int) -> date:
    return START.date() + timedelta(days)


def make_daily_losses(counts_by_day: dict[int, int], **kwargs) -> list[dict]:
    return [
        loss(START + timedelta(day), **kwargs)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]


def make_objects_recovered_after(*delays: timedelta | None, **kwargs) -> list[dict]:
    return [
        found(START, None if delay is None else START + delay, **kwargs)
        for delay in delays
    ]


def test_interpolates_temperature_gaps_of_at_most_seven_days(result):
    readings = [
        make_reading(str(date_at_offset(n)), mean=mean)
        for n, mean in [(0, 0.0), (3, math.nan), (8, 16.0), (17, 1.0)]
    ]
    rows = result(
        temperature_effects.fill_temperature_gaps, county_temperatures=readings
    )
    assert rows == [
        *(("07", date_at_offset(n), 2.0 * n, 0 < n < 8) for n in range(9)),
        ("07", date_at_offset(17), 1.0, False),
    ]


def test_heat_spell_requires_three_consecutive_days_of_at_least_thirty_degrees(result):
    ranges = {
        0: (20, 30),
        1: (31, 25),
        2: (20, 30),
        3: (20, 29.9),
        4: (20, 35),
        5: (20, 35),
        6: (40, None),
    }
    readings = [
        make_reading(str(date_at_offset(n)), low=low, high=high)
        for n, (low, high) in ranges.items()
    ]
    losses = make_daily_losses({-29: 5, -28: 7, 0: 1, 2: 2, 3: 9})
    rows = result(
        temperature_effects.heat_spell_losses,
        county_temperatures=readings,
        loss_reports=losses,
    )
    assert rows == [("07", date_at_offset(0), date_at_offset(2), 3, 31.0, 3, 7, 4.0)]


def test_temperature_bands_round_down_and_include_zero_loss_days(result):
    readings = [
        make_reading(str(date_at_offset(n)), mean=mean)
        for n, mean in enumerate([-0.1, 0.0, 4.9, 5.0, 100.5])
    ]
    losses = make_daily_losses({0: 1, 1: 3, 4: 1}) + make_daily_losses(
        {1: 1}, kind=None
    )
    rows = result(
        temperature_effects.losses_by_temperature_band,
        county_temperatures=readings,
        loss_reports=losses,
    )
    assert rows == [
        (-5, "clothes", 1, 1, 1.0, 1.0),
        (0, "clothes", 3, 2, 1.5, 0.75),
        (0, None, 1, 2, 0.5, 0.25),
    ]


def test_correlation_includes_zero_loss_days(result):
    tables = {
        "county_temperatures": [
            make_reading(str(date_at_offset(n)), mean=2.0 * n) for n in range(3)
        ]
    }
    rows = result(
        temperature_effects.temperature_loss_correlation,
        loss_reports=make_daily_losses({1: 2, 2: 1}),
        **tables,
    )
    assert rows == [("07", 3, 3, approx(0.5), approx(0.25))]


def test_temperature_range_repair_skips_rows_with_null_bounds(result):
    ranges = [(5.0, None), (None, 2.0), (5.0, 2.0), (2.0, 2.0)]
    readings = [
        make_reading(str(date_at_offset(n)), low=low, high=high)
        for n, (low, high) in enumerate(ranges)
    ]
    rows = result(
        repair_temperature_range,
        "reading_date max_temperature repaired",
        county_temperatures=readings,
    )
    assert [row[1:] for row in rows] == [
        (None, False),
        (2.0, False),
        (5.0, True),
        (2.0, False),
    ]


def test_min_check_ignores_platform_count_outside_int32_range(result):
    rows = result(
        quality_check_report,
        station_records=[station("1", platforms=-(2**31) - 1), station("2")],
    )
    assert ("stations", "min", 2, "passed") in rows


def test_both_occurrences_of_repeated_dst_hour_map_to_local_hour_two(result):
    losses = [loss(f"2019-10-27T0{hour}:30") for hour in (0, 1, 2, 2)]
    rows = result(
        loss_timing.losses_by_weekday_hour, "hour sun share", loss_reports=losses
    )
    assert rows == [
        (hour, 2, 0.5) if hour in (2, 3) else (hour, 0, 0.0) for hour in range(24)
    ]


def test_monthly_trend_computes_year_over_year_change_in_local_time(result):
    losses = (
        [loss("2018-12-31T23:00")] * 4 + [loss("2019-02-10")] + [loss("2020-01-10")] * 5
    )
    rows = [
        row[1:] for row in result(loss_timing.monthly_loss_trend, loss_reports=losses)
    ]
    assert (len(rows), rows[0]) == (13, (date(2019, 1, 1), 4, None, None, 4))
    assert rows[-2:] == [
        (date(2019, 12, 1), 0, None, None, 5),
        (date(2020, 1, 1), 5, 4, 25.0, 6),
    ]


def test_spike_requires_more_than_three_times_baseline(result):
    counts = {
        "equal": {0: 56, 28: 6},
        "above": {0: 55, 28: 6},
        "few": {28: 4},
        "early": {27: 9},
        "new": {0: 9, 29: 5},
    }
    losses = [
        row for code in counts for row in make_daily_losses(counts[code], station=code)
    ]
    rows = result(loss_timing.loss_spike_days, loss_reports=losses)
    assert rows == [
        ("above", date_at_offset(28), 6, 55, approx(168 / 55)),
        ("new", date_at_offset(29), 5, 0, None),
    ]


def test_thirty_day_recovery_window_includes_exactly_720_hours(result):
    thirty_days = timedelta(hours=720)
    epsilon = timedelta(microseconds=1)
    objects = [
        *make_objects_recovered_after(
            -epsilon, timedelta(7), thirty_days, thirty_days + epsilon
        ),
        found(START + thirty_days, kind="keys"),
    ]
    rows = result(recovery.recovery_cohorts, found_objects=objects)
    assert rows == [
        (date_at_offset(0), "clothes", 4, 0.25, 0.5, 0.75, True),
        (date_at_offset(0), "keys", 1, 0.0, 0.0, 0.0, False),
    ]


def test_delay_percentiles_are_not_interpolated(result):
    objects = make_objects_recovered_after(
        None, *(timedelta(hours=hours) for hours in [-5, *range(2, 11)]), station=None
    )
    rows = result(recovery.recovery_delay_percentiles, found_objects=objects)
    assert rows == [(UNKNOWN_STATION, 10, 5.0, 9.0, 10.0, 10.0)]


def test_recovery_with_null_found_time_counts_toward_rate_but_not_delay(result):
    objects = [
        *make_objects_recovered_after(None, timedelta(hours=-1), timedelta(hours=6)),
        found(None, START, nature="hat"),
    ]
    assert result(recovery.recovery_by_property, found_objects=objects) == [
        ("all", None, None, 4, 3, 75.0, 3.0),
        ("nature", "clothes", "hat", 1, 1, 100.0, None),
        ("nature", "clothes", "scarf", 3, 2, approx(200 / 3), 3.0),
        ("type", "clothes", None, 4, 3, 75.0, 3.0),
    ]


def test_survival_curve_censors_unrecovered_objects_at_end_of_observation(result):
    objects = [
        *make_objects_recovered_after(timedelta(hours=23), timedelta(2), None),
        found(START + timedelta(1)),
    ]
    rows = result(recovery.recovery_survival_curve, found_objects=objects)
    assert rows == [("clothes", 0, 4, 1, 0.75), ("clothes", 2, 2, 1, 0.375)]


def test_backlog_treats_negative_delay_as_same_day_recovery(result):
    rows = result(
        recovery.unclaimed_backlog_daily,
        found_objects=make_objects_recovered_after(
            timedelta(-3), timedelta(hours=11), None
        ),
    )
    assert rows == [
        ("001", date_at_offset(0), 3, 1, 2),
        ("001", date_at_offset(1), 0, 1, 1),
    ]


def test_holding_period_includes_recovery_on_last_day(result):
    objects = [
        *make_objects_recovered_after(timedelta(7), timedelta(10), None),
        found(START + timedelta(90)),
    ]
    rows = result(desk_policy.holding_period_tradeoff, found_objects=objects)
    assert rows[:2] == [
        ("clothes", 7, 3, 1, 1, 7.0),
        ("clothes", 14, 3, 2, 0, approx(31 / 3)),
    ]


def test_held_objects_are_grouped_by_resolved_station(result):
    """One of two objects at risk on day five was recovered that day, so a new object's recovery probability is 0.5."""
    code, now = "0000000087", START + timedelta(9)
    objects = [
        *make_objects_recovered_after(timedelta(5), None, station=code),
        found(now, None, "87 "),
        found(now, None, "stray"),
    ]
    rows = result(
        desk_policy.held_object_outlook,
        found_objects=objects,
        station_records=[station(code)],
    )
    assert rows == [
        (code, "clothes", 2, 0.5, 1),
        (UNKNOWN_STATION, "clothes", 1, 0.5, 0),
    ]


def test_wilson_intervals_match_published_values(result):
    outcomes = {"1": (5, 10), "2": (0, 10), "3": (10, 10)}
    objects = [
        found(START, START if i < k else None, code)
        for code, (k, n) in outcomes.items()
        for i in range(n)
    ]
    tables = {"found_objects": objects, "station_records": map(station, outcomes)}
    assert result(
        desk_policy.recovery_rate_intervals,
        "station_id rate_low rate_high standing",
        **tables,
    ) == [
        ("1", approx(23.66, abs=0.01), approx(76.34, abs=0.01), "unclear"),
        ("2", approx(0, abs=0.01), approx(27.75, abs=0.01), "below"),
        ("3", approx(72.25, abs=0.01), approx(100, abs=0.01), "above"),
    ]


def test_rollup_separates_same_city_code_across_counties(result):
    stations = [
        station(code, county=county, commune_code="1")
        for code, county in zip("abc", ["07", "07", None])
    ]
    losses = [loss(START, code) for code in [*"abbbcccc", None, "unlisted"]]
    rows = result(
        places.loss_rollup_by_place, loss_reports=losses, station_records=stations
    )
    assert rows[:2] == [
        ("city", "07", "1", None, 4, 2, 1.0),
        ("city", None, "1", None, 4, 1, 1.0),
    ]
    assert rows[3:5] == [
        ("county", None, None, None, 4, 1, 0.5),
        ("network", None, None, None, 8, 3, None),
    ]
    assert [row[-1] for row in rows[5:]] == [0.25, 0.75, 1.0]


def test_top_natures_breaks_ties_by_name_and_computes_lift_against_network(result):
    losses = [
        loss(START, code, nature)
        for code, nature in ["1b", "1a", "2a", "2a", ("2", None)]
    ]
    assert result(places.top_natures_per_station, loss_reports=losses) == [
        ("1", 1, "a", 1, 0.5, approx(2 / 3)),
        ("1", 2, "b", 1, 0.5, 2.0),
        ("2", 1, "a", 2, 1.0, approx(4 / 3)),
    ]


def test_frequency_threshold_includes_exactly_half_a_percent(result):
    losses = [loss(START, nature=nature) for nature in "a" * 397 + "bbc"] + [
        loss(START, None)
    ]
    rows = result(places.frequent_station_natures, loss_reports=losses)
    assert rows == [("001", "a", 397, 400), ("001", "b", 2, 400)]


def test_as_of_category_carries_forward_across_missing_edition(result):
    editions = [
        station("001", year=year, segmentdrg_libelle=category)
        for year, category in [(2015, "b"), (2017, "a")]
    ]
    losses = [
        loss(time)
        for time in ("2014-12-31T22:59", "2014-12-31T23:00", "2016-06-01", "2020-06-01")
    ]
    rows = result(
        places.losses_by_category_as_of,
        "year category_then",
        loss_reports=losses,
        station_editions=editions,
    )
    assert rows == [(2014, None), (2015, "b"), (2016, "b"), (2020, "a")]


def test_found_to_lost_ratio_is_null_without_losses(result):
    objects = [
        found(START, START),
        found(START, None, None),
        found(START, None, "unlisted"),
    ]
    rows = result(
        places.lost_versus_found,
        loss_reports=make_daily_losses({0: 4}),
        found_objects=objects,
    )
    assert rows == [
        ("001", 2020, "clothes", 4, 1, 1, 0.25),
        (UNKNOWN_STATION, 2020, "clothes", 0, 1, 0, None),
    ]


def test_scorecard_includes_stations_without_activity(result):
    tables = {
        "loss_reports": make_daily_losses({0: 3}),
        "found_objects": make_objects_recovered_after(None, timedelta(1)),
    }
    rows = result(
        places.station_category_scorecard,
        station_records=[station("001"), station("idle")],
        **tables,
    )
    assert rows == [(None, 2, 2, 1, 3, 2, 1.5, 50.0)]


def test_audit_distinguishes_duplicates_within_and_across_exports(result):
    losses = [loss(START, exported=str(date_at_offset(n))) for n in (1, 1, 1, 4, 4)] + [
        loss(None, exported=str(date_at_offset(4)))
    ]
    assert result(audit_resent_losses, loss_reports=losses) == [
        (date_at_offset(1), 3, 1, 2, 0, 0),
        (date_at_offset(4), 3, 1, 0, 2, 3),
    ]


def test_station_missing_from_one_edition_is_closed_then_reopened(result):
    records = [
        ("a", "Old", 2014),
        ("a", "New", 2015),
        ("a", "New", 2017),
        ("b", "One", 2014),
        ("b", "Two", 2017),
    ]
    editions = [
        station(code, name, year=year)
        for code, name, year in [*records, ("c", "Late", 2017)]
    ]
    assert result(diff_station_editions, station_editions=editions) == [
        ("a", 2015, "changed", "station_name", "Old", "New"),
        ("b", 2015, "closed", None, None, None),
        ("b", 2017, "reopened", None, None, None),
        ("c", 2017, "opened", None, None, None),
    ]


def test_ambiguous_wall_clock_time_matches_both_dst_offsets_but_not_utc(result):
    raw_timestamps = [
        f"2019-10-27T02:30:00{offset}" for offset in ("", "+01:00", "+02:00", "Z")
    ]
    rows = result(
        discovery.parse_wall_clock_times,
        export_lines=make_export_lines(
            1, "losses", [LOSS_FEED.header, *raw_timestamps]
        ),
    )
    assert {row[1] for row in rows} == {datetime(2019, 10, 27, 2, 30)}
    assert [(row[3] and row[3].hour, row[4]) for row in rows] == [
        (None, None),
        (1, True),
        (0, True),
        (2, False),
    ]


def test_type_inference_prefers_decimal_when_tied_with_integer(result):
    lines = make_export_lines(
        1,
        "temperatures",
        [TEMPERATURE_FEED.header, "2019-02-30;;;1;1,5", "2019-02-31;;;-1.5;2"],
    )
    types = dict(
        result(
            discovery.infer_export_column_types,
            "column_name likely_type",
            export_lines=lines,
        )
    )
    assert [types[column] for column in ("Date", "TMin (°C)", "TMax (°C)")] == [
        "text",
        "decimal",
        "text",
    ]
