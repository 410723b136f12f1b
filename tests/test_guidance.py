"""Tests that search recommendations trained on earlier years outperform rule-based baselines on later years."""

import logging
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from claimdesk.domain import OBJECT_KEY
from claimdesk.models import guidance
from claimdesk.models.desks import rank_search_desks
from claimdesk.models.guidance import guide_owner_search
from claimdesk.operators.frames import top_per_key
from claimdesk.sources.landing import Landing
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import sort_rows, to_records, to_sorted_rows
from tests.support.tables import (
    parse_timestamp,
    append_landing_files,
    found,
    loss,
    station,
)

HOLDOUT_START = parse_timestamp("2019-01-01T00:00:00+01:00")


def test_desk_ranking_beats_popularity_baseline_and_is_calibrated(
    spark, samples, caplog
):
    caplog.set_level(logging.INFO, "claimdesk")
    landing = Landing(spark, str(samples / "sf0.1"))
    rankings = defaultdict(dict)
    for row in to_records(rank_search_desks(spark, landing.folder).orderBy("rank")):
        query_key = row["date_and_time"], row["property_nature"], row["property_type"]
        rankings[query_key][row["station_id"]] = row["probability"]
    assert all(
        [*desks.values()] == sorted(desks.values())[4::-1]
        for desks in rankings.values()
    )

    desk_objects_df = landing["found_objects"].join(
        landing.stations(), "station_id", "left_semi"
    )
    objects = to_sorted_rows(
        desk_objects_df.filter("date_and_time IS NOT NULL").select(*OBJECT_KEY)
    )
    busiest_desks = [
        station_id
        for station_id, _ in Counter(
            station_id for time, station_id, *_ in objects if time < HOLDOUT_START
        ).most_common(5)
    ]
    holdout = [
        (station_id, rankings[time, nature, property_type])
        for time, station_id, nature, property_type in objects
        if time >= HOLDOUT_START
    ]
    model_mrr = fmean(
        1 / ([*desks].index(station_id) + 1) if station_id in desks else 0
        for station_id, desks in holdout
    )
    baseline_mrr = fmean(
        1 / (busiest_desks.index(station_id) + 1) if station_id in busiest_desks else 0
        for station_id, _ in holdout
    )
    assert model_mrr >= 1.05 * baseline_mrr and caplog.records[-1].args[
        2:
    ] == pytest.approx((model_mrr, baseline_mrr))
    assert fmean(
        sum(desks.values()) - (station_id in desks) for station_id, desks in holdout
    ) == pytest.approx(0, abs=0.02)


@pytest.mark.parametrize("desks, chances", [("112", [2 / 3, 1 / 3]), ("", [])])
def test_unseen_objects_are_ranked_across_available_desks(
    spark, tmp_path, desks, chances
):
    objects = [
        *(found("2018-03-01", None, station_id) for station_id in desks + "x"),
        found("2019-07-09", None, "3", None, None),
    ]
    ranked_df = rank_search_desks(
        spark,
        append_landing_files(
            tmp_path, found_objects=objects, station_records=map(station, "123")
        ),
    )
    assert [row[-1] for row in to_sorted_rows(ranked_df)] == pytest.approx(chances)


def test_recommendations_beat_top_desks_per_type_baseline(spark, medium_sample, caplog):
    caplog.set_level(logging.INFO, "claimdesk")
    guide_owner_search(spark, medium_sample)
    model_score, baseline_score = caplog.records[-1].args[2:]
    assert model_score >= 1.03 * baseline_score > 0


def test_recommendations_reflect_found_locations_and_recovery_history(spark, tmp_path):
    """Skis are found at "peak" in winter and "city" in summer, with long recovery times. "depot" receives the most
    bags but returns none. Objects of any nature lost at "village" are found at the nearby "peak" station.
    """
    rng = random.Random(5)
    winter = parse_timestamp("2018-01-08T09:00")
    summer = parse_timestamp("2018-07-09T08:00")
    intakes = [
        (winter, "city", "bags", 200, 2),
        (winter, "depot", "bags", 400, None),
        (winter, "peak", "skis", 400, 200),
        (summer, "city", "skis", 400, 200),
    ]
    objects = [
        found(
            time,
            (
                time + timedelta(hours=wait_hours)
                if wait_hours and rng.random() < 0.6
                else None
            ),
            station_id,
            nature,
            "gear",
        )
        for time, station_id, nature, count, wait_hours in intakes
        for _ in range(count)
    ]
    village_losses = [(winter - timedelta(n), f"thing {n}") for n in range(100)]
    objects += [
        found(time, time + timedelta(1), "peak", nature)
        for time, nature in village_losses
    ]
    loss_cases = [
        ("2020-01-06T09:00", None, "bags"),
        ("2020-01-06T09:00", None, "skis"),
    ]
    loss_cases += [
        ("2020-07-06T08:00", None, "skis"),
        ("2020-07-06T08:00", "village", "bags"),
    ]
    station_positions = {
        "city": [48.0, 2.0],
        "depot": [47.0, 2.0],
        "peak": [45.0, 6.5],
        "village": [45.02, 6.5],
    }
    data_dir = append_landing_files(
        tmp_path,
        found_objects=objects,
        loss_reports=[
            *(loss(*case, "gear") for case in loss_cases),
            *(loss(t, "village", n) for t, n in village_losses),
        ],
        station_records=[
            station(station_id, position=position)
            for station_id, position in station_positions.items()
        ],
        county_temperatures=[],
    )
    recommendations = to_records(guide_owner_search(spark, data_dir).filter("step = 1"))
    rows_by_case = {
        (row["date_and_time"], row["station_id"], row["property_nature"]): row
        for row in recommendations
    }
    first_steps = [
        rows_by_case[parse_timestamp(time), station_id, nature]
        for time, station_id, nature in loss_cases
    ]
    assert [row["desk_id"] for row in first_steps] == ["city", "peak", "city", "peak"]
    wait_times = [row["ask_at"] - row["date_and_time"] for row in first_steps]
    assert wait_times[0] < timedelta(hours=5) and wait_times[1] > timedelta(hours=100)


def test_high_recovery_desks_outrank_high_volume_low_recovery_desks(spark, tmp_path):
    time = parse_timestamp("2018-01-08T09:00")
    intakes = [(f"busy {n}", 200, 4) for n in range(9)] + [
        (f"quiet {n}", 150 - 40 * n, 135 - 36 * n) for n in range(3)
    ]
    objects = [
        found(
            time,
            time + timedelta(hours=2 + n % 3) if n < n_recovered else None,
            station_id,
            "bags",
            "gear",
        )
        for station_id, count, n_recovered in intakes
        for n in range(count)
    ]
    data_dir = append_landing_files(
        tmp_path,
        found_objects=objects,
        loss_reports=[loss("2020-01-06T09:00", None, "bags", "gear")],
        station_records=[station(station_id) for station_id, *_ in intakes],
        county_temperatures=[],
    )
    recommendations = to_records(guide_owner_search(spark, data_dir).orderBy("step"))
    assert [row["desk_id"] for row in recommendations] == [
        "quiet 0",
        "quiet 1",
        "quiet 2",
    ]


def test_desks_are_ranked_once_for_all_stations(spark, tmp_path, monkeypatch):
    key_counts = []

    def spy_top_per_key(df, key, *args):
        key_counts.append(df.select(key).distinct().count())
        return top_per_key(df, key, *args)

    monkeypatch.setattr(guidance, "top_per_key", spy_top_per_key)
    data_dir = append_landing_files(
        tmp_path,
        found_objects=[
            found("2018-01-08", f"2018-01-1{n}", station_id)
            for station_id in "abcde"
            for n in range(5)
        ],
        loss_reports=[loss("2018-01-08", station_id) for station_id in "abcde"],
        station_records=map(station, "abcde"),
        county_temperatures=[],
    )
    first_steps_df = (
        guide_owner_search(spark, data_dir)
        .filter("step = 1")
        .select("station_id", "desk_id")
    )
    assert to_sorted_rows(first_steps_df) == [
        (station_id, station_id) for station_id in "abcde"
    ]
    assert set(key_counts) == {1}


def test_every_loss_gets_three_recommendations(spark, awkward):
    recommendations = to_records(guide_owner_search(spark, awkward))
    losses = [
        tuple(map(row.get, OBJECT_KEY))
        for row in generate_edge_case_tables()["loss_reports"]
    ]
    steps = [(row["step"], *map(row.get, OBJECT_KEY)) for row in recommendations]
    assert sort_rows(steps) == sort_rows(
        (step, *row) for step in (1, 2, 3) for row in losses
    )
    assert all(0 < row["chance_returned"] < 1 for row in recommendations)
    assert all(
        row["date_and_time"] < row["ask_at"] < row["ask_again_at"]
        for row in recommendations
        if row["date_and_time"]
    )
