"""Test that models beat their baselines on held-out data, avoid data leakage, and handle sparse or edge-case data."""

import logging
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Binarizer
from pyspark.sql.functions import array_repeat, col, explode

from claimdesk.domain import OBJECT_KEY
from claimdesk.models.forecast import (
    FORECAST_FROM,
    backtest_forecast,
    forecast_station_losses,
)
from claimdesk.models.recovery_outlook import (
    CHANCE_MODEL,
    predict_recovery,
    predict_recovery_delay,
)
from claimdesk.models.scoring import score_found_updates
from claimdesk.models.segments import segment_stations
from claimdesk.models.station_effects import fit_station_effects, mix_adjusted_recovery
from claimdesk.models.store import ModelStore
from claimdesk.sources.landing import Landing
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import to_records, to_sorted_rows
from tests.support.faults import Stopped, stop_at_move
from tests.support.tables import (
    to_dataframe,
    parse_timestamp,
    append_landing_files,
    found,
    loss,
    update,
)

PARIS = ZoneInfo("Europe/Paris")
HOLDOUT_START = parse_timestamp("2019-01-01T00:00:00+01:00")


def load_training_objects(spark, data_dir) -> list[dict]:
    return to_records(
        Landing(spark, data_dir)["found_objects"].filter(
            col("date_and_time") < HOLDOUT_START
        )
    )


def test_recovery_probability_beats_per_type_baseline(
    spark, warehouse, medium_sample, caplog
):
    caplog.set_level(logging.INFO, "claimdesk")
    scored = to_records(predict_recovery(spark, medium_sample, warehouse.folder))
    outcomes = defaultdict(list)
    for row in load_training_objects(spark, medium_sample):
        outcomes[row["property_type"]].append(row["recovery_date"] is not None)
    rate_by_type = {
        property_type: fmean(values) for property_type, values in outcomes.items()
    }

    brier_score = fmean((row["probability"] - row["recovered"]) ** 2 for row in scored)
    baseline = fmean(
        (rate_by_type[row["property_type"]] - row["recovered"]) ** 2 for row in scored
    )
    assert brier_score <= 0.95 * baseline
    assert caplog.records[-1].args[2:] == pytest.approx((brier_score, baseline))
    assert ModelStore(warehouse, CHANCE_MODEL).latest_version() == 1


def test_saved_models_score_new_records_without_retraining(spark, warehouse, tmp_path):
    """In the training data, most phones are recovered after one day and a few gloves after ten days."""
    history = [
        ("phone", "2019-01-02", 90),
        ("phone", None, 10),
        ("glove", "2019-01-11", 40),
        ("glove", None, 360),
    ]
    objects = [
        found("2019-01-01", recovered, nature=nature)
        for nature, recovered, n in history
        for _ in range(n)
    ]
    incoming = [
        found("2020-06-02", nature="phone"),
        found(None, nature="GLOVE "),
        found("2020-06-02", "2020-06-03"),
    ]
    # The phone is sent twice, and the scarf's recovery supersedes a late-arriving update with no recovery date.
    updates = [
        update(update_id, "2020-06-04", record)
        for update_id, record in enumerate([incoming[0], *incoming])
    ]
    updates.append(update(9, "2020-06-03", found("2020-06-02")))
    tables = {
        "found_updates": updates,
        "station_records": [],
        "county_temperatures": [],
    }

    first_df, rerun_df = (
        score_found_updates(
            spark,
            append_landing_files(tmp_path / name, found_objects=snapshot, **tables),
            warehouse.folder,
        )
        for name, snapshot in [("first", objects), ("again", [])]
    )
    phone, glove = to_records(first_df.orderBy("update_id"))
    assert phone["probability"] > 0.75 and glove["probability"] < 0.2
    assert phone["predicted_hours"] < 48 and glove["predicted_hours"] > 150
    assert to_sorted_rows(rerun_df) == to_sorted_rows(first_df)


def test_model_store_loads_latest_complete_version(warehouse):
    store = ModelStore(warehouse, "threshold")
    first, second, third = (
        PipelineModel([Binarizer(threshold=threshold)]) for threshold in (1.0, 2.0, 3.0)
    )
    with pytest.raises(FileNotFoundError):
        store.load()
    assert [store.save(first), store.save(second)] == [1, 2]
    with stop_at_move(), pytest.raises(Stopped):
        store.save(third)
    assert [store.load(version).stages[0].getThreshold() for version in (1, None)] == [
        1.0,
        2.0,
    ]


def test_recovery_delay_beats_median_baseline(spark, medium_sample):
    scored = to_records(predict_recovery_delay(spark, medium_sample))
    recovered = [
        row
        for row in load_training_objects(spark, medium_sample)
        if row["recovery_date"]
    ]
    delays = [row["recovery_date"] - row["date_and_time"] for row in recovered]
    median_hours = median(delays) / timedelta(hours=1)
    error = fmean(
        abs(math.log1p(row["predicted_hours"]) - math.log1p(row["delay_hours"]))
        for row in scored
    )
    assert error <= 0.92 * fmean(
        abs(math.log1p(median_hours) - math.log1p(row["delay_hours"])) for row in scored
    )


@pytest.mark.parametrize(
    ("job", "score", "highest", "other_recovery"),
    [
        (
            predict_recovery,
            "probability",
            1,
            lambda recovery: None if recovery else HOLDOUT_START,
        ),
        (
            predict_recovery_delay,
            "predicted_hours",
            1e6,
            lambda recovery: recovery and recovery + timedelta(90),
        ),
    ],
    ids=["chance", "wait"],
)
def test_edge_case_rows_are_scored_without_label_leakage(
    spark, awkward, tmp_path, job, score, highest, other_recovery
):
    tables = {
        name: [dict(row) for row in rows]
        for name, rows in generate_edge_case_tables().items()
    }
    for row in tables["found_objects"]:
        if (row["date_and_time"] or HOLDOUT_START) >= HOLDOUT_START:
            row["recovery_date"] = other_recovery(row["recovery_date"])
    scores, relabelled_scores = (
        [
            row[-1]
            for row in to_sorted_rows(job(spark, data_dir).select(*OBJECT_KEY, score))
        ]
        for data_dir in (awkward, append_landing_files(tmp_path, **tables))
    )
    assert scores and all(0 <= value <= highest for value in scores)
    assert relabelled_scores == pytest.approx(scores, rel=1e-3)


@pytest.mark.parametrize("job", [predict_recovery, predict_recovery_delay])
def test_objects_are_scored_with_empty_training_set(spark, tmp_path, job):
    objects = [found("2019-06-01", "2019-06-02", None, None, None)]
    data_dir = append_landing_files(
        tmp_path, found_objects=objects, station_records=[], county_temperatures=[]
    )
    [(*_, score)] = to_sorted_rows(job(spark, data_dir))
    assert 0 < score < 100


def test_forecast_beats_seasonal_naive_baseline(spark, medium_sample):
    rows = to_sorted_rows(forecast_station_losses(spark, medium_sample))
    losses = to_sorted_rows(
        Landing(spark, medium_sample)["loss_reports"]
        .select("station_id", "date_and_time")
        .dropna()
    )
    counts = Counter((code, time.astimezone(PARIS).date()) for code, time in losses)
    stations = sorted({code for code, day in counts if day < FORECAST_FROM})
    days = [FORECAST_FROM + timedelta(n) for n in range(28)]
    assert [row[:3] for row in rows] == [
        (code, day, counts[code, day]) for code in stations for day in days
    ]

    last_week = {
        day: FORECAST_FROM + timedelta(n % 7 - 7) for n, day in enumerate(days)
    }
    baseline = sum(
        (actual - counts[code, last_week[day]]) ** 2 for code, day, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        <= 0.8 * baseline
    )
    recent_total = sum(
        n for (_, day), n in counts.items() if 1 <= (FORECAST_FROM - day).days <= 28
    )
    assert recent_total / 2 <= sum(row[3] for row in rows) <= recent_total * 2


def test_forecast_ignores_data_on_or_after_start_date(spark, awkward):
    losses_df = Landing(spark, awkward)["loss_reports"]
    start = date(2019, 8, 1)
    history_df = losses_df.filter(
        col("date_and_time") < parse_timestamp("2019-08-01T00:00:00+02:00")
    )
    full, history_only = (
        [row[3] for row in to_sorted_rows(backtest_forecast(df, start).predictions)]
        for df in (losses_df, history_df)
    )
    assert history_only == pytest.approx(full) and min(full) >= 0 and sum(full) > 0


def test_forecast_learns_weekly_and_yearly_seasonality(spark):
    """Losses occur only on Mondays and are 50% higher every November."""
    mondays = [
        parse_timestamp("2018-01-01T12:00") + timedelta(weeks=n) for n in range(148)
    ]
    losses = [
        loss(monday)
        for monday in mondays
        for _ in range(300 if monday.month == 11 else 200)
    ]
    rows = to_sorted_rows(
        backtest_forecast(to_dataframe(spark, "loss_reports", losses)).predictions
    )
    assert all(
        250 < predicted <= 300 if day.weekday() == 0 else predicted == 0
        for _, day, _, predicted in rows
    )


def test_forecast_is_robust_to_spike_of_duplicates(spark):
    days = [parse_timestamp("2020-01-01T12:00") + timedelta(n) for n in range(305)]
    losses = [loss(day, code) for day in days for code in ("001", "002")] * 4 + [
        loss(days[200], "001")
    ] * 2000
    rows = to_sorted_rows(
        backtest_forecast(to_dataframe(spark, "loss_reports", losses)).predictions
    )
    assert [predicted for *_, predicted in rows] == pytest.approx([4] * 56, rel=0.25)


@pytest.mark.parametrize(
    "rate_at_age",
    [
        lambda age: 40 if age <= 500 else 1,
        lambda age: 40 if age <= 9 else 1,
        lambda age: 0 if age <= 200 else 40,
        lambda age: 0 if age <= 9 else 40,
        lambda age: 1500 if age == 16 else 20,
        lambda age: 1500 if age == 2 else 20,
    ],
    ids=[
        "grown long ago",
        "just grown",
        "closed long ago",
        "just closed",
        "recent burst",
        "burst in the last week",
    ],
)
def test_forecast_tracks_level_shifts_and_ignores_spikes(spark, rate_at_age):
    rng = np.random.default_rng(0)
    noon = parse_timestamp(f"{FORECAST_FROM}T12:00")
    rates = [
        (age, str(code), 20 if code else rate_at_age(age))
        for age in range(-27, 1200)
        for code in range(6)
    ]
    daily_counts = [
        (noon - timedelta(age), code, int(rng.poisson(rate)))
        for age, code, rate in rates
    ]
    counts_df = spark.createDataFrame(
        daily_counts, "date_and_time timestamp, station_id string, n int"
    )
    backtest = backtest_forecast(
        counts_df.withColumn("copy", explode(array_repeat("n", "n")))
    )
    assert backtest.score <= 0.9 * backtest.baseline_score
    recent_total = sum(
        n for time, _, n in daily_counts if 1 <= (noon - time).days <= 28
    )
    assert (
        recent_total / 2
        <= sum(row[3] for row in to_sorted_rows(backtest.predictions))
        <= recent_total * 2
    )


def test_raises_when_fit_does_not_converge(spark, small_sample, monkeypatch):
    monkeypatch.setattr("claimdesk.models.recovery_outlook._MAX_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        predict_recovery(spark, small_sample)


def assert_marginals_match(rows: list[dict]) -> None:
    for group_col, effect_col in (
        ("station_id", "station_factor"),
        ("property_type", "type_rate"),
    ):
        for value in {row[group_col] for row in rows}:
            group_rows = [row for row in rows if row[group_col] == value]
            [fitted] = {row[effect_col] for row in group_rows}
            assert 0 <= fitted < math.inf
            expected = sum(
                row["found"] * row["station_factor"] * row["type_rate"]
                for row in group_rows
            )
            assert expected == pytest.approx(
                sum(row["recovered"] for row in group_rows), rel=0.001, abs=0.05
            )
    assert fmean(
        [row["station_factor"] for row in rows], [row["found"] for row in rows]
    ) == pytest.approx(1)


def test_station_effects_reproduce_both_marginals(spark, data_dir):
    assert_marginals_match(to_records(mix_adjusted_recovery(spark, data_dir)))


@pytest.mark.parametrize(
    "cells",
    [
        {("1", "a"): (3, 0), ("2", "b"): (2, 0)},
        {
            ("1", "a"): (9, 0),
            ("1", "b"): (4, 0),
            ("2", "b"): (5, 5),
            ("3", "c"): (7, 1),
        },
        {("1", "a"): (40, 20), ("1", "b"): (40, 0), ("2", "b"): (40, 20)},
    ],
    ids=["nothing recovered", "separate groups", "no finite best fit"],
)
def test_station_effects_on_degenerate_counts(spark, cells):
    objects = [
        found(
            "2020-01-01",
            "2020-01-02" if n < recovered else None,
            code,
            kind=property_type,
        )
        for (code, property_type), (total, recovered) in cells.items()
        for n in range(total)
    ]
    assert_marginals_match(
        to_records(fit_station_effects(to_dataframe(spark, "found_objects", objects)))
    )


def test_stations_are_assigned_to_nearest_centroid(spark, awkward, medium_sample):
    for data_dir in (awkward, medium_sample):
        objects_df = Landing(spark, data_dir)["found_objects"].select(
            "station_id", "property_type", "date_and_time"
        )
        counts = defaultdict(Counter)
        for code, property_type, time in to_sorted_rows(objects_df.dropna()):
            counts[code].update([property_type, time.astimezone(PARIS).weekday()])
        features = list({feature for counter in counts.values() for feature in counter})
        sizes = {
            code: counter.total() // 2
            for code, counter in counts.items()
            if counter.total() >= 40
        }
        profiles = {
            code: [counts[code][feature] / size for feature in features]
            for code, size in sizes.items()
        }

        rows = to_sorted_rows(segment_stations(spark, data_dir))
        assert {code: size for code, size, *_ in rows} == sizes
        clusters = [
            [profiles[row[0]] for row in rows if row[2] == segment]
            for segment in range(4)
        ]
        assert all(clusters)
        centroids = [list(map(fmean, zip(*cluster))) for cluster in clusters]
        for code, _, segment, distance in rows:
            distances = [math.dist(profiles[code], centroid) for centroid in centroids]
            assert (
                distance
                == pytest.approx(distances[segment], abs=1e-6)
                == pytest.approx(min(distances), abs=1e-6)
            )


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 4])
def test_few_distinct_profiles_each_get_a_segment(spark, tmp_path, n_profiles):
    stations = [
        (f"{profile}-{i}", str(profile))
        for profile in range(n_profiles)
        for i in range(1 if profile else 30)
    ]
    objects = [
        found("2020-01-01", None, code, kind=property_type)
        for code, property_type in stations
    ] * 20 + [found("2020-01-01")] * 19
    rows = to_sorted_rows(
        segment_stations(spark, append_landing_files(tmp_path, found_objects=objects))
    )
    assert len(rows) == len(stations)
    profile_segments = {(code[0], segment) for code, _, segment, _ in rows}
    assert sorted(segment for _, segment in profile_segments) == [*range(n_profiles)]
