"""Tests for distributed record linking against a sequential reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest

from claimdesk.domain import LOSS_KEY, NETWORK_TIMEZONE
from claimdesk.matching.funnel import loss_outcome_funnel
from claimdesk.matching.linking import (
    LINKED_TABLE,
    partition_events,
    link_losses_to_objects,
    link_losses_to_found,
)
from claimdesk.sources.landing import Landing
from tests.support.comparison import sort_rows, to_records, to_sorted_rows
from tests.support.tables import to_dataframe, parse_timestamp, found, loss


def compute_expected_links(losses: list[dict], objects: list[dict]) -> list[tuple]:
    candidates_by_key = defaultdict(list)
    columns = ("date_and_time", "recovery_date", "station_id", "property_nature")
    for time, recovered_at, *key in sort_rows(
        tuple(map(row.get, columns)) for row in objects
    ):
        if time is not None:
            candidates_by_key[tuple(key)].append((time, recovered_at))

    links = []
    for time, *key in sort_rows(tuple(map(row.get, LOSS_KEY)) for row in losses):
        if None in (time, *key):
            links.append((time, *key, None, None, "unlinkable"))
            continue
        candidates = candidates_by_key[tuple(key)]
        matched = next(
            (
                o
                for o in candidates
                if timedelta(hours=-24) <= o[0] - time <= timedelta(hours=72)
            ),
            None,
        )
        if matched is None:
            links.append((time, *key, None, None, "not_found"))
            continue
        candidates.remove(matched)
        found_at, recovered_at = matched
        links.append(
            (
                time,
                *key,
                found_at,
                recovered_at and max(matched),
                "recovered" if recovered_at else "found",
            )
        )
    return sort_rows(links)


def test_linked_table_matches_reference(spark, warehouse, data_dir):
    landing = Landing(spark, data_dir)
    link_losses_to_found(spark, data_dir, warehouse.folder)
    expected = compute_expected_links(
        to_records(landing["loss_reports"]), to_records(landing["found_objects"])
    )
    assert to_sorted_rows(warehouse.table(LINKED_TABLE).read()) == expected


def test_funnel_matches_aggregated_reference_outcomes(spark, awkward):
    landing = Landing(spark, awkward)
    outcome_counts = defaultdict(Counter)
    links = compute_expected_links(
        to_records(landing["loss_reports"]), to_records(landing["found_objects"])
    )
    for time, station_id, *_, outcome in links:
        if outcome != "unlinkable":
            outcome_counts[
                station_id, time.astimezone(ZoneInfo(NETWORK_TIMEZONE)).year
            ][outcome] += 1

    expected = []
    for group_key, counts in outcome_counts.items():
        n_declared = counts.total()
        n_matched = counts["found"] + counts["recovered"]
        n_recovered = counts["recovered"]
        expected.append(
            (
                *group_key,
                n_declared,
                n_matched,
                n_recovered,
                100 * n_matched / n_declared,
                100 * n_recovered / n_declared,
            )
        )
    assert to_sorted_rows(loss_outcome_funnel(spark, awkward)) == sort_rows(expected)


@pytest.mark.parametrize("step_hours", [1, 24])
def test_linking_carries_queue_state_across_blocks(spark, step_hours):
    """Vary the loss and found counts by property nature. A 24-hour step puts many events on the window boundaries."""
    rng = random.Random(step_hours)

    def random_timestamp():
        return parse_timestamp("1969-12-01") + timedelta(
            hours=rng.randrange(0, 60 * 24, step_hours)
        )

    losses, objects = [], []
    for n_losses in (5, 40, 150, 400):
        for n_objects in (5, 40, 150, 400):
            nature = f"{n_losses} to {n_objects}"
            losses += [loss(random_timestamp(), nature=nature) for _ in range(n_losses)]
            objects += [
                found(
                    random_timestamp(),
                    rng.choice([None, random_timestamp()]),
                    nature=nature,
                )
                for _ in range(n_objects)
            ]
    linked_df = link_losses_to_objects(
        to_dataframe(spark, "loss_reports", losses),
        to_dataframe(spark, "found_objects", objects),
    )
    assert to_sorted_rows(linked_df) == compute_expected_links(losses, objects)


def test_skewed_block_of_distinct_rows_is_linked_across_partitions(spark):
    rng = random.Random(7)

    def random_timestamp():
        return parse_timestamp("2020-01-01") + timedelta(
            seconds=rng.randrange(5 * 86_400)
        )

    losses = [loss(random_timestamp()) for _ in range(1500)]
    objects = [found(random_timestamp(), random_timestamp()) for _ in range(1300)]
    input_dfs = to_dataframe(spark, "loss_reports", losses), to_dataframe(
        spark, "found_objects", objects
    )
    partition_sizes = [
        n
        for *_, n in partition_events(*input_dfs, part_events=100)
        .groupBy("block", "part")
        .count()
        .collect()
    ]
    assert len(partition_sizes) >= 40 and max(partition_sizes) < 200
    assert to_sorted_rows(
        link_losses_to_objects(*input_dfs, part_events=100)
    ) == compute_expected_links(losses, objects)


def test_only_skewed_blocks_are_split(spark):
    times = [
        parse_timestamp("2020-01-01") + timedelta(minutes=n)
        for n in [*range(400), *range(-24_000, 24_000, 300)]
    ]
    losses = list(map(loss, times))
    objects = [found(time + timedelta(hours=30)) for time in times[::2]]
    input_dfs = to_dataframe(spark, "loss_reports", losses), to_dataframe(
        spark, "found_objects", objects
    )
    parts_by_block = defaultdict(list)
    for block, part in to_sorted_rows(
        partition_events(*input_dfs, part_events=100).select("block", "part")
    ):
        parts_by_block[block].append(part)
    assert {
        part
        for event_parts in parts_by_block.values()
        if len(event_parts) <= 100
        for part in event_parts
    } == {0}
    assert len(set(max(parts_by_block.values(), key=len))) > 3
    assert to_sorted_rows(
        link_losses_to_objects(*input_dfs, part_events=100)
    ) == compute_expected_links(losses, objects)


def test_large_duplicate_groups_are_matched_one_to_one(spark):
    losses = [loss("2020-01-10")] * 125_000 + [loss("2020-01-11")] * 10
    objects = (
        [found("2020-01-09")] * 12_000
        + [found("2020-01-13", "2020-01-12")] * 11_000
        + [found("2020-01-14")] * 4
    )
    linked_df = link_losses_to_objects(
        to_dataframe(spark, "loss_reports", losses),
        to_dataframe(spark, "found_objects", objects),
    )
    assert to_sorted_rows(
        linked_df.groupBy("date_and_time", "found_at", "outcome").count()
    ) == [
        (parse_timestamp("2020-01-10"), parse_timestamp("2020-01-09"), "found", 12_000),
        (
            parse_timestamp("2020-01-10"),
            parse_timestamp("2020-01-13"),
            "recovered",
            11_000,
        ),
        (parse_timestamp("2020-01-10"), None, "not_found", 102_000),
        (parse_timestamp("2020-01-11"), parse_timestamp("2020-01-14"), "found", 4),
        (parse_timestamp("2020-01-11"), None, "not_found", 6),
    ]
