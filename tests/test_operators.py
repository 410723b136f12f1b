"""Test the generic operators against plain Python reference implementations on small random inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    input_file_name,
    spark_partition_id,
    timestamp_micros,
)

from claimdesk.functions.geo import EARTH_RADIUS_KM
from claimdesk.operators.components import connected_components
from claimdesk.operators.dimensions import with_default_member
from claimdesk.operators.frames import literal_frame, filter_new_rows, repeat_rows
from claimdesk.operators.instants import join_on_timestamp
from claimdesk.operators.keys import with_row_number
from claimdesk.operators.quantiles import exact_percentiles
from claimdesk.operators.reconcile import compare_groups
from claimdesk.operators.skew import SALT, salted_outer_join
from claimdesk.operators.spatial import nearest_targets, with_cluster
from claimdesk.operators.timeline import nearest_in_window
from claimdesk.session import session_settings
from tests.support.comparison import sort_rows, to_sorted_rows
from tests.support.tables import parse_timestamp

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_dataframe(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def great_circle_km(a, b) -> float:
    endpoints = [(math.radians(lat), math.radians(lon)) for lat, lon in (a, b)]
    chord = math.dist(
        *(
            (math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y))
            for y, x in endpoints
        )
    )
    return 2 * EARTH_RADIUS_KM * math.asin(chord / 2)


def generate_clustered_positions(seed: int) -> list[list[float]]:
    """Generate clusters of widely varying spread, including at the pole and date line, plus many identical points."""
    rng = random.Random(seed)
    clusters = [
        (48.0, 2.0, 0.3),
        (48.0, 2.0, 0.002),
        (0.0, 180.0, 0.15),
        (89.8, 0.0, 0.19),
        (0.0, 0.0, 80.0),
    ]
    positions = [
        [lat + rng.uniform(-r, r), lon + rng.uniform(-r, r)]
        for lat, lon, r in clusters
        for _ in range(60)
    ]
    return positions + [[48.1, 2.1]] * 40


def group_by_label(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_row_numbers_are_gapless_across_partitions_with_hot_key(spark):
    values = [None, *range(600), *[250] * 900, None]
    random.Random(0).shuffle(values)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            create_dataframe(spark, zip(values), "x"), "id", [asc_nulls_last("x")]
        )
    assert to_sorted_rows(numbered_df) == [
        (number, *row) for number, row in enumerate(sort_rows(zip(values)), 1)
    ]
    max_partition_rows = (
        numbered_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(values) / 4


@pytest.mark.parametrize("bucket_width", [1, 16, 10_000])
def test_percentiles_are_exact_for_any_bucket_width(spark, bucket_width):
    rng = random.Random(1)
    percentiles = [1, 50, 90, 99, 100]
    sizes = {"one": 1, "ten": 10, "hundred": 100, None: 777}
    values = {
        key: sorted(rng.choice([0, rng.randint(-300, 300)]) for _ in range(n))
        for key, n in sizes.items()
    }
    df = create_dataframe(
        spark, [(key, x) for key in values for x in [*values[key], None]], "key", "x"
    )
    expected = [
        (key, n, *(values[key][-(-n * p // 100) - 1] for p in percentiles))
        for key, n in sizes.items()
    ]
    assert to_sorted_rows(
        exact_percentiles(df, ["key"], "x", percentiles, bucket_width)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 3), (1, 3), (4, 1)])
def test_nearest_in_window_matches_brute_force(spark, before, after):
    rng = random.Random(before + after)
    epoch = parse_timestamp("1970-01-01")
    hour = timedelta(hours=1)
    probes = [
        (rng.choice(["a", None]), epoch + rng.randint(-90, 90) * hour)
        for _ in range(300)
    ]
    events = [
        (*probe, rng.choice(["x", "y", None])) for probe in rng.choices(probes, k=90)
    ]
    expected = []
    for key, time in set(probes):
        start, end = time - before * hour, time + after * hour
        matches = [
            (abs(t - time), t, label)
            for k, t, label in events
            if k == key and start <= t <= end
        ]
        expected.append(
            (
                key,
                time,
                len(matches),
                *(sort_rows(matches)[0][1:] if matches else (None, None)),
            )
        )

    dfs = create_dataframe(spark, probes, "key", "t"), create_dataframe(
        spark, events, "key", "t", "label"
    )
    assert to_sorted_rows(
        nearest_in_window(*dfs, ["key"], "t", before * hour, after * hour)
    ) == sort_rows(expected)


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        group_by_label(
            to_sorted_rows(
                connected_components(create_dataframe(spark, edges, "a", "b"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_targets", [1, 2, 8, 150])
def test_nearest_targets_match_brute_force(spark, n_targets):
    points = list(enumerate(generate_clustered_positions(3)))
    targets = random.Random(n_targets).sample(points, n_targets)
    expected = [
        (point_id, target_id, pytest.approx(distance, abs=1e-6), rank)
        for point_id, point_pos in points
        for rank, (distance, target_id) in enumerate(
            sorted(
                (great_circle_km(point_pos, target_pos), t) for t, target_pos in targets
            )[:3],
            1,
        )
    ]
    points_df = create_dataframe(spark, points, "p", "position")
    targets_df = create_dataframe(spark, targets, "t", "position")
    nearest_df = nearest_targets(points_df, "p", targets_df, "t", 3)
    assert [tuple(row) for row in nearest_df.orderBy("p", "rank").collect()] == expected


@pytest.mark.parametrize("radius", [1.0, 5.0, 900.0])
def test_clusters_match_brute_force(spark, radius):
    points = list(enumerate(generate_clustered_positions(4)))
    edges = [
        (a, b)
        for a, pos_a in points
        for b, pos_b in points[:a]
        if great_circle_km(pos_a, pos_b) <= radius
    ]
    clustered_df = with_cluster(
        create_dataframe(spark, points, "p", "position"), radius
    )
    assert group_by_label(
        to_sorted_rows(clustered_df.select("p", "cluster"))
    ) == find_connected_components(dict(points), edges)


def test_repeat_rows_splits_large_count_across_tasks(spark):
    counts = {"none": 0, "one": 1, "chunk": 100, "hot": 5001}
    with session_settings(spark, NO_COALESCE_CONF):
        repeated_df = repeat_rows(
            create_dataframe(spark, counts.items(), "key", "n"), "n", chunk=100
        )
        rows = to_sorted_rows(repeated_df.withColumn("task", spark_partition_id()))
    assert Counter(key for key, _ in rows) == Counter(counts)
    assert max(Counter(rows).values()) < counts["hot"] / 3


def test_salted_join_is_correct_and_spreads_duplicates_across_partitions(spark):
    rows = (
        [("hot", None, 0)] * 3000
        + [("warm", 1, n) for n in range(600)]
        + [(None, n, n) for n in range(2400)]
    )
    lookup = {("hot", None): "a", (None, 5): "b", (None, None): "c", ("hot", 1): "d"}
    joined_df = salted_outer_join(
        create_dataframe(spark, rows, "x", "y", "value"),
        create_dataframe(
            spark, [(*key, label) for key, label in lookup.items()], "x", "y", "label"
        ),
        ["x", "y"],
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result = to_sorted_rows(
            joined_df.drop(SALT).withColumn("task", spark_partition_id())
        )
    unmatched = [(None, None, None, "c"), ("hot", 1, None, "d")]
    assert [row[:-1] for row in result] == sort_rows(
        [(*row, lookup.get(row[:2])) for row in rows] + unmatched
    )
    assert len({partition_id for *_, label, partition_id in result if label == "a"}) > 1


def test_salted_join_output_is_range_partitioned_by_key(spark):
    df, lookup_df = (
        create_dataframe(
            spark, [(n, n) for n in range(0, 600, step)], "x", f"by_{step}"
        )
        for step in (2, 3)
    )
    joined_df = salted_outer_join(df, lookup_df, ["x"])
    partition_ids = [
        partition_id
        for _, partition_id in to_sorted_rows(
            joined_df.select("x", spark_partition_id())
        )
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_join_on_timestamp_requires_exact_match(spark):
    def create_timestamped_df(rows, value_col):
        return create_dataframe(spark, rows, "t", value_col).withColumn(
            "t", timestamp_micros("t")
        )

    lookup = {-1: "a", 0: "b", 1_000_000: "c", 2_000_000: "c"}
    df = create_timestamped_df(
        [(micros, micros) for micros in [*lookup, 1, 3_000_000, None]], "micros"
    )
    joined_df = join_on_timestamp(
        df, create_timestamped_df([*lookup.items(), (None, "d")], "label"), "t", "label"
    )
    assert to_sorted_rows(joined_df.drop("t")) == sort_rows(
        [*lookup.items(), (1, None), (3_000_000, None), (None, None)]
    )


def test_filter_new_rows_uses_null_safe_key_equality(spark):
    incoming_df = create_dataframe(
        spark, [(1, None), (None, 1), (2, 2), (2, 2)], "a", "b"
    )
    existing_df = create_dataframe(spark, [(1, None), (1, None), (3, 3)], "a", "b")
    assert to_sorted_rows(filter_new_rows(incoming_df, existing_df, ["a", "b"])) == [
        (2, 2),
        (2, 2),
        (None, 1),
    ]


def test_fingerprints_ignore_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "reordered": ([(1, 2), (3, 4)], [(3, 4), (1, 2)], "same"),
        "other pair of copies": ([(1, 2)] * 2, [(3, 4)] * 2, "values_differ"),
        "moved null": ([(1, None)], [(None, 1)], "values_differ"),
        "doubled": ([(1, 2)], [(1, 2)] * 2, "rows_surplus"),
        None: ([(1, 2)], [], "rows_missing"),
    }
    expected_df, actual_df = (
        create_dataframe(
            spark,
            [(name, *row) for name, group in groups.items() for row in group[side]],
            "group",
            "a",
            "b",
        )
        for side in (0, 1)
    )
    expected_report = [
        (name, len(expected), len(actual), status)
        for name, (expected, actual, status) in groups.items()
    ]
    assert to_sorted_rows(
        compare_groups(expected_df, actual_df, ["group"])
    ) == sort_rows(expected_report)


def test_default_member_preserves_dimension_column_types(spark):
    dimension_df = literal_frame(
        spark, [], "code string, latitude float, platforms int, opened date"
    )
    result_df = with_default_member(dimension_df, "none", -1)
    assert (result_df.dtypes, to_sorted_rows(result_df)) == (
        dimension_df.dtypes,
        [("none", -1.0, -1, None)],
    )
