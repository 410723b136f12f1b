"""Exact spatial searches as equi-joins on grid cells. Inputs need a ``position`` column (latitude, longitude)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
)

from claimdesk.functions.geo import (
    EARTH_RADIUS_KM,
    MIN_CELL_KM,
    get_neighbour_cell_offsets,
    distance_km,
    grid_cell,
)
from claimdesk.functions.numbers import bigint_array
from claimdesk.operators.components import connected_components
from claimdesk.operators.frames import top_per_key
from claimdesk.scratch import materialize

# Level n is a grid of cubic cells with sides of 2**n km. At the top level, one cell contains the whole globe.
_TOP_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_KM))

# Margin that prevents floating-point error from moving a position across a cell boundary.
_SAFETY_FACTOR = 1.001


def nearest_targets(
    points: DataFrame, point_id: str, targets: DataFrame, target_id: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest targets of each point, at any distance, with ``rank`` and ``distance_km``.

    Ties are broken by the smaller target id. First, up to ``k`` targets from the point's cell at each grid level
    give an upper bound on the search radius. The search then uses only the finest grid whose cell size covers
    that radius, so dense regions use small cells and sparse regions use large ones.
    """
    level = col("level")
    cell_size_km = F.pow(lit(2), "level")
    all_levels = explode(sequence(lit(0), lit(_TOP_LEVEL)))
    cell = grid_cell("position", cell_size_km)
    distance = distance_km("position", "target_position")

    # Among targets at the same position, only the k smallest ids can appear in the result.
    eligible_targets = top_per_key(targets, ["position"], [target_id], k).withColumn(
        "level", all_levels
    )
    grid_index = materialize(
        eligible_targets.select(
            target_id,
            level,
            cell.alias("cell"),
            col("position").alias("target_position"),
        )
    )

    # Each point joins with at most k seed targets per level.
    seed_targets = top_per_key(grid_index, ["level", "cell"], [target_id], k).drop(
        "rank"
    )
    nearest_seeds = F.slice(
        sort_array(collect_set(struct(distance.alias("km"), target_id))), 1, k
    )
    points_with_radius = (
        points.select(point_id, "position", all_levels.alias("level"))
        .withColumn("cell", cell)
        .join(seed_targets, ["level", "cell"])
        .groupBy(point_id, "position")
        .agg(array_max(nearest_seeds)["km"].alias("radius"))
    )

    search_level = ceil(log2(greatest(col("radius") * _SAFETY_FACTOR, lit(1.0))))
    candidates = (
        points_with_radius.withColumn(
            "level", least(search_level.cast("int"), lit(_TOP_LEVEL))
        )
        .withColumn("home", cell)
        .withColumn("step", explode(bigint_array(get_neighbour_cell_offsets(1))))
        .withColumn("cell", col("home") + col("step"))
        .join(grid_index, ["level", "cell"])
        .filter(distance <= col("radius") * _SAFETY_FACTOR)
        .select(point_id, target_id, distance.alias("distance_km"))
    )
    return top_per_key(candidates, [point_id], ["distance_km", target_id], k)


def with_cluster(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a single-linkage ``cluster`` id, transitively grouping points that are at most ``radius_km`` apart.

    Cells are small enough that all points in a cell are within the radius of each other. The graph nodes are
    therefore cells rather than points, and a semi join finds the edges without enumerating all nearby point pairs.
    """
    cell_size_km = radius_km / math.sqrt(3) / _SAFETY_FACTOR
    if cell_size_km < MIN_CELL_KM:
        raise ValueError(f"A radius of {radius_km} km is too small for the grid.")
    points_with_cell = points.withColumn("cell", grid_cell("position", cell_size_km))
    distinct_positions = materialize(
        points_with_cell.select("cell", "position").distinct()
    )
    forward_offsets = bigint_array(
        offset for offset in get_neighbour_cell_offsets(2) if offset > 0
    )
    candidate_edges = distinct_positions.withColumn(
        "step", explode(forward_offsets)
    ).select(
        col("cell").alias("a"),
        (col("cell") + col("step")).alias("b"),
        col("position").alias("origin"),
    )
    join_condition = (col("b") == col("cell")) & (
        distance_km("origin", "position") <= radius_km
    )
    components = connected_components(
        candidate_edges.join(distinct_positions, join_condition, "left_semi").select(
            "a", "b"
        )
    )
    labelled = points_with_cell.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    )
    return labelled.select(
        *points.columns, coalesce("component", "cell").alias("cluster")
    )
