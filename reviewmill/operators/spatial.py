"""Spatial joins on `latitude` and `longitude`, implemented as equi-joins on the cells of a 3D grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from reviewmill.functions.geo import (
    AXES,
    TOLERANCE,
    bounding_box,
    chord_length,
    distance_km,
    has_valid_coordinates,
    unit_vector,
    vector_length,
)
from reviewmill.functions.rows import row_bytes
from reviewmill.operators.joins import Lookup, get_broadcast_limit, join_lookup
from reviewmill.session import checkpoint_with_metrics

COORDINATES = ["latitude", "longitude"]

# Hierarchical grid for `find_nearest_points`: each level splits a cell into 8 along every axis, from the whole Earth
# down to 1.5 mm.
_GRID_LEVELS = 11
_MAX_POINTS_PER_CELL = 64
_CELL_BYTES = 96


def _to_target_structs(points: DataFrame, *keep_cols: str) -> DataFrame:
    """Pack each valid point into a `target` struct, alongside `keep_cols` and its position on the unit sphere."""
    targets = points.filter(has_valid_coordinates()).withColumns(
        {"target": struct(*points.columns), **unit_vector()}
    )
    return targets.select(*keep_cols, "target", *AXES)


def _target_distance() -> Column:
    return distance_km(*COORDINATES, "target.latitude", "target.longitude")


def join_within_radius(
    df: DataFrame, points: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every point within `radius_km` that matches on `by`, adding `target` and `distance_km`.

    Cells are twice as wide as the radius, so each row probes eight cells. The cost grows with the number of pairs,
    so this suits sparse points. Use `find_nearest_points` if the points may be densely clustered.
    """
    max_chord = chord_length(radius_km) + TOLERANCE
    cell_indexes = ", ".join(f"floor({axis} / {2 * max_chord:.17e})" for axis in AXES)
    position_exprs = (f"{axis} AS target_{axis}" for axis in AXES)
    targets = _to_target_structs(points, *by).selectExpr(
        *by, "target", *position_exprs, f"xxhash64({cell_indexes}) AS _cell"
    )

    probes = df.filter(has_valid_coordinates()).withColumns(unit_vector())
    for axis in AXES:
        lower_index = f"floor({axis} / {2 * max_chord:.17e} - 0.5)"
        probes = probes.withColumn(
            f"cell_{axis}", expr(f"explode(array({lower_index}, {lower_index} + 1))")
        )
    probes = probes.withColumn("_cell", xxhash64(*(f"cell_{axis}" for axis in AXES)))

    # Prefilter on chord distance, which eliminates most candidates without any trigonometry.
    is_near = vector_length("{axis} - target_{axis}") <= max_chord
    pairs = join_lookup(probes, targets, [*by, "_cell"]).withColumn(
        "distance_km", _target_distance()
    )
    return pairs.filter(is_near & (col("distance_km") <= radius_km)).select(
        *df.columns, "target", "distance_km"
    )


def _cell_id_sql(level: int | str) -> str:
    """Return SQL for the ID of the cell containing (x, y, z) at the given grid level. Level 0 has a single cell."""
    cell_indexes = ", ".join(
        f"floor(({axis} + 1) / 2.000001 * shiftleft(1L, 3 * {level}))" for axis in AXES
    )
    return f"xxhash64({cell_indexes})"


def _find_search_depth(targets: DataFrame, by: Sequence[str]) -> int:
    """Return the first grid level at which no cell contains more than `_MAX_POINTS_PER_CELL` points per group."""
    levels = targets.withColumn(
        "level", expr(f"explode(sequence(0, {_GRID_LEVELS - 1}))")
    )
    dense_cells = (
        levels.groupBy(*by, "level", expr(_cell_id_sql("level")))
        .count()
        .filter(f"count > {_MAX_POINTS_PER_CELL}")
    )
    return dense_cells.agg(F.max("level") + 1).first()[0] or 0


def _compute_cell_bounds(
    targets: DataFrame, by: Sequence[str], level: int
) -> DataFrame:
    """Return the non-empty cells at `level`, each with its parent `_cell` and the bounding box of its points."""
    cell_ids = expr(_cell_id_sql(level - 1)).alias("_cell"), expr(
        _cell_id_sql(level)
    ).alias("_child")
    return targets.groupBy(*by, *cell_ids).agg(*bounding_box())


def find_nearest_points(
    query_points: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the nearest point, at any distance, for each distinct (`by`, latitude, longitude) in `query_points`.

    Adds `target`, a struct of the point's columns, and `distance_km`. Unmatched query points are omitted, and ties
    are broken by the lowest `target`. Coordinates in `points` must be unique within each group.

    The search traverses the grid from coarse to fine. At each level, a query point prunes the cells whose minimum
    distance exceeds the smallest maximum distance of any cell. This gives exact results without a cross join within
    each group.
    """
    targets = _to_target_structs(points, *by)
    targets, metrics = checkpoint_with_metrics(
        targets, bytes=F.sum(row_bytes(targets.schema) + _CELL_BYTES)
    )
    # No level has more cells than there are points, so if the points can be broadcast, so can every level.
    # Otherwise, the coarse levels may still be small enough.
    can_broadcast_all = (metrics["bytes"] or 0) <= get_broadcast_limit(
        query_points.sparkSession
    )

    def join_next_level(frontier: DataFrame, next_level: DataFrame) -> DataFrame:
        return join_lookup(
            frontier,
            Lookup(next_level, small=True) if can_broadcast_all else next_level,
            [*by, "_cell"],
        )

    key_cols = [*by, *COORDINATES]
    frontier = (
        query_points.filter(has_valid_coordinates())
        .select(*key_cols)
        .distinct()
        .withColumns(unit_vector())
    )
    frontier = frontier.withColumn("_cell", expr(_cell_id_sql(0)))

    min_distance = vector_length(
        "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)"
    )
    max_distance = vector_length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    depth = _find_search_depth(targets, by)
    for level in range(1, depth + 1):
        frontier = (
            join_next_level(frontier, _compute_cell_bounds(targets, by, level))
            .withColumn(
                "_bound",
                F.min(max_distance).over(Window.partitionBy(*key_cols)) + TOLERANCE,
            )
            .filter(min_distance <= col("_bound"))
            .selectExpr(*key_cols, *AXES, "_child AS _cell")
        )

    candidates = join_next_level(
        frontier, targets.selectExpr(*by, f"{_cell_id_sql(depth)} AS _cell", "target")
    )
    nearest_point = F.min(struct(_target_distance().alias("distance_km"), "target"))
    return (
        candidates.groupBy(*key_cols)
        .agg(nearest_point.alias("best"))
        .select(*key_cols, "best.*")
    )
