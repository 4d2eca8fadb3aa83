"""Match listings across providers by name and location, without an all-pairs join of a chain's listings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    struct,
)

from reviewmill.functions import geo
from reviewmill.operators.components import connected_components
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.operators.spatial import (
    COORDINATES,
    find_nearest_points,
    join_within_radius,
)
from reviewmill.session import checkpoint, checkpoint_with_metrics


def _count_by_name(listings: DataFrame, count_column: str) -> DataFrame:
    return listings.groupBy("name").agg(count("*").alias(count_column))


def shared_names(y_listings: DataFrame, g_listings: DataFrame) -> DataFrame:
    """Return the names both providers share, with their listing counts and the number of pairs a join would produce."""
    name_counts = _count_by_name(y_listings, "y_listings").join(
        _count_by_name(g_listings, "g_listings"), "name"
    )
    return name_counts.withColumn("pairs", col("y_listings") * col("g_listings"))


def find_nearest_name_matches(
    y_listings: DataFrame, g_listings: DataFrame
) -> DataFrame:
    """For each Y listing whose name occurs in G, return the number of same-name G listings and the nearest one.

    Ties are broken by lowest `gmap_id`, then latitude, then longitude. The match is null without valid coordinates.
    """
    locations = g_listings.groupBy("name", *COORDINATES).agg(
        F.min("gmap_id").alias("gmap_id")
    )
    named_locations = locations.filter("name IS NOT NULL").select(
        "gmap_id", *COORDINATES, "name"
    )
    matches = find_nearest_points(y_listings, named_locations, by=["name"])

    y_locations = y_listings.select("business_id", "name", *COORDINATES)
    name_matched_df = join_lookup(
        y_locations, _count_by_name(g_listings, "namesakes"), "name"
    )
    return join_lookup(
        name_matched_df, matches, ["name", *COORDINATES], "left"
    ).selectExpr(
        "business_id",
        "name",
        "latitude AS y_latitude",
        "longitude AS y_longitude",
        "namesakes",
        "target.gmap_id",
        "target.latitude AS g_latitude",
        "target.longitude AS g_longitude",
        "distance_km",
    )


def _assign_grid_cells(listings: DataFrame, max_km: float) -> DataFrame:
    """Keep linkable rows and add the blocking key `cell`: the name and a grid cube with diagonal at most `max_km`."""
    cell_size = max(
        geo.chord_length(max_km) - geo.TOLERANCE, geo.TOLERANCE
    ) / math.sqrt(len(geo.AXES))
    cell = struct(
        "name", *(floor(col(axis) / cell_size).alias(axis) for axis in geo.AXES)
    )
    valid_df = listings.filter(col("name").isNotNull() & geo.has_valid_coordinates())
    return valid_df.withColumns(geo.unit_vector()).withColumn("cell", cell)


def _build_cell_edges(points: DataFrame, cells: DataFrame, max_km: float) -> DataFrame:
    """Return edges (a, b) between the anchors of cells whose closest points are at most `max_km` apart.

    Most cell pairs are accepted using one representative point per cell, or rejected using their bounding boxes. The
    remaining pairs are resolved exactly by a nearest-neighbour search from one cell into the other.
    """
    max_chord = geo.chord_length(max_km) + geo.TOLERANCE
    bbox_dist = geo.vector_length(
        "greatest(target.min_{axis} - max_{axis}, min_{axis} - target.max_{axis}, 0)"
    )
    is_linked = col("distance_km") <= max_km
    pairs = (
        join_within_radius(cells, cells, 3 * max_km, by=["name"])
        .filter("anchor < target.anchor")
        .filter(bbox_dist <= max_chord)
    )
    pairs, metrics = checkpoint_with_metrics(pairs, open=count_if(~is_linked))
    edge_exprs = "anchor AS a", "target.anchor AS b"
    edges = pairs.filter(is_linked).selectExpr(*edge_exprs)
    if not metrics["open"]:
        return edges

    locations = points.select("cell", *COORDINATES).distinct()
    unresolved_points = join_lookup(
        locations, pairs.filter(~is_linked).select("cell", "anchor", "target"), "cell"
    )
    point_bbox_dist = geo.vector_length(
        "greatest(target.min_{axis} - {axis}, {axis} - target.max_{axis}, 0)"
    )
    candidates = unresolved_points.withColumns(geo.unit_vector()).filter(
        point_bbox_dist <= max_chord
    )
    query_points = checkpoint(
        candidates.selectExpr("target.cell", *COORDINATES, *edge_exprs)
    )
    target_points = join_lookup(
        locations, query_points.select("cell").distinct(), "cell", "left_semi"
    )
    matches = find_nearest_points(query_points, target_points, by=["cell"]).filter(
        is_linked
    )
    return edges.unionByName(
        query_points.join(matches, ["cell", *COORDINATES], "left_semi").select("a", "b")
    )


def link_stores(listings: DataFrame, max_km: float) -> DataFrame:
    """Cluster listings (source, business_id) by transitively linking same-name rows at most `max_km` apart.

    Returns one row per listing, with `store_id`, the lowest `source:business_id` in its cluster, and `store_listings`.

    Rows are binned into grid cells small enough that all same-name rows in a cell match. Each is linked to the cell's
    lowest listing, its anchor, and only neighbouring cells are compared, so the cost stays linear at any point density.
    """
    listings = listings.withColumn("node", concat_ws(":", "source", "business_id"))
    points = _assign_grid_cells(listings, max_km)
    cell_aggs = (
        F.min("node").alias("anchor"),
        F.min(struct(*COORDINATES)).alias("spot"),
        *geo.bounding_box(),
    )
    cells = Lookup.saved(
        points.groupBy("cell")
        .agg(*cell_aggs)
        .select("*", "cell.name", "spot.*")
        .drop("spot")
    )

    anchors = Lookup(cells.table.select("cell", "anchor"), cells.small)
    intra_cell_edges = join_lookup(points, anchors, "cell").selectExpr(
        "node AS a", "anchor AS b"
    )
    components = connected_components(
        intra_cell_edges.unionByName(_build_cell_edges(points, cells.table, max_km))
    )

    nodes = (
        listings.select("source", "business_id", "node")
        .distinct()
        .join(components, "node", "left")
    )
    nodes = checkpoint(nodes.withColumn("component", coalesce("component", "node")))
    stores = nodes.groupBy("component").agg(
        F.min("node").alias("store_id"), count("*").alias("store_listings")
    )
    return join_lookup(nodes, stores, "component").select(
        "source", "business_id", "store_id", "store_listings"
    )
