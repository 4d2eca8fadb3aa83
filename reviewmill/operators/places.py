"""Resolve a listing's state from its address or coordinates, and its place ID from its address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, lower, struct, when

from reviewmill.functions.fields import nested_literal
from reviewmill.functions.text import match_key
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.spatial import COORDINATES, join_within_radius
from reviewmill.session import collect_bounded

# Sentinel place ID used in a crosswalk when a store's address has no match.
MISSING_PLACE_ID = "Sin Valores"

# Maps the Spanish state names in the manually maintained lookup table to English.
ENGLISH_STATE_NAMES = {
    "Hawái": "Hawaii",
    "Luisiana": "Louisiana",
    "Míchigan": "Michigan",
    "Misisipi": "Mississippi",
    "Misuri": "Missouri",
    "Oregón": "Oregon",
    "Pensilvania": "Pennsylvania",
}

_MAX_STATES = 10_000


def reverse_geocode(df: DataFrame, gazetteer: DataFrame, max_km: float) -> DataFrame:
    """Return the nearest gazetteer point within `max_km` for each distinct coordinate pair in `df`.

    The output columns are latitude, longitude, distance_km, point_id, state_code and state_name. Unmatched
    coordinates are omitted. Ties are broken by the lowest `point_id`.
    """
    candidates = join_within_radius(
        df.select(*COORDINATES).distinct(), gazetteer, max_km
    )
    nearest_point = F.min(
        struct(
            "distance_km", "target.point_id", "target.state_code", "target.state_name"
        )
    )
    return (
        candidates.groupBy(*COORDINATES)
        .agg(nearest_point.alias("best"))
        .select(*COORDINATES, "best.*")
    )


def with_geocoded(
    df: DataFrame,
    needs_geocoding: Column,
    gazetteer: DataFrame,
    field: str,
    max_km: float,
) -> DataFrame:
    """Reverse geocode the rows matching `needs_geocoding` and add the gazetteer's `field` as `geocoded`.

    Results are joined back on coordinates, so other rows at the same location also receive the value.
    """
    nearest_points = reverse_geocode(df.filter(needs_geocoding), gazetteer, max_km)
    geocode_lookup = nearest_points.select(*COORDINATES, col(field).alias("geocoded"))
    return join_lookup(df, geocode_lookup, COORDINATES, "left", stored=True)


def _first_matching_code(text: Column, patterns: list[tuple[str, str]]) -> Column:
    """Return the code of the first (substring, code) pair whose substring occurs in `text`."""
    matches = F.filter(
        nested_literal(patterns, "array<array<string>>"),
        lambda pattern: text.contains(pattern[0]),
    )
    return get(matches, 0)[1]


def resolve_states(
    listings: DataFrame, state_codes: DataFrame, gazetteer: DataFrame, max_km: float
) -> DataFrame:
    """Add `state_code` and the `method` used to resolve it: 'code', 'name', 'coordinates' or null.

    Uses the last state in the lookup whose code follows a comma in the address, falling back to the first whose name
    appears in the address. Unmatched rows are reverse geocoded, and a geocoded result takes precedence for every row
    with the same coordinates.
    """
    states = sorted(
        collect_bounded(state_codes, _MAX_STATES, "state_codes"),
        key=lambda state: state.ordinal,
    )
    codes = [(f", {state.code}", state.code) for state in reversed(states)]
    names = [
        (ENGLISH_STATE_NAMES.get(state.name, state.name).lower(), state.code)
        for state in states
    ]
    code_match = _first_matching_code(col("address"), codes)
    name_match = _first_matching_code(col("lower_address"), names)

    parsed_df = listings.withColumns(
        {"by_code": code_match, "lower_address": lower("address")}
    )
    parsed_df = parsed_df.withColumn("by_address", coalesce("by_code", name_match))
    geocoded_df = with_geocoded(
        parsed_df, col("by_address").isNull(), gazetteer, "state_code", max_km
    )
    method = (
        when(col("geocoded").isNotNull(), "coordinates")
        .when(col("by_code").isNotNull(), "code")
        .when(col("by_address").isNotNull(), "name")
    )
    state_code = coalesce("geocoded", "by_address")
    return geocoded_df.select(
        *listings.columns, state_code.alias("state_code"), method.alias("method")
    )


def with_place_ids(listings: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `place_id`: the top-ranked directory match for the address, or `MISSING_PLACE_ID` if there is none.

    Address matching ignores case and spacing. Null ranks sort last, and ties are broken by the lowest ID.
    """
    keyed_listings = listings.withColumn("address_key", match_key("address"))
    best_place_id = expr(
        "min(struct(candidate_rank IS NULL, candidate_rank, place_id)).place_id"
    )
    places = directory.filter("place_id IS NOT NULL").withColumn(
        "address_key", match_key("address")
    )
    candidates = join_lookup(
        places,
        keyed_listings.select("address_key").distinct(),
        "address_key",
        "left_semi",
    )
    joined_df = join_lookup(
        keyed_listings,
        candidates.groupBy("address_key").agg(best_place_id.alias("place_id")),
        "address_key",
        "left",
    )
    return joined_df.select(
        *listings.columns, coalesce("place_id", lit(MISSING_PLACE_ID)).alias("place_id")
    )
