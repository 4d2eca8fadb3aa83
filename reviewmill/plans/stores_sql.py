"""DuckDB reference queries for the store reports, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import (
    BRAND_FILTER,
    LISTINGS,
    RECORDS,
    haversine_km,
    find_nearest_points,
    slugify,
    strip,
)

_ADDRESS_WITHOUT_NAME = strip(
    "if(name IS NULL, address, replace(address, name || ',', ''))"
)

PARSED_ADDRESSES = f"""
SELECT gmap_id, address, {slugify(strip("pieces[2]"))} AS city, string_split(pieces[3], ' ')[2] AS state,
       string_split(pieces[3], ' ')[3] AS postal_code
FROM (SELECT *, string_split({_ADDRESS_WITHOUT_NAME}, ',') AS pieces FROM g_businesses)"""

GEOCODED_LOCATIONS = f"""
SELECT latitude, longitude, listings, point_id, state_code, distance_km
FROM (SELECT latitude, longitude, count(*) AS listings FROM ({LISTINGS}) GROUP BY ALL)
LEFT JOIN ({find_nearest_points(LISTINGS)}) USING (latitude, longitude)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

SHARED_NAMES = """
SELECT name, count(DISTINCT business_id) AS y_listings, count(*) // y_listings AS g_listings, count(*) AS pairs
FROM y_businesses JOIN g_businesses USING (name) WHERE contains(categories, 'Beauty') GROUP BY name"""

NEAREST_NAME_MATCHES = f"""
SELECT business_id, name, y_latitude, y_longitude, count(*) OVER (PARTITION BY business_id) AS namesakes,
       if(km IS NULL, NULL, gmap_id) AS gmap_id, if(km IS NULL, NULL, latitude) AS g_latitude,
       if(km IS NULL, NULL, longitude) AS g_longitude, km AS distance_km
FROM (
    SELECT business_id, name, y.latitude AS y_latitude, y.longitude AS y_longitude, gmap_id, g.latitude, g.longitude,
           {haversine_km("y", "g")} AS km
    FROM y_businesses y JOIN g_businesses g USING (name) WHERE contains(categories, 'Beauty')
) pairs
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY km NULLS LAST, pairs.gmap_id, latitude, longitude) = 1"""


def _link_stores(listings_sql: str) -> str:
    return f"""
    WITH RECURSIVE listed AS (SELECT *, source || ':' || business_id AS node FROM ({listings_sql})),
    links AS (
        SELECT DISTINCT a.node AS here, b.node AS there FROM listed a JOIN listed b USING (name)
        WHERE {haversine_km("a", "b")} <= 0.2
    ),
    reached AS (
        SELECT source, business_id, node AS here FROM listed
        UNION SELECT source, business_id, there FROM reached JOIN links USING (here)
    )
    SELECT source, business_id, min(here) AS store_id, count(*) AS store_listings FROM reached GROUP BY ALL"""


LINKED_STORES = _link_stores(LISTINGS)

RATINGS_ACROSS_PROVIDERS = f"""
SELECT store_id, store_listings,
       count(stars) FILTER (source = 'G') AS g_ratings, avg(stars) FILTER (source = 'G') AS g_stars,
       count(stars) FILTER (source = 'Y') AS y_ratings, avg(stars) FILTER (source = 'Y') AS y_stars,
       g_stars - y_stars AS stars_gap
FROM ({_link_stores(f"FROM ({LISTINGS}) WHERE {BRAND_FILTER}")}) LEFT JOIN ({RECORDS}) USING (source, business_id)
GROUP BY store_id, store_listings"""
