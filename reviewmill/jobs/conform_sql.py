"""DuckDB reference SQL for state resolution, used in tests. See `plans.brand_sql` for the conformed tables."""

from reviewmill.operators.places import ENGLISH_STATE_NAMES
from reviewmill.plans.brand_sql import find_nearest_points

RESOLVED_STATES = f"""
WITH states AS (SELECT * REPLACE (coalesce(MAP {ENGLISH_STATE_NAMES}[name], name) AS name) FROM state_codes),
addressed AS (
    SELECT gmap_id, address, latitude, longitude,
           (SELECT arg_max(code, ordinal) FROM states WHERE contains(address, ', ' || code)) AS by_code,
           (SELECT arg_min(code, ordinal) FROM states WHERE contains(lower(address), lower(states.name))) AS by_name
    FROM g_businesses
)
SELECT gmap_id, address, coalesce(found.state_code, by_code, by_name) AS state_code,
       CASE WHEN point_id IS NOT NULL THEN 'coordinates' WHEN by_code IS NOT NULL THEN 'code'
            WHEN by_name IS NOT NULL THEN 'name' END AS method
FROM addressed LEFT JOIN ({find_nearest_points("FROM addressed WHERE coalesce(by_code, by_name) IS NULL")}) found
USING (latitude, longitude)"""
