"""DuckDB reference queries for the reconciliation reports, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import (
    CROSSWALK,
    G_ENTRIES,
    LISTINGS,
    RECORDS,
    Y_FEED,
    Y_REVIEWS,
)

LISTED_VERSUS_COLLECTED = f"""
SELECT source, business_id, listings IS NOT NULL AS is_listed, listed, coalesce(reviews, 0) AS collected,
       listed - coalesce(reviews, 0) AS gap
FROM (SELECT source, business_id, count(*) AS listings, max(listed) AS listed FROM ({LISTINGS}) GROUP BY ALL)
FULL JOIN (SELECT source, business_id, count(*) AS reviews FROM ({RECORDS}) GROUP BY ALL) USING (source, business_id)"""

OVERLAPPING_REVIEWS = f"""
WITH batch AS ({Y_FEED})
SELECT *, count(*) OVER () AS overlap_rows FROM ({Y_REVIEWS})
WHERE business_id IN (SELECT business_id FROM batch) AND user_id IN (SELECT user_id FROM batch)"""

UNMATCHED_FEED_PLACES = f"""
SELECT store_key AS place_id, count(*) AS entries, max(fetched_at)::DATE AS last_fetched
FROM ({G_ENTRIES}) ANTI JOIN ({CROSSWALK}) ON store_key = if(place_id = 'Sin Valores', business_id, place_id)
WHERE text IS NOT NULL GROUP BY store_key"""
