"""DuckDB reference queries for scraper work lists and new feed reviews, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import BRAND_FILTER, CROSSWALK, ENTRIES, LISTINGS

LISTING_URLS = f"""
SELECT DISTINCT 'G' AS source, url FROM g_businesses WHERE {BRAND_FILTER} AND url IS NOT NULL
UNION ALL SELECT 'Y', 'https://y.example/biz/' || business_id || '?sort_by=date_desc' FROM y_businesses WHERE {BRAND_FILTER}"""

NEW_FEED_REVIEWS = f"""
SELECT source, item_id, entry_index, store_key, user_id, review_date, text FROM ({ENTRIES})
WHERE review_date >= if(source = 'G', DATE '2024-01-04', DATE '2024-01-05')"""

SCRAPE_GAPS = f"""
WITH visits AS (
    SELECT 'G' AS source, business_id, fetched_at::DATE AS day, reviews IS NULL AS failed
    FROM g_feed JOIN (
        SELECT DISTINCT business_id, if(place_id = 'Sin Valores', business_id, place_id) AS place_id FROM ({CROSSWALK})
    ) USING (place_id)
    UNION ALL SELECT 'Y', business_id, fetched_at::DATE, reviews IS NULL OR has_error IS TRUE FROM y_feed
),
missed AS (
    SELECT source, business_id, day, count(*) FILTER (failed) AS failures,
           day - (row_number() OVER (PARTITION BY source, business_id ORDER BY day))::INT AS run
    FROM (
        SELECT DISTINCT source, business_id, DATE '2023-12-27' + unnest(range(10))::INT AS day
        FROM ({LISTINGS}) WHERE {BRAND_FILTER}
    ) LEFT JOIN visits USING (source, business_id, day)
    GROUP BY source, business_id, day HAVING count(*) FILTER (NOT failed) = 0
)
SELECT source, business_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       sum(failures)::BIGINT AS failed_items
FROM missed GROUP BY source, business_id, run"""
