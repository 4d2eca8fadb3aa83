"""DuckDB reference SQL for the gold layer summary, used in tests."""

from reviewmill.plans.brand_sql import MERGED_REVIEWS, enriched, scored

GOLD_SUMMARY = f"""
SELECT source, state, year, count(*) AS reviews, count(DISTINCT business_id) AS stores,
       count(*) FILTER (sentiment = 1) AS positive, avg(stars) AS mean_stars
FROM ({enriched(scored(MERGED_REVIEWS))}) GROUP BY ALL"""
