"""DuckDB reference queries for the market reports, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import (
    BRAND_FILTER,
    LISTINGS,
    RECORDS,
    haversine_km,
    has_valid_coordinates,
)
from reviewmill.settings import BEAUTY


def _in_industry(category: str) -> str:
    return f"""regexp_matches(lower({category}), '{"|".join(BEAUTY.include)}')
    AND NOT regexp_matches(lower({category}), '{"|".join(BEAUTY.exclude)}')
    AND NOT (source = 'G' AND contains(lower({category}), 'industry'))"""


def _select_top_100(review_counts_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY reviews DESC, name)::INT AS brand_rank FROM ({review_counts_sql})
    QUALIFY brand_rank <= 100"""


_CATEGORY_COUNTS = f"""
SELECT source, category, count(*) AS listings FROM (SELECT source, unnest(category) AS category FROM ({LISTINGS}))
WHERE category IS NOT NULL GROUP BY ALL"""

_INDUSTRY_LISTINGS = f"""
FROM ({LISTINGS}) WHERE name IS NOT NULL AND len([c FOR c IN category IF {_in_industry("c")}]) > 0"""

CATEGORY_FREQUENCY = f"""
SELECT *, row_number() OVER (PARTITION BY source ORDER BY listings DESC, category)::INT AS category_rank
FROM ({_CATEGORY_COUNTS})"""

INDUSTRY_CATEGORIES = (
    f"SELECT * FROM ({_CATEGORY_COUNTS}) WHERE {_in_industry('category')}"
)

STATE_CATEGORY_COUNTS = """
SELECT state, category, count(*) AS listings, contains(category, 'Nightlife') AS is_match
FROM (SELECT state, unnest(string_split(categories, ', ')) AS category FROM y_businesses WHERE state IS NOT NULL)
GROUP BY state, category"""

TOP_BRANDS_LISTED = _select_top_100(
    f"SELECT name, sum(coalesce(listed, 0))::BIGINT AS reviews {_INDUSTRY_LISTINGS} AND source = 'G' GROUP BY name"
)

TOP_BRANDS_REVIEWED = _select_top_100(f"""
SELECT name, count(*) AS reviews FROM ({_INDUSTRY_LISTINGS} AND source = 'Y') JOIN y_reviews USING (business_id)
GROUP BY name""")

# Materialize both CTEs; otherwise DuckDB filters one by the other before ranking it.
COMMON_TOP_BRANDS = f"""
WITH g AS MATERIALIZED ({TOP_BRANDS_LISTED}), y AS MATERIALIZED ({TOP_BRANDS_REVIEWED})
SELECT name, g.reviews AS reviews_g, y.reviews AS reviews_y,
       row_number() OVER (ORDER BY g.reviews DESC, name)::INT AS brand_rank
FROM g JOIN y USING (name)"""

COMPETITOR_RATINGS = f"""
SELECT source, year, name, count(*) AS reviews, count(DISTINCT business_id) AS stores, avg(stars) AS mean_stars,
       count(*) / sum(count(*)) OVER (PARTITION BY source, year) AS review_share
FROM ({RECORDS}) JOIN (SELECT DISTINCT source, business_id, name FROM ({LISTINGS})) USING (source, business_id)
WHERE year BETWEEN 2019 AND 2021 AND name IN (SELECT name FROM ({COMMON_TOP_BRANDS}))
GROUP BY source, year, name"""

_RATINGS = f"FROM ({RECORDS}) WHERE stars BETWEEN 1 AND 5"

REVIEWER_OVERLAP = f"""
WITH names AS (
    SELECT source, business_id, name {_INDUSTRY_LISTINGS}
    UNION SELECT source, business_id, name FROM ({LISTINGS}) WHERE {BRAND_FILTER}
),
scores AS (
    SELECT source, user_id, name, avg(stars) AS score FROM ({_RATINGS}) JOIN names USING (source, business_id)
    WHERE user_id IS NOT NULL GROUP BY ALL
),
own AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY source) AS audience FROM scores WHERE {BRAND_FILTER})
SELECT source, other.name, count(*) AS shared_reviewers, count(*) / audience AS reviewer_share,
       avg(own.score) AS brand_stars, avg(other.score) AS competitor_stars,
       count(*) FILTER (other.score > own.score) AS prefer_competitor
FROM own JOIN scores other USING (source, user_id) WHERE other.name != own.name GROUP BY source, other.name, audience"""

LOCAL_COMPETITION = f"""
WITH rated AS (SELECT source, business_id, sum(stars) AS stars, count(*) AS ratings {_RATINGS} GROUP BY ALL),
own AS (FROM ({LISTINGS}) own WHERE {BRAND_FILTER} AND {has_valid_coordinates("own")}),
pairs AS (
    SELECT DISTINCT source, own.business_id, rival.business_id AS rival_id
    FROM own JOIN ({_INDUSTRY_LISTINGS} AND NOT {BRAND_FILTER}) rival USING (source)
    WHERE own.business_id != rival.business_id AND {haversine_km("own", "rival")} <= 10
),
stores AS (SELECT DISTINCT source, business_id, stars / ratings AS mean_stars FROM own NATURAL LEFT JOIN rated)
SELECT source, business_id, mean_stars, count(rival_id) AS rivals, sum(stars) / sum(ratings) AS rival_mean_stars,
       if(mean_stars IS NULL, NULL, count(*) FILTER (stars / ratings > mean_stars)) AS better_rivals
FROM stores LEFT JOIN pairs USING (source, business_id)
LEFT JOIN (SELECT source, business_id AS rival_id, stars, ratings FROM rated) USING (source, rival_id)
GROUP BY source, business_id, mean_stars"""
