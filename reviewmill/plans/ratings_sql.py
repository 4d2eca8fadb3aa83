"""DuckDB reference queries for the rating reports, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import (
    BRAND_FILTER,
    LISTINGS,
    RECORDS,
    Y_POSTED_TIMESTAMP,
)

_BRAND_RATINGS = f"""
FROM ({RECORDS}) SEMI JOIN (FROM ({LISTINGS}) WHERE {BRAND_FILTER}) USING (source, business_id)
WHERE year IS NOT NULL AND stars IS NOT NULL"""

RATING_HISTOGRAM = (
    f"SELECT source, year, stars, count(*) AS reviews {_BRAND_RATINGS} GROUP BY ALL"
)

MEAN_STARS_BY_YEAR = f"SELECT source, year, count(*) AS reviews, avg(stars) AS mean_stars {_BRAND_RATINGS} GROUP BY ALL"

RATING_COLUMN_COUNTS = f"""
SELECT year({Y_POSTED_TIMESTAMP})::INT AS year, stars, count(review_id) AS n_review_id, count(user_id) AS n_user_id,
       count(business_id) AS n_business_id, count(useful) AS n_useful, count(funny) AS n_funny, count(cool) AS n_cool,
       count(text) AS n_text, count(date) AS n_date
FROM y_reviews
WHERE business_id IN (SELECT business_id FROM y_businesses WHERE {BRAND_FILTER}) AND year IS NOT NULL AND stars IS NOT NULL
GROUP BY ALL"""
