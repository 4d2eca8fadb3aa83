"""DuckDB reference queries for the sentiment reports, used to compute expected results in tests."""

from reviewmill.plans.brand_sql import (
    ENRICHED_REVIEWS,
    MERGED_REVIEWS,
    SCORED_REVIEWS,
    classify_reviews,
    scored,
)
from reviewmill.plans.text_sql import explode_terms

_SUMMARY_AGGREGATES = """count(*) AS reviews, count(*) FILTER (sentiment = 1) AS positive, avg(sentiment) AS positive_share,
    avg(stars) AS mean_stars"""

CLASSIFIED_REVIEWS = f"SELECT * EXCLUDE (text) FROM ({classify_reviews('SELECT review_id, text FROM y_reviews')})"

FACET_VALUES = f"WITH reviews AS MATERIALIZED ({ENRICHED_REVIEWS})" + " UNION ALL ".join(
    f"""SELECT '{facet}' AS facet, row_number() OVER (ORDER BY {facet} NULLS LAST)::INT AS value_rank,
    replace({facet}::VARCHAR, 'nan', if('{facet}' = 'stars', 'NaN', 'nan')) AS facet_value
    FROM (SELECT DISTINCT {facet} FROM reviews)"""
    for facet in (
        "business_id",
        "source",
        "stars",
        "city",
        "state",
        "year",
        "month",
        "sentiment_label",
    )
)

FOCUS_COMPLAINTS = f"""
SELECT * FROM ({ENRICHED_REVIEWS})
WHERE stars IN (1, 2, 3) AND year IN (2020, 2021) AND state IN ('california', 'florida', 'pennsylvania')
AND sentiment_label = 'negative'"""

TOP_STORE_FIVE_STAR_REVIEWS = f"""
WITH reviews AS ({SCORED_REVIEWS})
SELECT * FROM reviews WHERE stars = 5 AND business_id IN (
    SELECT business_id FROM reviews GROUP BY source, business_id
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, business_id) <= 3
)"""

STORE_SCORECARD = f"""
SELECT *, row_number() OVER (
    PARTITION BY source, state ORDER BY positive / reviews DESC, reviews DESC, business_id
)::INT AS state_rank
FROM (SELECT source, business_id, city, state, {_SUMMARY_AGGREGATES} FROM ({ENRICHED_REVIEWS}) GROUP BY ALL)"""

MONTHLY_TREND = f"""
WITH months AS (SELECT source, year, month, {_SUMMARY_AGGREGATES} FROM ({scored(MERGED_REVIEWS)}) WHERE year > 0 GROUP BY ALL)
SELECT this.*, earlier.positive_share AS previous_share FROM months this LEFT JOIN months earlier
ON this.source = earlier.source
AND make_date(this.year, this.month, 1) = make_date(earlier.year, earlier.month, 1) + INTERVAL 1 MONTH"""

SENTIMENT_BY_STARS = f"""
SELECT source, stars, count(*) AS reviews, count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'negative') AS negative, avg(sentiment) AS positive_share
FROM ({SCORED_REVIEWS}) GROUP BY ALL"""

TOP_TERMS_BY_SENTIMENT = f"""
SELECT state, sentiment_label,
       row_number() OVER (PARTITION BY state, sentiment_label ORDER BY count(*) DESC, term)::INT AS term_rank,
       term, count(*) AS occurrences
FROM ({explode_terms(ENRICHED_REVIEWS)}) GROUP BY state, sentiment_label, term QUALIFY term_rank <= 10"""

YEARLY_KPIS = f"""
WITH years AS (
    SELECT source, year, count(*)::DOUBLE AS reviews, avg(stars) AS mean_stars, avg(sentiment) AS positive_share,
           avg((stars = 5)::INT) - avg((stars <= 3)::INT) AS net_rating,
           count(DISTINCT business_id) FILTER (store_mean >= 4)
           / nullif(count(DISTINCT business_id) FILTER (store_mean IS NOT NULL), 0) AS stores_on_target
    FROM (SELECT *, avg(stars) OVER (PARTITION BY source, year, business_id) AS store_mean FROM ({SCORED_REVIEWS}))
    GROUP BY ALL
),
kpis AS (FROM years UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(* EXCLUDE (source, year)))))
SELECT this.*, this.value - earlier.value AS change FROM kpis this
LEFT JOIN kpis earlier ON this.source = earlier.source AND this.kpi = earlier.kpi AND this.year = earlier.year + 1"""
