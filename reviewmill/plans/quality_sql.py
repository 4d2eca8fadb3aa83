"""DuckDB reference queries for the data quality reports, used to compute expected results in tests."""

from collections.abc import Iterable

from reviewmill.plans.brand_sql import (
    G_ENTRIES,
    G_RECORDS,
    Y_ENTRIES,
    Y_POSTED_TIMESTAMP,
    Y_RECORDS,
)

_DUMPS = ("g_reviews", "g_businesses", "y_reviews", "y_businesses", "y_users")


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"FROM ({query})" for query in queries)


_NON_NULL_COUNTS = _union_all(
    f"""UNPIVOT (SELECT '{name}' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM {name})
    ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE non_null"""
    for name in _DUMPS
)

NULL_PROFILE_WITHOUT_TYPES = f"""
SELECT * EXCLUDE (hundredths), (hundredths / 100)::VARCHAR || ' %' AS null_share
FROM (
    SELECT dataset, column_name, row_count, non_null, row_count - non_null AS null_count,
           round_even(10000 * (row_count - non_null) / nullif(row_count, 0), 0) AS hundredths
    FROM ({_NON_NULL_COUNTS})
)"""

EMPTY_ELITE_SHARE = """
SELECT count(*) AS user_rows, count(*) FILTER (elite = '') AS empty_rows, count(*) - count(elite) AS null_rows,
       100 * empty_rows / nullif(user_rows, 0) AS empty_percent
FROM y_users"""

DUPLICATE_COUNTS = _union_all(
    f"""SELECT '{name}' AS dataset, *, rows_before - rows_after AS duplicates FROM (
        SELECT count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {name})) AS rows_after
        FROM {name}
    )"""
    for name, columns in (
        dict.fromkeys(_DUMPS, "*")
        | {"y_reviews": "user_id, business_id, stars, text, date"}
    ).items()
)

DISTINCT_COUNTS = _union_all(
    f"SELECT '{measure}' AS measure, count(*) AS distinct_values FROM (SELECT DISTINCT {select_body})"
    for measure, select_body in {
        "g_stores": "gmap_id FROM g_reviews",
        "g_reviewers": "user_id FROM g_reviews",
        "y_stores": "business_id FROM y_reviews",
        "y_reviewers": "user_id FROM y_reviews",
        "g_coordinates": "latitude, longitude FROM g_businesses",
        "y_categories": "unnest(coalesce(string_split(categories, ','), [NULL])) FROM y_businesses",
    }.items()
)

LATEST_REVIEWS = f"""
SELECT row_number() OVER (ORDER BY {Y_POSTED_TIMESTAMP} DESC NULLS LAST, review_id)::INT AS row_rank,
       review_id, business_id, stars, date, text
FROM y_reviews QUALIFY row_rank <= 5"""

QUALITY_ISSUE_COUNTS = _union_all(
    f"""SELECT '{dataset}' AS dataset, count(*) AS records, count(*) - count(posted) AS bad_date,
           count(*) - count(*) FILTER (stars BETWEEN 1 AND 5) AS bad_stars, count(*) - count(text) AS null_text,
           count(*) FILTER (is_sound IS NOT TRUE) AS rejected, count(*) FILTER (is_sound) AS accepted
    FROM (SELECT *, posted IS NOT NULL AND stars BETWEEN 1 AND 5 AND text IS NOT NULL AS is_sound FROM ({query}))"""
    for dataset, query in {
        "g_reviews": G_RECORDS,
        "y_reviews": Y_RECORDS,
        "g_feed": G_ENTRIES,
        "y_feed": Y_ENTRIES,
    }.items()
)
