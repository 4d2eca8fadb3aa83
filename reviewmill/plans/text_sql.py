"""DuckDB SQL reference implementations of the text reports, used in tests."""

from reviewmill.plans.brand_sql import RECORDS, clean, tokenize


def explode_terms(query: str, min_length: int = 2) -> str:
    """Build SQL that explodes `query` to one row per content word, replacing `text` with `term` and position `n`."""
    return f"""
    FROM (
        SELECT * EXCLUDE (text, all_words), unnest(all_words) AS term, generate_subscripts(all_words, 1) AS n
        FROM (SELECT *, {tokenize("text")} AS all_words FROM ({query}))
    )
    WHERE length(term) >= {min_length} AND NOT regexp_matches(term, '[0-9]')
    AND term NOT IN (SELECT term FROM lexicon WHERE is_stop)"""


_ALL_TERM_OCCURRENCES = explode_terms(
    f"SELECT row_number() OVER () AS review, text FROM ({RECORDS})"
)
_TERM_INDEX = (
    "(row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index"
)

CLEANED_TEXTS = f"SELECT source, business_id, user_id, {clean('text')} AS text FROM ({RECORDS}) WHERE text IS NOT NULL"

CONTENT_TOKENS = f"""
SELECT review_id, coalesce(string_agg(term, ' ' ORDER BY n), '') AS text_processed, count(term)::INT AS token_count
FROM y_reviews LEFT JOIN ({explode_terms("SELECT review_id, text FROM y_reviews", 1)}) USING (review_id)
GROUP BY review_id"""

VOCABULARY = f"""
SELECT term, {_TERM_INDEX}, count(*) AS occurrences, count(DISTINCT review) AS reviews FROM ({_ALL_TERM_OCCURRENCES})
GROUP BY term QUALIFY term_index < 1000"""

BAG_OF_WORDS = f"""
WITH uses AS ({explode_terms("SELECT review_id, text FROM y_reviews")})
SELECT review_id, term, term_index, count(*)::INT AS occurrences
FROM uses JOIN (SELECT term, {_TERM_INDEX} FROM uses GROUP BY term QUALIFY term_index < 1000) USING (term)
GROUP BY ALL"""

FREQUENT_TERMS = f"""
SELECT term, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_occurrences FROM ({_ALL_TERM_OCCURRENCES})
GROUP BY term QUALIFY occurrences * 500 >= total_occurrences"""
