"""The brand's tables in plain DuckDB SQL, over views named after the raw datasets.

This and the other `*_sql` modules are independent reference implementations that tests compare the Spark plans
against. They favour simplicity over performance, even using all-pairs joins. No job runs this SQL.
"""

from reviewmill.settings import G_STATE_NAMES, Y_STATE_NAMES

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
BRAND_FILTER = "name = 'Acme Beauty'"
OPEN_FILTER = "state IS DISTINCT FROM 'Permanently closed'"
_DAY = r"\d{4}-\d\d-\d\d"
_CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_REVIEW_COLUMNS = (
    "user_id",
    "business_id",
    "stars",
    "text",
    "month",
    "year",
    "hour",
    "source",
)


def clean(text: str) -> str:
    return f"regexp_replace(lower({text}), '[^a-z0-9{WHITESPACE_CHARS}]', '', 'g')"


def tokenize(text: str) -> str:
    return f"[w FOR w IN regexp_split_to_array({clean(text)}, '[{WHITESPACE_CHARS}]') IF w != '']"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def slugify(text: str) -> str:
    return f"replace(lower({text}), ' ', '_')"


def has_valid_coordinates(table: str) -> str:
    return f"{table}.latitude BETWEEN -90 AND 90 AND {table}.longitude BETWEEN -180 AND 180"


def haversine_km(left: str, right: str) -> str:
    return f"""CASE WHEN {has_valid_coordinates(left)} AND {has_valid_coordinates(right)} THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2) + cos(radians({left}.latitude))
        * cos(radians({right}.latitude)) * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2)))) END"""


def find_nearest_points(locations_sql: str) -> str:
    """Build a query for the nearest gazetteer point within 50 km of each distinct coordinate pair."""
    return f"""
    SELECT * FROM (
        SELECT s.latitude, s.longitude, p.point_id, p.state_code, p.state_name, {haversine_km("s", "p")} AS distance_km
        FROM (SELECT DISTINCT latitude, longitude FROM ({locations_sql})) s
        JOIN gazetteer p ON p.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    ) WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, point_id) = 1"""


def _map_codes_to_names(
    column: str, names_by_code: dict[str, str], default: str
) -> str:
    cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in names_by_code.items()
    )
    return f"CASE {column} {cases} ELSE {default} END"


def _parse_timestamp(text: str, pattern: str) -> str:
    is_well_formed = (
        f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    )
    return (
        f"CASE WHEN {is_well_formed} THEN try_cast(left({text}, 19) AS TIMESTAMP) END"
    )


G_RECORDS = """
SELECT 'G' AS source, gmap_id AS business_id, user_id, rating::DOUBLE AS stars, text,
       CASE WHEN time BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(time) END AS posted
FROM g_reviews"""

Y_POSTED_TIMESTAMP = _parse_timestamp("date", f"{_DAY} {_CLOCK}")
Y_RECORDS = f"SELECT 'Y' AS source, business_id, user_id, stars, text, {Y_POSTED_TIMESTAMP} AS posted FROM y_reviews"
RECORDS = (
    f"SELECT *, year(posted)::INT AS year FROM ({G_RECORDS} UNION ALL {Y_RECORDS})"
)

LISTINGS = """
SELECT 'G' AS source, gmap_id AS business_id, name, latitude, longitude, num_of_reviews AS listed, category
FROM g_businesses
UNION ALL SELECT 'Y', business_id, name, latitude, longitude, review_count, string_split(categories, ', ')
FROM y_businesses"""

_ISO_LOCAL_TIMESTAMP = _parse_timestamp(
    "written", rf"{_DAY}T{_CLOCK}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
)

G_ENTRIES = rf"""
SELECT * EXCLUDE (utc), CASE WHEN year(utc) BETWEEN 1 AND 9999 THEN utc END AS posted
FROM (
    SELECT *, {_ISO_LOCAL_TIMESTAMP} - to_minutes(CASE WHEN regexp_matches(written, '[+-]\d\d:\d\d$')
        THEN if(written[-6] = '-', -1, 1) * (written[-5:-4]::INT * 60 + written[-2:]::INT) ELSE 0 END) AS utc
    FROM (
        SELECT 'G' AS source, item_id, fetched_at, place_id AS store_key, (n - 1)::INT AS entry_index,
               e.reviewer_id AS user_id, e.stars, e.text, e.published_at_date AS written
        FROM (SELECT *, unnest(reviews) AS e, generate_subscripts(reviews, 1) AS n FROM g_feed) WHERE e IS NOT NULL
    )
)"""

Y_ENTRIES = rf"""
SELECT 'Y' AS source, item_id, fetched_at, business_id AS store_key, (n - 1)::INT AS entry_index, e.user_ids AS user_id,
       CASE WHEN regexp_full_match(split_part(e.stars, ' ', 1), '\d+(\.\d+)?')
            THEN split_part(e.stars, ' ', 1)::DOUBLE END AS stars,
       e.reviews AS text, e.fechas AS written, {_parse_timestamp("e.fechas", _DAY)} AS posted
FROM (SELECT *, unnest(reviews) AS e, generate_subscripts(reviews, 1) AS n FROM y_feed) WHERE e IS NOT NULL"""

ENTRIES = (
    f"SELECT *, posted::DATE AS review_date FROM ({G_ENTRIES} UNION ALL {Y_ENTRIES})"
)

G_BUSINESSES = f"""
SELECT * REPLACE ({slugify(strip("city"))} AS city, {_map_codes_to_names("state", G_STATE_NAMES, "state")} AS state)
FROM (
    SELECT DISTINCT gmap_id AS business_id, pieces[2] AS city, string_split(pieces[3], ' ')[2] AS state,
           string_split(pieces[3], ' ')[3] AS postal_code, latitude, longitude, avg_rating AS stars,
           num_of_reviews AS review_count, 'G' AS source
    FROM (
        SELECT *, string_split({strip("replace(address, 'Acme Beauty,', '')")}, ',') AS pieces
        FROM g_businesses WHERE {BRAND_FILTER} AND {OPEN_FILTER}
    )
)"""

Y_BUSINESSES = f"""
SELECT business_id, {slugify("city")} AS city,
       coalesce({slugify("state_name")}, {_map_codes_to_names("state", Y_STATE_NAMES | {"AB": "AB"}, "NULL")}) AS state,
       postal_code, latitude, longitude, stars, review_count, 'Y' AS source
FROM y_businesses
LEFT JOIN ({find_nearest_points(f"FROM y_businesses WHERE {BRAND_FILTER} AND state = 'AB'")}) USING (latitude, longitude)
WHERE {BRAND_FILTER}"""


def _conform_reviews(records_sql: str, source: str, distinct: str = "") -> str:
    hour_expr = "hour(posted)::INT" if source == "G" else "strftime(posted, '%H:%M:%S')"
    return f"""
    SELECT * REPLACE ({clean("text")} AS text) FROM (
        SELECT {distinct} user_id, business_id, stars, text, month(posted)::INT AS month, year(posted)::INT AS year,
               {hour_expr} AS hour, '{source}' AS source
        FROM ({records_sql})
    )"""


_G_FILTERED_RECORDS = f"""
FROM ({G_RECORDS}) WHERE year(posted) BETWEEN 2019 AND 2021 AND text IS NOT NULL
AND business_id IN (SELECT gmap_id FROM g_businesses WHERE {BRAND_FILTER} AND {OPEN_FILTER})"""
_Y_FILTERED_RECORDS = f"""
FROM ({Y_RECORDS}) WHERE year(posted) BETWEEN 2019 AND 2021
AND business_id IN (SELECT business_id FROM y_businesses WHERE {BRAND_FILTER})"""

G_REVIEWS = _conform_reviews(_G_FILTERED_RECORDS, "G", "DISTINCT")
G_REVIEWS_DEDUPED_ON_CLEAN_TEXT = (
    f"SELECT DISTINCT * FROM ({_conform_reviews(_G_FILTERED_RECORDS, 'G')})"
)
Y_REVIEWS = _conform_reviews(_Y_FILTERED_RECORDS, "Y")
Y_REVIEWS_DEDUPED = _conform_reviews(_Y_FILTERED_RECORDS, "Y", "DISTINCT")

_ADDRESS_KEY = (
    f"trim(regexp_replace(lower(address), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
)

CROSSWALK = f"""
SELECT gmap_id AS business_id, coalesce(place_id, 'Sin Valores') AS place_id
FROM (SELECT gmap_id, {_ADDRESS_KEY} AS address_key FROM g_businesses WHERE {BRAND_FILTER})
LEFT JOIN (
    SELECT {_ADDRESS_KEY} AS address_key, first(place_id ORDER BY candidate_rank NULLS LAST, place_id) AS place_id
    FROM place_directory WHERE place_id IS NOT NULL GROUP BY 1
) USING (address_key)"""


def g_feed(item_filter: str) -> str:
    """Build a query for the conformed reviews from the G feed items that match `item_filter`."""
    matched_sql = f"""
    FROM (
        SELECT DISTINCT store_key, user_id, stars, text, written, posted
        FROM ({G_ENTRIES}) WHERE text IS NOT NULL AND {item_filter}
    ) JOIN (SELECT DISTINCT * FROM ({CROSSWALK})) ON store_key = if(place_id = 'Sin Valores', business_id, place_id)"""
    return _conform_reviews(matched_sql, "G")


def y_feed(item_filter: str) -> str:
    """Build a query for the conformed reviews from the Y feed items that match `item_filter`."""
    return _conform_reviews(
        f"SELECT *, store_key AS business_id FROM ({Y_ENTRIES}) WHERE {item_filter}",
        "Y",
    )


def select_new_reviews(batch_sql: str, existing_sql: str) -> str:
    """Build a null-safe anti join that selects the reviews in `batch_sql` that are not in `existing_sql`."""
    join_condition = " AND ".join(
        f"new.{column} IS NOT DISTINCT FROM old.{column}" for column in _REVIEW_COLUMNS
    )
    return f"SELECT * FROM ({batch_sql}) new ANTI JOIN ({existing_sql}) old ON {join_condition}"


def union_with_integer_hour(g_reviews_sql: str, y_reviews_sql: str) -> str:
    """Build a query that unions both providers' reviews, with `hour` as an integer."""
    return f"FROM ({g_reviews_sql}) UNION ALL SELECT * REPLACE (left(hour, 2)::INT AS hour) FROM ({y_reviews_sql})"


def classify_reviews(reviews_sql: str) -> str:
    """Build a query for the reviews with non-null text, adding lexicon-based logits, sentiment and label."""
    return f"""
    SELECT *, (positive_logit > negative_logit)::INT AS sentiment,
           if(positive_logit > negative_logit, 'positive', 'negative') AS sentiment_label
    FROM (
        WITH given AS MATERIALIZED (FROM ({reviews_sql}) WHERE text IS NOT NULL)
        SELECT given.*, coalesce(against, 0)::DOUBLE AS negative_logit, coalesce(favour, 0)::DOUBLE AS positive_logit
        FROM given LEFT JOIN (
            SELECT text, -sum(weight) FILTER (weight < 0) AS against, sum(weight) FILTER (weight > 0) AS favour
            FROM (SELECT text, unnest({tokenize("text")}) AS term FROM (SELECT DISTINCT text FROM given))
            JOIN lexicon USING (term) GROUP BY text
        ) USING (text)
    )"""


def scored(reviews_sql: str) -> str:
    """Build the `classify_reviews` query without the logit columns."""
    return f"SELECT * EXCLUDE (negative_logit, positive_logit) FROM ({classify_reviews(reviews_sql)})"


def enriched(reviews_sql: str) -> str:
    """Build a query that adds the store's city and state to each review."""
    return f"""
    SELECT r.*, city, state FROM ({reviews_sql}) r LEFT JOIN (
        FROM ({G_BUSINESSES} UNION ALL {Y_BUSINESSES})
        QUALIFY row_number() OVER (PARTITION BY source, business_id ORDER BY state NULLS LAST, city NULLS LAST) = 1
    ) USING (source, business_id)"""


G_FEED = g_feed("true")
Y_FEED = y_feed("true")
MERGED_REVIEWS = union_with_integer_hour(
    f"{G_REVIEWS} UNION ALL {select_new_reviews(G_FEED, G_REVIEWS)}",
    f"{Y_REVIEWS} UNION ALL {select_new_reviews(Y_FEED, Y_REVIEWS)}",
)
SCORED_REVIEWS = scored(union_with_integer_hour(G_REVIEWS, Y_REVIEWS))
ENRICHED_REVIEWS = enriched(SCORED_REVIEWS)
