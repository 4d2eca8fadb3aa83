"""Explicit schemas for the raw inputs and derived tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DAY = DateType()
_MOMENT = TimestampNTZType()
_TEXT_ARRAY = ArrayType(_TEXT)
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct from the optional `base` schema, adding or overriding `fields`."""
    field_types = {field.name: field.dataType for field in base or ()} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Raw input schemas by dataset name. User IDs are strings: G's have 21 digits and would collide as floats.
RAW = {
    "g_reviews": _build_struct(
        gmap_id=_TEXT,
        user_id=_TEXT,
        name=_TEXT,
        time=_LONG,
        rating=_INT,
        text=_TEXT,
        pics=_TEXT_ARRAY,
        resp=_build_struct(time=_LONG, text=_TEXT),
        folder=_TEXT,
    ),
    "g_businesses": _build_struct(
        gmap_id=_TEXT,
        name=_TEXT,
        address=_TEXT,
        description=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        category=_TEXT_ARRAY,
        avg_rating=_DOUBLE,
        num_of_reviews=_LONG,
        price=_TEXT,
        hours=ArrayType(_TEXT_ARRAY),
        misc=_build_struct(access=_TEXT_ARRAY, payments=_TEXT_ARRAY),
        state=_TEXT,
        relative_results=_TEXT_ARRAY,
        url=_TEXT,
    ),
    "y_reviews": _build_struct(
        review_id=_TEXT,
        user_id=_TEXT,
        business_id=_TEXT,
        stars=_DOUBLE,
        useful=_LONG,
        funny=_LONG,
        cool=_LONG,
        text=_TEXT,
        date=_TEXT,
    ),
    "y_businesses": _build_struct(
        business_id=_TEXT,
        name=_TEXT,
        address=_TEXT,
        city=_TEXT,
        state=_TEXT,
        postal_code=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        stars=_DOUBLE,
        review_count=_LONG,
        is_open=_LONG,
        attributes=_build_struct(
            takes_cards=_TEXT, price_range=_TEXT, by_appointment=_TEXT
        ),
        categories=_TEXT,
        hours=_build_struct(**dict.fromkeys(_WEEKDAYS, _TEXT)),
    ),
    "y_users": _build_struct(
        user_id=_TEXT,
        name=_TEXT,
        review_count=_LONG,
        member_since=_TEXT,
        elite=_TEXT,
        friends=_TEXT,
        fans=_LONG,
        average_stars=_DOUBLE,
    ),
    "g_feed": _build_struct(
        item_id=_LONG,
        fetched_at=_MOMENT,
        place_id=_TEXT,
        reviews=ArrayType(
            _build_struct(
                reviewer_id=_TEXT,
                name=_TEXT,
                stars=_DOUBLE,
                text=_TEXT,
                published_at_date=_TEXT,
                likes_count=_LONG,
            )
        ),
    ),
    "y_feed": _build_struct(
        item_id=_LONG,
        fetched_at=_MOMENT,
        business_id=_TEXT,
        reviews=ArrayType(
            _build_struct(user_ids=_TEXT, fechas=_TEXT, stars=_TEXT, reviews=_TEXT)
        ),
        has_error=_FLAG,
        debug_info=_build_struct(status_code=_INT, retry_count=_INT),
    ),
    "listing_pages": _build_struct(
        page_id=_LONG, url=_TEXT, html=_TEXT, fetched_at=_MOMENT
    ),
    "place_directory": _build_struct(
        address=_TEXT, place_id=_TEXT, candidate_rank=_INT
    ),
    "gazetteer": _build_struct(
        point_id=_LONG,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        state_code=_TEXT,
        state_name=_TEXT,
    ),
    "state_codes": _build_struct(ordinal=_LONG, code=_TEXT, name=_TEXT),
    "lexicon": _build_struct(term=_TEXT, weight=_LONG, is_stop=_FLAG),
}
FEEDS = ("g_feed", "y_feed")

BUSINESS = _build_struct(
    business_id=_TEXT,
    city=_TEXT,
    state=_TEXT,
    postal_code=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    stars=_DOUBLE,
    review_count=_LONG,
    source=_TEXT,
)
CROSSWALK = _build_struct(business_id=_TEXT, place_id=_TEXT)
TERM_WEIGHTS = _build_struct(term=_TEXT, weight=_LONG)

# Conformed reviews have no primary key; a review is identified by all of its columns.
REVIEW = _build_struct(
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_DOUBLE,
    text=_TEXT,
    month=_INT,
    year=_INT,
    hour=_INT,
    source=_TEXT,
)
# Y's review table stores the time of day (HH:mm:ss) in `hour`.
Y_REVIEW = _build_struct(REVIEW, hour=_TEXT)
STREAMED_Y_REVIEW = _build_struct(Y_REVIEW, landed_file=_TEXT)
SCORED_REVIEW = _build_struct(REVIEW, sentiment=_INT, sentiment_label=_TEXT)
ENRICHED_REVIEW = _build_struct(SCORED_REVIEW, city=_TEXT, state=_TEXT)

# Upstream job outputs that can be passed as inputs to avoid recomputing them.
PREPARED = {
    "crosswalk": CROSSWALK,
    "scored_reviews": SCORED_REVIEW,
    "topic_input": ENRICHED_REVIEW,
}
INPUTS = RAW | PREPARED

SCORED_G_DUMP = _build_struct(
    gmap_id=_TEXT,
    user_id=_TEXT,
    time=_LONG,
    rating=_INT,
    text=_TEXT,
    sentiment=_INT,
    sentiment_label=_TEXT,
    year=_INT,
    month=_INT,
)
STORE_TOTALS = _build_struct(
    gmap_id=_TEXT,
    reviews=_LONG,
    with_text=_LONG,
    rated=_LONG,
    mean_stars=_DOUBLE,
    last_time=_LONG,
)
FEED_DELAYS = _build_struct(
    source=_TEXT,
    review_date=_DAY,
    deliveries=_LONG,
    over_one_day=_LONG,
    over_eight_days=_LONG,
)
MONTHLY_REVIEWS = _build_struct(source=_TEXT, year=_INT, month=_INT, reviews=_LONG)

# The review table loads to score and the boundaries that split their rows into chunks.
SCORING_PLAN = _build_struct(
    plan_id=_TEXT, g_loads=_TEXT_ARRAY, y_loads=_TEXT_ARRAY, cuts=ArrayType(_LONG)
)

# Metadata stored with each feed item during daily ingestion.
LANDING_METADATA = _build_struct(run_id=_TEXT, fetch_date=_DAY)
LANDED_FILE = _build_struct(landed_file=_TEXT)
INGESTED_FILES = _build_struct(
    dataset=_TEXT, path=_TEXT, size_bytes=_LONG, modified_millis=_LONG
)
# The files of one raw dataset that a job has processed, and the format used to read them.
TRACKED_FILES = _build_struct(
    path=_TEXT, size_bytes=_LONG, modified_millis=_LONG, format=_TEXT
)

AUDIT_LOG = _build_struct(
    run_id=_TEXT,
    log_date=_TEXT,
    log_time=_TEXT,
    dataset=_TEXT,
    description=_TEXT,
    rows_loaded=_LONG,
    table_rows=_LONG,
    missing_rows=_LONG,
    load_id=_TEXT,
    message=_TEXT,
)
