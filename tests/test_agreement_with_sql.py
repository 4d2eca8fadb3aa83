"""Check the columns, types and rows of every report and job expressible in SQL against its DuckDB reference query."""

import pytest

from reviewmill.jobs import conform, conform_sql, layers, layers_sql, scoring
from reviewmill.plans import (
    brand_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    reconciliation,
    reconciliation_sql,
    scraping,
    scraping_sql,
    sentiment,
    sentiment_sql,
    stores,
    stores_sql,
    text,
    text_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    conform.conform_g_businesses: brand_sql.G_BUSINESSES,
    conform.conform_y_businesses: brand_sql.Y_BUSINESSES,
    conform.conform_g_reviews: brand_sql.G_REVIEWS,
    conform.conform_y_reviews: brand_sql.Y_REVIEWS,
    conform.conform_g_reviews_clean_deduped: brand_sql.G_REVIEWS_DEDUPED_ON_CLEAN_TEXT,
    conform.conform_y_reviews_deduped: brand_sql.Y_REVIEWS_DEDUPED,
    conform.build_crosswalk: brand_sql.CROSSWALK,
    conform.conform_g_feed: brand_sql.G_FEED,
    conform.conform_y_feed: brand_sql.Y_FEED,
    conform.resolve_states: conform_sql.RESOLVED_STATES,
    scoring.score_all_reviews: brand_sql.SCORED_REVIEWS,
    scoring.enrich_scored_reviews: brand_sql.ENRICHED_REVIEWS,
    layers.build_review_layers: layers_sql.GOLD_SUMMARY,
    quality.empty_elite_share: quality_sql.EMPTY_ELITE_SHARE,
    quality.duplicate_counts: quality_sql.DUPLICATE_COUNTS,
    quality.distinct_counts: quality_sql.DISTINCT_COUNTS,
    quality.preview_latest_reviews: quality_sql.LATEST_REVIEWS,
    quality.validate_raw_reviews: quality_sql.QUALITY_ISSUE_COUNTS,
    reconciliation.listed_versus_collected: reconciliation_sql.LISTED_VERSUS_COLLECTED,
    reconciliation.probe_existing_reviews: reconciliation_sql.OVERLAPPING_REVIEWS,
    reconciliation.unmatched_feed_places: reconciliation_sql.UNMATCHED_FEED_PLACES,
    ratings.rating_histogram: ratings_sql.RATING_HISTOGRAM,
    ratings.mean_stars_by_year: ratings_sql.MEAN_STARS_BY_YEAR,
    ratings.rating_column_counts: ratings_sql.RATING_COLUMN_COUNTS,
    market.category_frequency: market_sql.CATEGORY_FREQUENCY,
    market.industry_categories: market_sql.INDUSTRY_CATEGORIES,
    market.state_category_counts: market_sql.STATE_CATEGORY_COUNTS,
    market.top_brands_listed: market_sql.TOP_BRANDS_LISTED,
    market.top_brands_reviewed: market_sql.TOP_BRANDS_REVIEWED,
    market.compare_leaderboards: market_sql.COMMON_TOP_BRANDS,
    market.competitor_ratings: market_sql.COMPETITOR_RATINGS,
    market.competitor_reviewer_overlap: market_sql.REVIEWER_OVERLAP,
    market.local_competition: market_sql.LOCAL_COMPETITION,
    stores.parse_addresses: stores_sql.PARSED_ADDRESSES,
    stores.reverse_geocode_listings: stores_sql.GEOCODED_LOCATIONS,
    stores.shared_names: stores_sql.SHARED_NAMES,
    stores.match_by_name: stores_sql.NEAREST_NAME_MATCHES,
    stores.link_store_listings: stores_sql.LINKED_STORES,
    stores.store_ratings_across_providers: stores_sql.RATINGS_ACROSS_PROVIDERS,
    scraping.listing_urls: scraping_sql.LISTING_URLS,
    scraping.feed_reviews_since: scraping_sql.NEW_FEED_REVIEWS,
    scraping.find_scrape_gaps: scraping_sql.SCRAPE_GAPS,
    text.clean_review_text: text_sql.CLEANED_TEXTS,
    text.content_tokens: text_sql.CONTENT_TOKENS,
    text.build_vocabulary: text_sql.VOCABULARY,
    text.bag_of_words: text_sql.BAG_OF_WORDS,
    text.approx_frequent_terms: text_sql.FREQUENT_TERMS,
    sentiment.classify_reviews: sentiment_sql.CLASSIFIED_REVIEWS,
    sentiment.facet_values: sentiment_sql.FACET_VALUES,
    sentiment.filter_facets: sentiment_sql.FOCUS_COMPLAINTS,
    sentiment.filter_business_stars: sentiment_sql.TOP_STORE_FIVE_STAR_REVIEWS,
    sentiment.store_scorecard: sentiment_sql.STORE_SCORECARD,
    sentiment.monthly_sentiment_trend: sentiment_sql.MONTHLY_TREND,
    sentiment.sentiment_by_stars: sentiment_sql.SENTIMENT_BY_STARS,
    sentiment.top_terms_by_sentiment: sentiment_sql.TOP_TERMS_BY_SENTIMENT,
    sentiment.dashboard_kpis: sentiment_sql.YEARLY_KPIS,
}


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
@pytest.mark.parametrize("datasets", ["sample", "awkward"])
def test_result_matches_sql(spark, request, datasets, query):
    folder = request.getfixturevalue(datasets)
    assert_matches_sql(query(spark, folder), folder, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [layers.build_review_layers, stores.match_by_name, stores.link_store_listings],
    ids=name_of,
)
def test_result_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward, large_lookups, query
):
    assert_matches_sql(query(spark, awkward), awkward, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        layers.build_review_layers,
        stores.match_by_name,
        stores.link_store_listings,
        text.bag_of_words,
    ]
    + [
        quality.empty_elite_share,
        quality.duplicate_counts,
        quality.distinct_counts,
        quality.validate_raw_reviews,
    ]
    + [scraping.find_scrape_gaps],
    ids=name_of,
)
def test_result_matches_sql_on_empty_input(spark, empty, query):
    assert_matches_sql(query(spark, empty), empty, REFERENCE_SQL[query])


@pytest.mark.parametrize("datasets", ["sample", "awkward", "empty"])
def test_profile_matches_sql(spark, request, datasets):
    folder = request.getfixturevalue(datasets)
    profile = quality.profile_tables(spark, folder)
    assert_matches_sql(
        profile.drop("data_type"), folder, quality_sql.NULL_PROFILE_WITHOUT_TYPES
    )
    assert (
        profile.filter("column_name = 'category'").first().data_type == "array<string>"
    )
