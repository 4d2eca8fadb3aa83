"""Scraper support jobs: build work lists, parse stored pages and find new reviews in the feeds."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from reviewmill import schemas
from reviewmill.operators import feeds, pages
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.gaps import find_date_gaps
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.pages import Y_SELECTORS, ReviewSelectors
from reviewmill.plans.brand import BrandTables
from reviewmill.session import checkpoint, get_output_path
from reviewmill.settings import DEFAULT_STUDY, FIRST_SCRAPE_DAY, REPORT_DAY, Study
from reviewmill.sources.inputs import (
    InputsLike,
    read,
    read_feed_date_range,
    read_repartitioned,
)
from reviewmill.sources.readers import read_json_documents
from reviewmill.sources.writers import publish_csv, write_json_documents, write_lines

__all__ = [
    "listing_urls",
    "extract_page_reviews",
    "extract_html_table",
    "extract_element",
    "pages_to_feed",
    "feed_reviews_since",
    "find_scrape_gaps",
]


def listing_urls(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    y_prefix: str = "https://y.example/biz/",
    y_suffix: str = "?sort_by=date_desc",
    out: str | None = None,
) -> DataFrame:
    """Return the brand's listing URLs and write them to `out/listing_urls` as a work list partitioned by provider."""
    brand = BrandTables(spark, data, study)
    urls = {
        "G": brand.g_listings.select("url").dropna().distinct(),
        "Y": brand.y_listings.select(
            concat(lit(y_prefix), "business_id", lit(y_suffix)).alias("url")
        ),
    }
    work_list = checkpoint(union_with_label(urls, "source"))
    write_lines(
        work_list, get_output_path(spark, out, "listing_urls"), partition_by=["source"]
    )
    return work_list


def extract_page_reviews(
    spark: SparkSession, data: InputsLike, selectors: ReviewSelectors = Y_SELECTORS
) -> DataFrame:
    """Extract the store ID and each review's user, date, rating label and text from the stored pages."""
    return pages.extract_reviews(
        read_repartitioned(spark, data, "listing_pages"), selectors
    )


def extract_html_table(
    spark: SparkSession, data: InputsLike, css_class: str = "hours"
) -> DataFrame:
    """Extract the rows of the first table matching `css_class` from each stored page."""
    return pages.html_table(read_repartitioned(spark, data, "listing_pages"), css_class)


def extract_element(
    spark: SparkSession, data: InputsLike, tag: str = "div", css_class: str = "about"
) -> DataFrame:
    """Extract the text of the first element matching `tag` and `css_class` from each stored page."""
    return pages.extract_element_text(
        read_repartitioned(spark, data, "listing_pages"), tag, css_class
    )


def pages_to_feed(
    spark: SparkSession,
    data: InputsLike,
    selectors: ReviewSelectors = Y_SELECTORS,
    out: str | None = None,
) -> DataFrame:
    """Append new reviews from the stored pages to `out/y_feed` as feed documents, and return the written items.

    Each run writes to a unique subdirectory, so `out/y_feed` can be the landing directory that the feed jobs read.
    """
    path = get_output_path(spark, out, f"y_feed/pages-{uuid.uuid4().hex}")
    write_json_documents(
        pages.extract_feed_items(
            read_repartitioned(spark, data, "listing_pages"), selectors
        ),
        path,
    )
    items = read_json_documents(spark, path, schemas.RAW["y_feed"])
    return items.selectExpr("item_id AS page_id", "business_id", "reviews")


def feed_reviews_since(
    spark: SparkSession, data: InputsLike, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return feed reviews published since the day before `as_of`, using each provider's cutoff rule."""
    entries = feeds.union_feed_entries(
        read(spark, data, "g_feed"), read(spark, data, "y_feed")
    )
    new_entries = feeds.filter_published_since(entries, as_of - timedelta(days=1))
    return new_entries.select(
        "source",
        "item_id",
        "entry_index",
        "store_key",
        "user_id",
        "review_date",
        "text",
    )


def find_scrape_gaps(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    first_day: date = FIRST_SCRAPE_DAY,
    last_day: date = REPORT_DAY,
    out: str | None = None,
) -> DataFrame:
    """Find date ranges with no successful scrape for each of the brand's stores, and count failed attempts per gap.

    Closed stores are included, and a store that was never scraped has one gap spanning the whole period. The gaps are
    also written to `out/scrape_gaps` as a CSV work list partitioned by provider.
    """
    brand = BrandTables(spark, data, study)
    g_visits, y_visits = (
        feeds.summarize_daily_visits(
            read_feed_date_range(spark, data, feed, first_day, last_day), store_column
        )
        for feed, store_column in (("g_feed", "place_id"), ("y_feed", "business_id"))
    )
    y_stores = brand.y_listings.selectExpr(
        "business_id AS store_key", "business_id"
    ).distinct()
    visits = {
        "G": join_lookup(g_visits, brand.feed_stores, "store_key"),
        "Y": join_lookup(y_visits, y_stores, "store_key"),
    }
    listings = {
        "G": brand.g_listings.selectExpr("gmap_id AS business_id"),
        "Y": y_stores,
    }

    join_keys = ["source", "business_id"]
    stores = union_with_label(listings, "source").drop("store_key").dropna().distinct()
    daily_visits = join_lookup(
        union_with_label(visits, "source").drop("store_key"),
        stores,
        join_keys,
        "left_semi",
    )
    gaps = find_date_gaps(
        daily_visits, stores, join_keys, first_day, last_day
    ).withColumnRenamed("failures", "failed_items")
    return publish_csv(
        gaps,
        get_output_path(spark, out, "scrape_gaps"),
        ["business_id", "first_day"],
        ["source"],
    )
