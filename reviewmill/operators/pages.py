"""Extract reviews, tables and individual elements from stored HTML pages (page_id, html)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, transform

from reviewmill.functions import markup
from reviewmill.functions.dates import parse_display_day
from reviewmill.functions.fields import user_id_from_link
from reviewmill.functions.markup import Selector


@dataclass(frozen=True)
class ReviewSelectors:
    """Selectors for a store page's business id, review blocks and per-block fields. The defaults match Y's markup."""

    business_id: Selector = Selector("meta", name="biz-id", attribute="content")
    block: Selector = Selector("li", "review")
    user_link: Selector = Selector("a", "user-link", attribute="href")
    date: Selector = Selector("span", "date")
    rating: Selector = Selector("div", "rating", attribute="aria-label")
    text: Selector = Selector("span", "raw")


Y_SELECTORS = ReviewSelectors()


def _with_parsed_reviews(pages: DataFrame, selectors: ReviewSelectors) -> DataFrame:
    """Add each page's `business_id` and `reviews` array. Missing fields are null and do not misalign other values."""

    def parse_review(block: Column) -> Column:
        return struct(
            user_id_from_link(block["link"]).alias("user_id"),
            parse_display_day(block["date"]).alias("review_date"),
            block["rating"].alias("star_label"),
            block["text"].alias("text"),
        )

    fields = {
        "link": selectors.user_link,
        "date": selectors.date,
        "rating": selectors.rating,
        "text": selectors.text,
    }
    parsed_df = pages.withColumn(
        "page",
        markup.extract_page_blocks(
            "html", selectors.business_id, selectors.block, fields
        ),
    )
    return parsed_df.withColumns(
        {
            "business_id": col("page.header"),
            "reviews": transform("page.blocks", parse_review),
        }
    )


def extract_reviews(
    pages: DataFrame, selectors: ReviewSelectors = Y_SELECTORS
) -> DataFrame:
    """Return one row per review block: page_id, review_index, business_id, user_id, review_date, star_label, text."""
    parsed_df = _with_parsed_reviews(pages.select("page_id", "html"), selectors)
    # With a non-outer explode, Spark would evaluate each array a second time just to filter out the empty ones.
    reviews = parsed_df.selectExpr(
        "page_id", "business_id", "posexplode_outer(reviews) AS (review_index, review)"
    )
    return reviews.filter("review_index IS NOT NULL").select(
        "page_id", "review_index", "business_id", "review.*"
    )


def extract_feed_items(
    pages: DataFrame, selectors: ReviewSelectors = Y_SELECTORS
) -> DataFrame:
    """Return one Y feed item per page, containing the reviews dated on or after the page's fetch date."""
    recent_reviews = expr(
        "filter(reviews, review -> review.review_date >= DATE(fetched_at))"
    )

    def to_feed_entry(review: Column) -> Column:
        return struct(
            review["user_id"].alias("user_ids"),
            review["review_date"].cast("string").alias("fechas"),
            review["star_label"].alias("stars"),
            review["text"].alias("reviews"),
        )

    parsed_df = _with_parsed_reviews(
        pages.select("page_id", "fetched_at", "html"), selectors
    )
    entries = transform(recent_reviews, to_feed_entry).alias("reviews")
    return parsed_df.select(
        col("page_id").alias("item_id"), "fetched_at", "business_id", entries
    )


def html_table(pages: DataFrame, css_class: str) -> DataFrame:
    """Extract the non-header rows of each page's first table with `css_class`: page_id, row_index and cells."""
    tables = pages.select("page_id", markup.table_rows("html", css_class).alias("rows"))
    rows = tables.selectExpr("page_id", "posexplode(rows) AS (position, cells)").filter(
        "position > 0"
    )
    return rows.selectExpr("page_id", "position - 1 AS row_index", "cells")


def extract_element_text(pages: DataFrame, tag: str, css_class: str) -> DataFrame:
    """Extract the text of each page's first element matching `tag` and `css_class`, or null if there is none."""
    return pages.select(
        "page_id",
        markup.first_value("html", Selector(tag, css_class)).alias("element_text"),
    )
