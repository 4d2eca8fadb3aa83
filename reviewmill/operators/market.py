"""Categories and brand leaderboards."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode_outer,
    split,
    zeroifnull,
)

from reviewmill.functions.text import contains_any
from reviewmill.operators.ranking import get_top_n


def with_category_list(y_listings: DataFrame) -> DataFrame:
    """Split Y's comma-separated categories into a `category` array, matching G's schema."""
    return y_listings.withColumn("category", split("categories", ", "))


def count_categories(listings: DataFrame, *by: str) -> DataFrame:
    """Count listings per group and category, excluding null categories and null group keys."""
    exploded_df = listings.select(
        *by, explode_outer("category").alias("category")
    ).dropna()
    return exploded_df.groupBy(*by, "category").agg(count("*").alias("listings"))


def matches_keywords(
    category: Column, include: Collection[str], exclude: Collection[str]
) -> Column:
    """Return whether a category contains any `include` keyword and no `exclude` keyword, ignoring case."""
    return contains_any(category, include) & ~contains_any(category, exclude)


def filter_by_industry(
    listings: DataFrame, include: Collection[str], exclude: Collection[str]
) -> DataFrame:
    """Return listings with a non-null name and a matching category. Multiple matches do not duplicate a listing."""
    has_match = exists(
        "category", lambda category: matches_keywords(category, include, exclude)
    )
    return listings.filter(col("name").isNotNull() & has_match)


def sum_listed_review_counts(g_listings: DataFrame) -> DataFrame:
    """Sum the listings' reported review counts by name."""
    return g_listings.groupBy("name").agg(
        zeroifnull(F.sum("num_of_reviews")).alias("reviews")
    )


def count_reviews_by_name(y_listings: DataFrame, y_reviews: DataFrame) -> DataFrame:
    """Count reviews by listing name. Pre-aggregating per store leaves one row per join key."""
    store_counts = y_reviews.groupBy("business_id").count()
    return (
        store_counts.join(y_listings, "business_id")
        .groupBy("name")
        .agg(F.sum("count").alias("reviews"))
    )


def get_top_brands(review_counts: DataFrame, n: int, by: str = "reviews") -> DataFrame:
    """Return the top `n` brands by review count, with a 1-based `brand_rank`. Ties are broken by name."""
    return get_top_n(review_counts, n, (desc(by), "name"), "brand_rank")


def get_common_top_brands(
    g_top_brands: DataFrame, y_top_brands: DataFrame, n: int
) -> DataFrame:
    """Return the brands in both top-`n` lists with both review counts, ranked by G's count."""
    g_counts = g_top_brands.selectExpr("name", "reviews AS reviews_g")
    return get_top_brands(
        g_counts.join(y_top_brands.selectExpr("name", "reviews AS reviews_y"), "name"),
        n,
        "reviews_g",
    )
