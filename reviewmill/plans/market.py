"""Market reports: categories, the industry's top brands and competitor ratings.

Reports with an `out` argument also export their result as CSV to `out/<report name>`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, when

from reviewmill.functions.dates import (
    epoch_millis_in_year_range,
    timestamp_string_in_year_range,
)
from reviewmill.operators import market, rivals
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.listings import filter_by_brand
from reviewmill.operators.ranking import with_rank
from reviewmill.plans.brand import union_dump_records
from reviewmill.session import get_output_path
from reviewmill.settings import BEAUTY, DEFAULT_STUDY, Industry, Study
from reviewmill.sources.inputs import InputsLike, read, scan
from reviewmill.sources.writers import publish_csv

__all__ = [
    "category_frequency",
    "industry_categories",
    "state_category_counts",
    "top_brands_listed",
    "top_brands_reviewed",
    "compare_leaderboards",
    "competitor_ratings",
    "competitor_reviewer_overlap",
    "local_competition",
]


def _read_y_listings(spark: SparkSession, data: InputsLike) -> DataFrame:
    return market.with_category_list(read(spark, data, "y_businesses"))


def _count_categories(spark: SparkSession, data: InputsLike) -> DataFrame:
    listings_by_source = {
        "G": read(spark, data, "g_businesses"),
        "Y": _read_y_listings(spark, data),
    }
    categories_df = union_with_label(
        {source: df.select("category") for source, df in listings_by_source.items()},
        "source",
    )
    return market.count_categories(categories_df, "source")


def category_frequency(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Rank each provider's categories by listing count."""
    order = desc("listings"), "category"
    ranked_df = with_rank(
        _count_categories(spark, data), order, "category_rank", by=["source"]
    )
    path = get_output_path(spark, out, "category_frequency")
    return publish_csv(
        ranked_df, path, order_by=["category_rank"], partition_by=["source"]
    )


def industry_categories(
    spark: SparkSession,
    data: InputsLike,
    industry: Industry = BEAUTY,
    out: str | None = None,
) -> DataFrame:
    """Return each provider's categories that match the industry's keywords, with their listing counts."""
    g_filter = market.matches_keywords(
        col("category"), industry.include, industry.exclude + industry.g_exclude
    )
    y_filter = market.matches_keywords(
        col("category"), industry.include, industry.exclude
    )
    matched_df = _count_categories(spark, data).filter(
        when(col("source") == "G", g_filter).otherwise(y_filter)
    )
    path = get_output_path(spark, out, "industry_categories")
    return publish_csv(matched_df, path, order_by=["category"], partition_by=["source"])


def state_category_counts(
    spark: SparkSession, data: InputsLike, pattern: str = "Nightlife"
) -> DataFrame:
    """Count Y listings per state and category. `is_match` flags categories containing a regex match for `pattern`."""
    counts_df = market.count_categories(_read_y_listings(spark, data), "state")
    return counts_df.withColumn("is_match", col("category").rlike(pattern))


def _get_g_top_brands(
    spark: SparkSession, data: InputsLike, industry: Industry, n: int
) -> DataFrame:
    exclude = industry.exclude + industry.g_exclude
    listings_df = market.filter_by_industry(
        read(spark, data, "g_businesses"), industry.include, exclude
    )
    return market.get_top_brands(market.sum_listed_review_counts(listings_df), n)


def _get_y_top_brands(
    spark: SparkSession, data: InputsLike, industry: Industry, n: int
) -> DataFrame:
    listings_df = market.filter_by_industry(
        _read_y_listings(spark, data), industry.include, industry.exclude
    )
    return market.get_top_brands(
        market.count_reviews_by_name(listings_df, read(spark, data, "y_reviews")), n
    )


def _get_common_top_brands(
    spark: SparkSession, data: InputsLike, industry: Industry, n: int
) -> DataFrame:
    return market.get_common_top_brands(
        _get_g_top_brands(spark, data, industry, n),
        _get_y_top_brands(spark, data, industry, n),
        n,
    )


def top_brands_listed(
    spark: SparkSession,
    data: InputsLike,
    industry: Industry = BEAUTY,
    n: int = 100,
    out: str | None = None,
) -> DataFrame:
    """Return the industry's top `n` brands at G, ranked by the review counts reported in their listings."""
    top_brands_df = _get_g_top_brands(spark, data, industry, n)
    return publish_csv(
        top_brands_df,
        get_output_path(spark, out, "top_brands_listed"),
        order_by=["brand_rank"],
    )


def top_brands_reviewed(
    spark: SparkSession,
    data: InputsLike,
    industry: Industry = BEAUTY,
    n: int = 100,
    out: str | None = None,
) -> DataFrame:
    """Return the industry's top `n` brands at Y, ranked by their number of reviews in the dump."""
    top_brands_df = _get_y_top_brands(spark, data, industry, n)
    return publish_csv(
        top_brands_df,
        get_output_path(spark, out, "top_brands_reviewed"),
        order_by=["brand_rank"],
    )


def compare_leaderboards(
    spark: SparkSession,
    data: InputsLike,
    industry: Industry = BEAUTY,
    n: int = 100,
    out: str | None = None,
) -> DataFrame:
    """Return the brands that are in the top `n` at both providers, with both review counts."""
    top_brands_df = _get_common_top_brands(spark, data, industry, n)
    return publish_csv(
        top_brands_df,
        get_output_path(spark, out, "compare_leaderboards"),
        order_by=["brand_rank"],
    )


def competitor_ratings(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    industry: Industry = BEAUTY,
    n: int = 100,
) -> DataFrame:
    """Aggregate reviews, stores, mean rating and review share by provider and year, for brands in both top `n` lists."""
    listings_by_source = {
        "G": read(spark, data, "g_businesses").selectExpr(
            "gmap_id AS business_id", "name"
        ),
        "Y": read(spark, data, "y_businesses").select("business_id", "name"),
    }
    top_brands_df = broadcast(
        _get_common_top_brands(spark, data, industry, n).select("name")
    )
    stores_df = (
        union_with_label(listings_by_source, "source")
        .join(top_brands_df, "name", "left_semi")
        .distinct()
    )

    year_range = study.first_year, study.last_year
    g_dump_df = scan(spark, data, "g_reviews").filter(
        epoch_millis_in_year_range(col("time"), *year_range)
    )
    y_dump_df = read(spark, data, "y_reviews").filter(
        timestamp_string_in_year_range(col("date"), *year_range)
    )
    # Pre-aggregate per store to avoid skew: each join key has only a few rows, however many reviews the store has.
    agg_exprs = (
        expr("count(*) AS reviews"),
        expr("count(stars) AS rated"),
        expr("sum(stars) AS stars"),
    )
    store_stats_df = (
        union_dump_records(g_dump_df, y_dump_df)
        .groupBy("source", "business_id", "year")
        .agg(*agg_exprs)
    )

    grouped_by_brand = store_stats_df.join(
        stores_df, ["source", "business_id"]
    ).groupBy("source", "year", "name")
    brand_stats_df = grouped_by_brand.agg(
        expr("sum(reviews) AS reviews"),
        expr("count(*) AS stores"),
        expr("try_divide(sum(stars), sum(rated)) AS mean_stars"),
    )
    total_reviews = F.sum("reviews").over(Window.partitionBy("source", "year"))
    return brand_stats_df.withColumn("review_share", col("reviews") / total_reviews)


def _read_brand_and_competitors(
    spark: SparkSession, data: InputsLike, study: Study, industry: Industry
) -> tuple[DataFrame, DataFrame]:
    """Read the brand's and its industry's listings from both providers, and all ratings from one to five stars."""

    def select_brand_and_competitors(
        listings_df: DataFrame, exclude: tuple[str, ...]
    ) -> DataFrame:
        matched_df = filter_by_brand(listings_df, study.brand).union(
            market.filter_by_industry(listings_df, industry.include, exclude)
        )
        return matched_df.select("business_id", "name", "latitude", "longitude")

    g_listings_df = read(spark, data, "g_businesses").withColumnRenamed(
        "gmap_id", "business_id"
    )
    listings_by_source = {
        "G": select_brand_and_competitors(
            g_listings_df, industry.exclude + industry.g_exclude
        ),
        "Y": select_brand_and_competitors(
            _read_y_listings(spark, data), industry.exclude
        ),
    }
    records_df = union_dump_records(
        scan(spark, data, "g_reviews"), read(spark, data, "y_reviews")
    )
    ratings_df = records_df.filter("stars BETWEEN 1 AND 5").select(
        "source", "business_id", "user_id", "stars"
    )
    return union_with_label(listings_by_source, "source"), ratings_df


def competitor_reviewer_overlap(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    industry: Industry = BEAUTY,
) -> DataFrame:
    """Report which competitors the brand's reviewers also rate, and whether they rate them above the brand.

    Ratings from all years are included. Each reviewer counts once per business name, using their mean rating.
    """
    return rivals.compute_reviewer_overlap(
        *_read_brand_and_competitors(spark, data, study, industry), study.brand
    )


def local_competition(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    industry: Industry = BEAUTY,
    max_km: float = 10.0,
) -> DataFrame:
    """Compare each of the brand's stores with competitor stores within `max_km` at the same provider.

    Ratings from all years are included. `better_rivals` is null for a store with no ratings.
    """
    return rivals.compare_local_competitors(
        *_read_brand_and_competitors(spark, data, study, industry), study.brand, max_km
    )
