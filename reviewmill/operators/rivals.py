"""Compare a brand with its competitors by reviewer overlap and store proximity.

`listings` have source, business_id, name and coordinates. `ratings` have source, business_id, user_id and stars.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from reviewmill.functions.geo import has_valid_coordinates
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.operators.spatial import COORDINATES, join_within_radius
from reviewmill.session import checkpoint

_STORE_KEY = ["source", "business_id"]


def compute_reviewer_overlap(
    listings: DataFrame, ratings: DataFrame, brand: str
) -> DataFrame:
    """For each source and competitor, count the reviewers shared with `brand` and compare their scores for both.

    A user's score for a business name is their mean rating of its stores. Each score is joined only to the same
    user's score for `brand`, which avoids an all-pairs join of business names.
    """
    name_lookup = Lookup.saved(listings.select(*_STORE_KEY, "name").distinct())
    named_ratings = join_lookup(
        ratings.filter("user_id IS NOT NULL"), name_lookup, _STORE_KEY, stored=True
    )
    user_scores = checkpoint(
        named_ratings.groupBy("source", "user_id", "name").agg(
            avg("stars").alias("score")
        )
    )
    brand_scores = user_scores.filter(col("name") == brand).selectExpr(
        "source", "user_id", "score AS brand_score"
    )
    reviewer_counts = brand_scores.groupBy("source").agg(count("*").alias("audience"))

    overlap = (
        user_scores.filter(col("name") != brand)
        .join(brand_scores, ["source", "user_id"])
        .groupBy("source", "name")
        .agg(
            expr("count(*) AS shared_reviewers"),
            expr("avg(brand_score) AS brand_stars"),
            expr("avg(score) AS competitor_stars"),
            expr("count_if(score > brand_score) AS prefer_competitor"),
        )
    )
    reviewer_share = expr("shared_reviewers / audience AS reviewer_share")
    return overlap.join(broadcast(reviewer_counts), "source").select(
        *overlap.columns[:3], reviewer_share, *overlap.columns[3:]
    )


def _build_store_sites(
    listings: DataFrame, ratings: DataFrame, is_brand: Column
) -> DataFrame:
    """Return one row per store and `is_own` flag, with rating aggregates and location columns.

    `spots` holds the store's distinct listed coordinates, and `site` is a hash of `source` and `spots`.
    """
    rating_totals = ratings.groupBy(*_STORE_KEY).agg(
        F.sum("stars").alias("stars"), count("*").alias("ratings")
    )
    locations = sort_array(collect_set(struct(*COORDINATES))).alias("spots")
    stores = (
        listings.filter(has_valid_coordinates())
        .groupBy(*_STORE_KEY, is_brand.alias("is_own"))
        .agg(locations)
    )
    site_key = unhex(sha2(to_json(struct("source", "spots")), 256))
    return stores.join(rating_totals, _STORE_KEY, "left").withColumns(
        {"site": site_key, "mean_stars": expr("stars / ratings")}
    )


def compare_local_competitors(
    listings: DataFrame, ratings: DataFrame, brand: str, radius_km: float
) -> DataFrame:
    """Compare each of the brand's stores with its competitors within `radius_km`.

    Returns the store's mean rating, the number of competitors, their pooled mean rating and how many are rated higher.

    Stores with identical coordinates are grouped into one site, and the spatial join runs on sites. A running total
    over each site's ratings then counts the higher-rated competitors. This avoids a join explosion when many listings
    share the same default coordinates.
    """
    stores = checkpoint(_build_store_sites(listings, ratings, col("name") == brand))
    brand_stores = stores.filter("is_own")
    competitors = stores.filter("NOT is_own").withColumnRenamed("site", "rival_site")

    def explode_locations(df: DataFrame, site_col: str) -> DataFrame:
        return df.select("source", site_col, inline("spots")).distinct()

    nearby_pairs = join_within_radius(
        explode_locations(brand_stores, "site"),
        explode_locations(competitors, "rival_site"),
        radius_km,
        by=["source"],
    )
    site_pairs = checkpoint(nearby_pairs.select("site", "target.rival_site").distinct())
    sum_exprs = (
        expr("sum(rivals) AS rivals"),
        expr("sum(stars) AS stars"),
        expr("sum(ratings) AS ratings"),
    )
    competitor_totals = (
        competitors.withColumn("rivals", lit(1))
        .groupBy("rival_site", "mean_stars")
        .agg(*sum_exprs)
    )
    brand_ratings = brand_stores.select("site", "mean_stars").distinct()
    local_ratings = site_pairs.join(competitor_totals, "rival_site").unionByName(
        brand_ratings, allowMissingColumns=True
    )

    site_window = Window.partitionBy("site")
    higher_rated_window = site_window.orderBy(
        desc_nulls_last("mean_stars")
    ).rowsBetween(Window.unboundedPreceding, -1)
    competitor_stats = (
        local_ratings.groupBy("site", "mean_stars")
        .agg(*sum_exprs)
        .select(
            struct("site", "mean_stars").alias("standing"),
            *(
                zeroifnull(F.sum(name).over(site_window)).alias(f"near_{name}")
                for name in ("rivals", "stars", "ratings")
            ),
            when(
                isnotnull("mean_stars"),
                zeroifnull(F.sum("rivals").over(higher_rated_window)),
            ).alias("better_rivals"),
        )
    )

    # A store also listed nearby under another name was counted as its own competitor, so subtract these self-matches.
    self_matches = brand_stores.join(
        competitors.select(*_STORE_KEY, "rival_site"), _STORE_KEY
    ).join(site_pairs, ["site", "rival_site"], "left_semi")
    flagged_stores = brand_stores.join(
        self_matches.select(*_STORE_KEY, lit(1).alias("twin")), _STORE_KEY, "left"
    )
    joined_df = join_lookup(
        flagged_stores.withColumn("standing", struct("site", "mean_stars")),
        competitor_stats,
        "standing",
    )
    return joined_df.selectExpr(
        *_STORE_KEY,
        "mean_stars",
        "near_rivals - zeroifnull(twin) AS rivals",
        "try_divide(near_stars - zeroifnull(twin * stars), near_ratings - zeroifnull(twin * ratings))"
        " AS rival_mean_stars",
        "better_rivals",
    )
