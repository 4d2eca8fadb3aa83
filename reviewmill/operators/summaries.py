"""Rating and sentiment summaries. Reviews are aggregated before any ranking or comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, try_divide

from reviewmill.operators.ranking import with_rank


def mean_stars(reviews: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the review count (`reviews`) and mean rating (`mean_stars`) for each group."""
    return reviews.groupBy(*by).agg(
        count("*").alias("reviews"), avg("stars").alias("mean_stars")
    )


def compute_store_totals(g_dump: DataFrame) -> DataFrame:
    """Return review counts, mean rating and latest review time per store in provider G's dump (batch or streaming)."""
    return g_dump.groupBy("gmap_id").agg(
        count("*").alias("reviews"),
        count("text").alias("with_text"),
        count("rating").alias("rated"),
        avg("rating").alias("mean_stars"),
        F.max("time").alias("last_time"),
    )


def summarize_sentiment(scored_reviews: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the review count, positive count, positive share and mean rating for each group."""
    review_count = count("*")
    positive_count = count_if(col("sentiment") == 1)
    return scored_reviews.groupBy(*by).agg(
        review_count.alias("reviews"),
        positive_count.alias("positive"),
        (positive_count / review_count).alias("positive_share"),
        avg("stars").alias("mean_stars"),
    )


def store_scorecard(enriched_reviews: DataFrame) -> DataFrame:
    """Return each store's sentiment summary, with its `state_rank` within its source and state."""
    store_summary = summarize_sentiment(
        enriched_reviews, ["source", "business_id", "city", "state"]
    )
    order_by = desc("positive_share"), desc("reviews"), "business_id"
    return with_rank(store_summary, order_by, "state_rank", by=["source", "state"])


def _previous_period_value(
    value: Column | str, period: Column, by: Sequence[str]
) -> Column:
    """Return `value` for the immediately preceding period, or null if that period has no row.

    The size of each window partition is bounded by the number of calendar periods.
    """
    return F.max(value).over(
        Window.partitionBy(*by).orderBy(period).rangeBetween(-1, -1)
    )


def compute_monthly_trend(scored_reviews: DataFrame) -> DataFrame:
    """Summarize sentiment by source and month, with the prior calendar month's positive share as `previous_share`."""
    monthly_summary = summarize_sentiment(
        scored_reviews.dropna(subset=["year", "month"]), ["source", "year", "month"]
    )
    previous_share = _previous_period_value(
        "positive_share", F.expr("year * 12 + month"), ["source"]
    )
    return monthly_summary.withColumn("previous_share", previous_share)


def compute_yearly_kpis(scored_reviews: DataFrame, target_stars: float) -> DataFrame:
    """Return five KPIs per source and year, each with its `value` and year-over-year `change`.

    - `reviews`: the number of reviews.
    - `mean_stars`: the mean rating.
    - `positive_share`: the share of reviews with positive sentiment.
    - `net_rating`: the share of five-star ratings minus the share with three stars or fewer, from -1 to 1.
    - `stores_on_target`: the share of rated stores whose mean rating is at least `target_stars`.
    """
    store_totals = scored_reviews.groupBy("source", "year", "business_id").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count_if(sentiment = 1) AS positive"),
        F.expr("count(stars) AS rated"),
        F.expr("sum(stars) AS stars"),
        F.expr("count_if(stars = 5) - count_if(stars <= 3) AS net"),
    )
    kpi_exprs = {
        "reviews": F.sum("reviews").cast("double"),
        "mean_stars": F.expr("try_divide(sum(stars), sum(rated))"),
        "positive_share": F.expr("sum(positive) / sum(reviews)"),
        "net_rating": F.expr("try_divide(sum(net), sum(rated))"),
        "stores_on_target": avg(
            (try_divide("stars", "rated") >= target_stars).cast("double")
        ),
    }
    yearly_kpis = store_totals.groupBy("source", "year").agg(
        *(expr.alias(name) for name, expr in kpi_exprs.items())
    )
    unpivoted_df = yearly_kpis.unpivot(
        ["source", "year"], list(kpi_exprs), "kpi", "value"
    )
    return unpivoted_df.withColumn(
        "change",
        col("value") - _previous_period_value("value", col("year"), ["source", "kpi"]),
    )
