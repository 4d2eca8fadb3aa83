"""Reports on sentiment-scored reviews.

The reports conform and score the raw data, using the lexicon weights unless a `model` is given. If `data` provides
`topic_input` or `scored_reviews`, that table is read as is instead, and passing a model or study raises an error.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from reviewmill.functions.text import clean_text
from reviewmill.operators import facets, summaries, terms
from reviewmill.operators.neural import load_onnx_classifier
from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.operators.sentiment import LOGITS, SentimentModel, classify
from reviewmill.plans.brand import BrandTables, load_default_model, resolve_stop_words
from reviewmill.session import repartition_if_small
from reviewmill.settings import DEFAULT_STUDY, FOCUS_FACETS, Study
from reviewmill.sources.inputs import InputsLike, read_repartitioned

__all__ = [
    "classify_reviews",
    "classify_with_pretrained_model",
    "facet_values",
    "filter_facets",
    "filter_business_stars",
    "store_scorecard",
    "monthly_sentiment_trend",
    "sentiment_by_stars",
    "top_terms_by_sentiment",
    "dashboard_kpis",
]

FOCUS_COMPLAINT_FACETS = {
    **FOCUS_FACETS,
    "stars": (1, 2, 3),
    "sentiment_label": ("negative",),
}


def classify_reviews(
    spark: SparkSession, data: InputsLike, model: SentimentModel | None = None
) -> DataFrame:
    """Return both logits and the predicted sentiment for every review with text in the Y dump."""
    reviews = read_repartitioned(spark, data, "y_reviews").select("review_id", "text")
    classified = classify(
        reviews, model or load_default_model(spark, data), clean_text("text")
    )
    return classified.select("review_id", *LOGITS, "sentiment", "sentiment_label")


def classify_with_pretrained_model(
    spark: SparkSession,
    data: InputsLike,
    model_folder: str,
    max_tokens: int = 512,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Add logits and sentiment to the brand's conformed reviews using the ONNX classifier in `model_folder`."""
    model = load_onnx_classifier(spark, model_folder, max_tokens)
    return classify(
        repartition_if_small(BrandTables(spark, data, study).all_reviews()), model
    )


def facet_values(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Return the ordered distinct values of each of the topic explorer's eight facets."""
    return facets.facet_values(BrandTables(spark, data, study).enriched(model))


def filter_facets(
    spark: SparkSession,
    data: InputsLike,
    selection: facets.FacetSelection = FOCUS_COMPLAINT_FACETS,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Filter enriched reviews by `selection`, which may use any of the eight facets. Only candidate rows are scored."""
    return BrandTables(spark, data, study).selected(selection, model)


def _get_most_reviewed_store_ids(reviews: DataFrame, n: int) -> list[str]:
    """Return the IDs of the `n` most reviewed stores per source, breaking ties by lowest ID."""
    counts = reviews.groupBy("source", "business_id").count()
    top_stores = get_top_n_per_group(
        counts, n, ["source"], (desc("count"), "business_id"), "rank"
    )
    return [store.business_id for store in top_stores.collect()]


def filter_business_stars(
    spark: SparkSession,
    data: InputsLike,
    stores: Collection[str] | None = None,
    stars: float | None = 5.0,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Return scored reviews filtered by `stars` and `stores` (default: each provider's three most reviewed stores).

    An empty `stores` selects all stores, and `stars=None` selects all ratings. Only matching reviews are scored.
    """
    brand = BrandTables(spark, data, study)
    stores = (
        _get_most_reviewed_store_ids(brand.scorable(), 3) if stores is None else stores
    )
    return brand.scored(model, only=facets.build_store_rating_selection(stores, stars))


def store_scorecard(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Summarize ratings and sentiment for each of the brand's stores, ranked within provider and state."""
    return summaries.store_scorecard(BrandTables(spark, data, study).enriched(model))


def monthly_sentiment_trend(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    with_feeds: bool = True,
) -> DataFrame:
    """Return the monthly share of positive reviews across the dumps and feeds.

    Feeds cannot be combined with a precomputed table. Set `with_feeds=False` to report on only that table's months.
    """
    return summaries.compute_monthly_trend(
        BrandTables(spark, data, study).scored(model, with_feeds)
    )


def sentiment_by_stars(
    spark: SparkSession,
    data: InputsLike,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Count sentiment labels per provider and rating, to compare model predictions with customer ratings."""
    summary = summaries.summarize_sentiment(
        BrandTables(spark, data, study).scored(model), ["source", "stars"]
    )
    label_counts = summary.withColumn("negative", expr("reviews - positive"))
    return label_counts.select(
        "source", "stars", "reviews", "positive", "negative", "positive_share"
    )


def top_terms_by_sentiment(
    spark: SparkSession,
    data: InputsLike,
    n: int = 10,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Return the `n` most frequent content words in the brand's reviews per state and sentiment label."""
    enriched = BrandTables(spark, data, study).enriched(model)
    documents = terms.with_content_words(
        enriched, resolve_stop_words(spark, data, stop_words)
    )
    return terms.get_top_terms(documents, ["state", "sentiment_label"], n)


def dashboard_kpis(
    spark: SparkSession,
    data: InputsLike,
    target_stars: float = 4.0,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Compute the five dashboard KPIs per provider and year, with their year-over-year change.

    The KPIs are volume, mean rating, positive share, net rating and the share of stores rated at least `target_stars`.
    """
    return summaries.compute_yearly_kpis(
        BrandTables(spark, data, study).scored(model), target_stars
    )
