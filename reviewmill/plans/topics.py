"""Topic modeling reports. Each report filters its reviews before fitting the vocabulary and topics on them."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewmill.functions.text import clean_text
from reviewmill.operators import facets, feeds, terms, topics
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.sentiment import SentimentModel
from reviewmill.operators.summaries import summarize_sentiment
from reviewmill.operators.topics import (
    DEFAULT_TOPIC_SETTINGS,
    TopicModel,
    TopicSettings,
)
from reviewmill.plans.brand import BrandTables, resolve_stop_words
from reviewmill.plans.text import read_y_documents
from reviewmill.session import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    new_scratch_path,
)
from reviewmill.settings import DEFAULT_STUDY, FOCUS_FACETS, Study
from reviewmill.sources.inputs import InputsLike, read_repartitioned

__all__ = [
    "topics_for_selection",
    "topics_by_sentiment",
    "corpus_topics",
    "fit_topic_model",
    "document_topics",
    "assign_feed_topics",
    "sentiment_by_topic",
]

_SENTIMENT_LABELS = ("positive", "negative")


def topics_for_selection(
    spark: SparkSession,
    data: InputsLike,
    selection: facets.FacetSelection = FOCUS_FACETS,
    settings: TopicSettings = DEFAULT_TOPIC_SETTINGS,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Fit topics on the brand's reviews that match a facet selection and return the top ten terms per topic.

    The sentiment model runs only if the selection includes a sentiment label, and only after the other facet filters.
    """
    selected_df = BrandTables(spark, data, study).selected(
        selection, model, labelled=False
    )
    return topics.top_topic_terms(
        terms.with_content_words(
            selected_df, resolve_stop_words(spark, data, stop_words)
        ),
        settings,
    )


def topics_by_sentiment(
    spark: SparkSession,
    data: InputsLike,
    settings: TopicSettings = DEFAULT_TOPIC_SETTINGS,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Fit separate topic models on positive and negative reviews and return the top terms per topic."""
    scored_df = BrandTables(spark, data, study).scored(model)
    documents_df = terms.with_content_words(
        scored_df, resolve_stop_words(spark, data, stop_words)
    )
    documents_df = checkpoint(documents_df.select("sentiment_label", "terms"))
    fit_actions = (
        partial(
            topics.top_topic_terms,
            documents_df.filter(documents_df.sentiment_label == label),
            settings,
        )
        for label in _SENTIMENT_LABELS
    )
    return union_with_label(
        dict(zip(_SENTIMENT_LABELS, run_concurrently(spark, *fit_actions))),
        "sentiment_label",
    )


def corpus_topics(
    spark: SparkSession,
    data: InputsLike,
    stores: Collection[str] = (),
    stars: float | None = None,
    n_topics: int = 5,
    study: Study = DEFAULT_STUDY,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Return ten stemmed keywords per topic for the brand's scored reviews, optionally filtered by stores and rating.

    The vocabulary has no minimum frequency. To use a CSV export, with or without an index column, pass it as the
    `scored_reviews` dataset.
    """
    selected_df = facets.filter_by_facets(
        BrandTables(spark, data, study).scorable(),
        facets.build_store_rating_selection(stores, stars),
    )
    documents_df = terms.with_stems(
        selected_df, resolve_stop_words(spark, data, stop_words)
    )
    return topics.fit_full_vocabulary_keywords(documents_df, n_topics)


def fit_topic_model(
    spark: SparkSession,
    data: InputsLike,
    settings: TopicSettings = DEFAULT_TOPIC_SETTINGS,
    stop_words: Collection[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Fit topics on all of Y's reviews, save the model to `out`, and return each term's probability in each topic."""
    topic_model = topics.fit_topics(read_y_documents(spark, data, stop_words), settings)
    topic_model.save(resolve_output_dir(spark, out, "topic_model"))
    return topic_model.term_weights().selectExpr(
        "topic", "term", "occurrences AS corpus_occurrences", "probability"
    )


def document_topics(
    spark: SparkSession,
    data: InputsLike,
    settings: TopicSettings = DEFAULT_TOPIC_SETTINGS,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Fit topics on all of Y's reviews and return the topic distribution of each review with an in-vocabulary term."""
    documents_df = checkpoint(
        read_y_documents(spark, data, stop_words).select("review_id", "terms")
    )
    distributions_df = topics.fit_topics(documents_df, settings).with_topic_shares(
        documents_df
    )
    shares_df = distributions_df.selectExpr(
        "review_id", "token_count", "posexplode(topic_shares) AS (topic, topic_share)"
    )
    return shares_df.select("review_id", "topic", "token_count", "topic_share")


def assign_feed_topics(
    spark: SparkSession,
    data: InputsLike,
    model_folder: str | None = None,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Assign each Y feed review its dominant topic from a saved model, or null if it has no in-vocabulary terms.

    If `model_folder` is None, a model is first fitted on Y's dump and saved. Feed data never updates the model.
    """
    stop_words = resolve_stop_words(spark, data, stop_words)
    if model_folder is None:
        model_folder = new_scratch_path(spark, "topic_model")
        fit_topic_model(spark, data, stop_words=stop_words, out=model_folder)
    entries_df = feeds.y_entries(read_repartitioned(spark, data, "y_feed")).select(
        "item_id", "entry_index", "text"
    )
    documents_df = terms.with_content_words(entries_df, stop_words, clean_text("text"))
    assigned_df = TopicModel.load(spark, model_folder).with_main_topic(documents_df)
    return assigned_df.select(
        "item_id", "entry_index", "token_count", "topic", "topic_share"
    )


def sentiment_by_topic(
    spark: SparkSession,
    data: InputsLike,
    settings: TopicSettings = DEFAULT_TOPIC_SETTINGS,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Aggregate the sentiment and ratings of the brand's reviews by topic, with each topic's keywords.

    Reviews are grouped by dominant topic. Those with no in-vocabulary terms are grouped under a null topic.
    """
    scored_df = BrandTables(spark, data, study).scored(model)
    documents_df = terms.with_content_words(
        scored_df, resolve_stop_words(spark, data, stop_words)
    )
    documents_df = checkpoint(documents_df.select("sentiment", "stars", "terms"))
    topic_model = topics.fit_topics(documents_df, settings)
    keywords_df = topics.aggregate_keywords(
        topics.get_top_topic_terms(topic_model.term_weights(), 10)
    )
    return summarize_sentiment(
        topic_model.with_main_topic(documents_df), ["topic"]
    ).join(keywords_df, "topic", "left")
