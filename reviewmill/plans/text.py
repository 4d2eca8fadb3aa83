"""Text processing reports over the review dumps. `stop_words` defaults to the lexicon's stop words."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from reviewmill.functions.text import clean_text
from reviewmill.operators import terms
from reviewmill.operators.reviews import drop_null_text
from reviewmill.plans.brand import union_dump_records, resolve_stop_words
from reviewmill.sources.inputs import InputsLike, read_repartitioned

__all__ = [
    "clean_review_text",
    "content_tokens",
    "stemmed_tokens",
    "build_vocabulary",
    "bag_of_words",
    "approx_frequent_terms",
]


def _read_all_texts(spark: SparkSession, data: InputsLike) -> DataFrame:
    return drop_null_text(
        union_dump_records(
            read_repartitioned(spark, data, "g_reviews"),
            read_repartitioned(spark, data, "y_reviews"),
        )
    )


def _read_all_documents(
    spark: SparkSession, data: InputsLike, stop_words: Collection[str] | None
) -> DataFrame:
    return terms.with_content_words(
        _read_all_texts(spark, data),
        resolve_stop_words(spark, data, stop_words),
        clean_text("text"),
    )


def read_y_documents(
    spark: SparkSession,
    data: InputsLike,
    stop_words: Collection[str] | None,
    min_length: int = 2,
) -> DataFrame:
    """Return the `review_id` and content words (`terms`) of each Y review."""
    reviews_df = read_repartitioned(spark, data, "y_reviews")
    stop_words = resolve_stop_words(spark, data, stop_words)
    return terms.with_content_words(
        reviews_df, stop_words, clean_text("text"), min_length
    ).select("review_id", "terms")


def clean_review_text(spark: SparkSession, data: InputsLike) -> DataFrame:
    """Clean the review text from both providers for sentiment scoring and topic modeling."""
    return _read_all_texts(spark, data).select(
        "source", "business_id", "user_id", clean_text("text").alias("text")
    )


def content_tokens(
    spark: SparkSession, data: InputsLike, stop_words: Collection[str] | None = None
) -> DataFrame:
    """Return the space-separated content words and token count of each Y review."""
    documents_df = read_y_documents(spark, data, stop_words, min_length=1)
    return documents_df.selectExpr(
        "review_id",
        "array_join(terms, ' ') AS text_processed",
        "size(terms) AS token_count",
    )


def stemmed_tokens(
    spark: SparkSession, data: InputsLike, stop_words: Collection[str] | None = None
) -> DataFrame:
    """Return the stemmed tokens of each Y review, excluding stop words."""
    reviews_df = read_repartitioned(spark, data, "y_reviews")
    stemmed_df = terms.with_stems(
        reviews_df, resolve_stop_words(spark, data, stop_words), clean_text("text")
    )
    return stemmed_df.selectExpr("review_id", "terms AS stems")


def build_vocabulary(
    spark: SparkSession,
    data: InputsLike,
    size: int | None = 1000,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Return the `size` most frequent content words across both dumps (all if None), with their counts."""
    vocabulary_df = terms.index_terms(
        terms.compute_term_statistics(_read_all_documents(spark, data, stop_words)),
        size,
    )
    return vocabulary_df.select("term", "term_index", "occurrences", "reviews")


def bag_of_words(
    spark: SparkSession,
    data: InputsLike,
    size: int = 1000,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Return per-review term counts for the `size` most frequent content words in Y's dump."""
    documents_df = read_y_documents(spark, data, stop_words)
    return terms.bag_of_words(
        documents_df, terms.collect_top_vocabulary(documents_df, size), "review_id"
    )


def approx_frequent_terms(
    spark: SparkSession,
    data: InputsLike,
    min_share: float = 0.002,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Find vocabulary or stop word candidates: terms with at least `min_share` of all content tokens in both dumps.

    Map-side aggregation before the shuffle makes exact counts about as cheap as an approximate sketch.
    """
    return terms.get_frequent_terms(
        _read_all_documents(spark, data, stop_words), min_share
    )
