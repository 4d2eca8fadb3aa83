"""Train a sentiment model on review text, using the star ratings as labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill import schemas
from reviewmill.functions.dates import timestamp_string_in_year_range
from reviewmill.functions.text import clean_text
from reviewmill.operators import training
from reviewmill.operators.sentiment import LexiconModel, classify
from reviewmill.session import checkpoint_with_metrics, resolve_output_dir
from reviewmill.sources.inputs import InputsLike, read_repartitioned
from reviewmill.sources.readers import read_parquet
from reviewmill.sources.writers import write_parquet

__all__ = ["train_sentiment_model"]

logger = logging.getLogger(__name__)


def load_trained_model(spark: SparkSession, folder: str) -> LexiconModel:
    """Load the model that `train_sentiment_model` saved to `folder`, for use in any scoring job."""
    return LexiconModel(
        read_parquet(spark, f"{folder}/term_weights", schemas.TERM_WEIGHTS),
        training.WEIGHT_UNIT,
    )


def train_sentiment_model(
    spark: SparkSession,
    data: InputsLike,
    first_test_year: int = 2021,
    out: str | None = None,
) -> DataFrame:
    """Train on Y's clearly rated reviews before `first_test_year`, save the model to `out`, and evaluate on the rest.

    Returns the saved model's prediction for each test review, and logs its accuracy per class.
    """
    out = resolve_output_dir(spark, out, "sentiment_model")
    labelled_df = training.with_star_labels(
        read_repartitioned(spark, data, "y_reviews")
    )
    cleaned_text = clean_text("text")
    train_df = labelled_df.filter(
        timestamp_string_in_year_range(col("date"), 1, first_test_year - 1)
    )
    test_df = labelled_df.filter(
        timestamp_string_in_year_range(col("date"), first_test_year, 9999)
    )
    write_parquet(
        training.fit_naive_bayes_weights(train_df, cleaned_text), f"{out}/term_weights"
    )

    scored_df = classify(
        test_df.select("review_id", "label", "text"),
        load_trained_model(spark, out),
        cleaned_text,
    )
    probability = training.positive_probability().alias("positive_probability")
    predictions_df, accuracy = checkpoint_with_metrics(
        scored_df.select(
            "review_id", "label", probability, "sentiment", "sentiment_label"
        ),
        negative=training.class_accuracy(0),
        positive=training.class_accuracy(1),
    )
    logger.info("accuracy per class on the test reviews: %s", accuracy)
    return predictions_df
