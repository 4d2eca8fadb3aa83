"""Tests for sentiment models: lexicon-based, user-supplied Python, and trained on star ratings."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reviewmill.jobs.training import load_trained_model, train_sentiment_model
from reviewmill.operators.sentiment import LOGITS, BatchModel, LexiconModel, classify
from reviewmill.plans import brand_sql, sentiment, sentiment_sql, topics
from reviewmill.sources.inputs import Inputs, read
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_inputs,
    physical_plan,
)

TEST_REVIEWS_SQL = f"""
SELECT review_id, (stars >= 4)::INT AS label FROM y_reviews
WHERE text IS NOT NULL AND year({brand_sql.Y_POSTED_TIMESTAMP}) >= 2021 AND (stars <= 2 OR stars >= 4) AND NOT isnan(stars)"""


def test_lexicon_too_large_to_inline_matches_reference_sql(
    spark, awkward, large_lookups
):
    model = LexiconModel(read(spark, awkward, "lexicon"), max_inline_bytes=20)
    assert_matches_sql(
        sentiment.classify_reviews(spark, awkward, model),
        awkward,
        sentiment_sql.CLASSIFIED_REVIEWS,
    )


def test_lexicon_with_100k_terms_scores_without_join(spark):
    model = LexiconModel(
        spark.range(1, 100_001).selectExpr("concat('t', id) AS term", "id AS weight")
    )
    scored = classify(make_df(spark, "text string", [("t7 t100000 other",)]), model)
    assert "Join" not in physical_plan(scored)
    assert_same_rows(scored.select(*LOGITS), [(0.0, 100_007.0)])


def make_allowlist_model(*allowed_texts: str) -> BatchModel:
    def predict(texts: np.ndarray) -> list[list[float]]:
        if unexpected_texts := set(texts).difference(allowed_texts):
            raise ValueError(f"the model was given {unexpected_texts}")
        return [[1.0, 2.0 * ("lovely" in text)] for text in texts]

    return BatchModel(lambda: predict)


def test_facet_filters_are_applied_before_inference(spark):
    def make_review(store: str, year: int, stars: float, text: str) -> dict:
        return {
            "business_id": store,
            "stars": stars,
            "text": text,
            "date": f"{year}-05-01 10:00:00",
        }

    data = make_inputs(
        spark,
        y_businesses=[
            {"business_id": state, "name": "Acme Beauty", "state": state}
            for state in ("CA", "NV")
        ],
        y_reviews=[
            make_review("CA", 2020, 1.0, "rude staff"),
            make_review("CA", 2020, 2.0, "lovely scent"),
            make_review("CA", 2020, 5.0, "five stars"),
            make_review("CA", 2019, 1.0, "other year"),
            make_review("NV", 2020, 1.0, "other state"),
        ],
    )
    negative = sentiment.filter_facets(
        spark, data, model=make_allowlist_model("rude staff", "lovely scent")
    )
    assert_same_rows(
        negative.select("text", "sentiment_label", "state"),
        [("rude staff", "negative", "california")],
    )
    five_star = sentiment.filter_business_stars(
        spark, data, model=make_allowlist_model("five stars")
    )
    assert_same_rows(five_star.select("text"), [("five stars",)])

    unlabelled = topics.topics_for_selection(spark, data, model=make_allowlist_model())
    assert {row.term for row in unlabelled.collect()} == {
        "rude",
        "staff",
        "lovely",
        "scent",
        "five",
        "stars",
    }
    selection = {"stars": [2, 5], "sentiment_label": ["positive"]}
    labelled = topics.topics_for_selection(
        spark, data, selection, model=make_allowlist_model("lovely scent", "five stars")
    )
    assert {row.term for row in labelled.collect()} == {"lovely", "scent"}


def test_batch_model_accepts_custom_predict_function(spark):
    model = BatchModel(
        lambda: lambda texts: np.array([[3.0, len(text)] for text in texts]),
        batch_size=2,
    )
    texts = {"long": "Lovely!", "tie": "Meh", "empty": "", "none": None}
    data = make_inputs(
        spark,
        y_reviews=[{"review_id": key, "text": text} for key, text in texts.items()],
    )
    assert_same_rows(
        sentiment.classify_reviews(spark, data, model),
        [
            ("long", 3.0, 6.0, 1, "positive"),
            ("tie", 3.0, 3.0, 0, "negative"),
            ("empty", 3.0, 0.0, 0, "negative"),
        ],
    )


def test_batch_model_deduplicates_texts_within_batch(spark):
    model = BatchModel(
        lambda: lambda texts: [[float(len(texts)), float(len(text))] for text in texts]
    )
    reviews = make_df(spark, "text string", [("great",), ("ok",), ("great",)]).coalesce(
        1
    )
    assert_same_rows(
        classify(reviews, model).select(*LOGITS), [(2.0, 5.0), (2.0, 2.0), (2.0, 5.0)]
    )


def test_trained_model_is_accurate_on_holdout_and_scores_after_reload(
    spark, sample, tmp_path
):
    predictions = train_sentiment_model(spark, sample, out=str(tmp_path)).toPandas()
    accuracy_by_class = (
        (predictions.sentiment == predictions.label).groupby(predictions.label).mean()
    )
    assert accuracy_by_class.min() > 0.8

    by_stars = sentiment.sentiment_by_stars(
        spark, sample, model=load_trained_model(spark, str(tmp_path))
    )
    positive_shares = {
        row.stars: row.positive_share
        for row in by_stars.where("source = 'G'").collect()
    }
    assert positive_shares[1.0] < 0.25 and positive_shares[5.0] > 0.75


def test_holdout_labels_do_not_leak_into_training(spark, sample, tmp_path):
    reviews = read(spark, sample, "y_reviews")
    flipped = reviews.withColumn("stars", expr("if(date >= '2021', 6 - stars, stars)"))
    train_sentiment_model(spark, sample, out=f"{tmp_path}/a")
    train_sentiment_model(spark, Inputs().using(y_reviews=flipped), out=f"{tmp_path}/b")
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{model}/term_weights") for model in "ab")
    )


def test_every_holdout_review_gets_consistent_prediction(spark, awkward):
    predictions = train_sentiment_model(spark, awkward)
    assert_matches_sql(
        predictions.select("review_id", "label"), awkward, TEST_REVIEWS_SQL
    )
    for row in predictions.collect():
        assert 0 <= row.positive_probability <= 1
        assert row.sentiment == (row.positive_probability > 0.5)


@pytest.mark.parametrize(
    "training_stars", [[], [5.0]], ids=["no training reviews", "one class"]
)
def test_insufficient_training_data_returns_default_predictions(spark, training_stars):
    training_reviews = [
        {"stars": stars, "text": "good", "date": "2020-01-01 00:00:00"}
        for stars in training_stars
    ]
    holdout_review = {
        "review_id": "r",
        "stars": 1.0,
        "text": "unseen",
        "date": "2021-01-01 00:00:00",
    }
    predictions = train_sentiment_model(
        spark, make_inputs(spark, y_reviews=[*training_reviews, holdout_review])
    )
    assert_same_rows(predictions, [("r", 0, 0.5, 0, "negative")])
