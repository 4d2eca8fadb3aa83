"""Binary sentiment classification with a pluggable model."""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    crc32,
    explode,
    expr,
    inline,
    sha2,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType

from reviewmill.functions.fields import nested_literal
from reviewmill.functions.text import words
from reviewmill.operators.joins import Lookup, fits_size_limit, join_lookup

LOGITS = ("negative_logit", "positive_logit")

# Maps an array of n texts to an n x 2 array of logits, negative first.
Predictor = Callable[[np.ndarray], np.ndarray]


class SentimentModel(Protocol):
    """Interface for models that produce a negative and a positive logit for each text."""

    def with_logits(self, reviews: DataFrame, cleaned: Column) -> DataFrame:
        """Add the double columns `negative_logit` and `positive_logit` for the non-null text `cleaned`."""


class LexiconModel:
    """A linear model over a table of (term, weight): each logit sums the weights of one sign over all words.

    A lexicon of up to `max_inline_bytes` (about half a million terms by default) is inlined in the query plan, so
    scoring is a pure JVM projection. A larger lexicon is joined to the words of each distinct text. Weights are
    integers, scaled by `unit` after summing, so the sums are exact.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        unit: float = 1.0,
        max_inline_bytes: int = 8 * 1024 * 1024,
    ):
        self._unit = unit
        weights = lexicon.filter("weight != 0").select("term", "weight")
        self._weights = (
            dict(weights.collect())
            if fits_size_limit(weights, max_inline_bytes)
            else Lookup.of(weights)
        )

    def with_logits(self, reviews: DataFrame, cleaned: Column) -> DataFrame:
        add_sums = (
            self._sums_by_join
            if isinstance(self._weights, Lookup)
            else self._sums_in_place
        )
        return add_sums(reviews, cleaned).withColumns(
            {logit: zeroifnull(logit) * self._unit for logit in LOGITS}
        )

    def _sums_in_place(self, reviews: DataFrame, cleaned: Column) -> DataFrame:
        # Spark map lookups are linear scans, so hash the terms into buckets of about two entries each.
        buckets: list[dict[str, int]] = [{} for _ in range(len(self._weights) // 2 + 1)]
        for term, weight in self._weights.items():
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weight
        hash_table = nested_literal(buckets, "array<map<string,bigint>>")

        def get_weight(word: Column) -> Column:
            return try_element_at(
                hash_table[(crc32(word) % len(buckets)).cast("int")], word
            )

        logit_sums = struct(
            expr(
                "aggregate(weights, 0L, (total, weight) -> total - least(weight, 0)) AS negative_logit"
            ),
            expr(
                "aggregate(weights, 0L, (total, weight) -> total + greatest(weight, 0)) AS positive_logit"
            ),
        )
        weighted_df = reviews.withColumn(
            "weights", array_compact(transform(words(cleaned), get_weight))
        )
        # A generator is evaluated once per row, so a later filter on the label cannot push a copy down to the scan.
        return weighted_df.select(*reviews.columns, inline(array(logit_sums)))

    def _sums_by_join(self, reviews: DataFrame, cleaned: Column) -> DataFrame:
        keyed_reviews = reviews.withColumns(
            {"cleaned": cleaned, "text_key": unhex(sha2(cleaned, 256))}
        )
        tokens = (
            keyed_reviews.select("text_key", "cleaned")
            .distinct()
            .withColumn("term", explode(words("cleaned")))
        )
        logit_sums = expr("-sum(least(weight, 0)) AS negative_logit"), expr(
            "sum(greatest(weight, 0)) AS positive_logit"
        )
        text_logits = (
            join_lookup(tokens.drop("cleaned"), self._weights, "term")
            .groupBy("text_key")
            .agg(*logit_sums)
        )
        return join_lookup(keyed_reviews, text_logits, "text_key", "left").select(
            *reviews.columns, *LOGITS
        )


def _deduplicate_predictor_inputs(
    load_predictor: Callable[[], Predictor],
) -> Callable[[], Predictor]:
    """Wrap a loader so that its predictor scores each distinct text only once per batch.

    Short reviews such as 'great' are often duplicated.
    """

    def load_wrapped_predictor() -> Predictor:
        predict = load_predictor()

        def predict_distinct(texts: np.ndarray) -> np.ndarray:
            distinct_texts, inverse_indices = np.unique(texts, return_inverse=True)
            return np.asarray(predict(distinct_texts))[inverse_indices]

        return predict_distinct

    return load_wrapped_predictor


@dataclass(frozen=True)
class BatchModel:
    """A Python model for batch inference. `load` runs once per worker and returns the batch prediction function."""

    load: Callable[[], Predictor]
    batch_size: int = 512

    def with_logits(self, reviews: DataFrame, cleaned: Column) -> DataFrame:
        load_predictor = _deduplicate_predictor_inputs(self.load)
        predict_udf = predict_batch_udf(
            load_predictor,
            return_type=ArrayType(DoubleType()),
            batch_size=self.batch_size,
        )
        # Mark the UDF as nondeterministic so the optimizer does not copy it into filters and run the model twice.
        predictions = reviews.withColumn(
            "logits", predict_udf.asNondeterministic()(cleaned)
        )
        return predictions.withColumns(
            {logit: col("logits")[i] for i, logit in enumerate(LOGITS)}
        ).drop("logits")


def sentiment_label(sentiment: Column) -> Column:
    """Return 'positive' for class 1 and 'negative' otherwise. There is no neutral class."""
    return when(sentiment == 1, "positive").otherwise("negative")


def classify(
    reviews: DataFrame, model: SentimentModel, cleaned: Column | None = None
) -> DataFrame:
    """Drop reviews with null `text`, then add both logits, `sentiment` and `sentiment_label`.

    `sentiment` is the class with the larger logit, or 0 on a tie. The model input is `cleaned`, which defaults to
    `text`.
    """
    logits_df = model.with_logits(
        reviews.filter("text IS NOT NULL"), col("text") if cleaned is None else cleaned
    )
    classified_df = logits_df.withColumn(
        "sentiment", expr("INT(positive_logit > negative_logit)")
    )
    return classified_df.withColumn(
        "sentiment_label", sentiment_label(col("sentiment"))
    )


def score(
    reviews: DataFrame, model: SentimentModel, cleaned: Column | None = None
) -> DataFrame:
    """Run `classify` and drop the logit columns."""
    return classify(reviews, model, cleaned).drop(*LOGITS)
