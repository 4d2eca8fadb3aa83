"""Train a sentiment lexicon from star ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, explode, expr, ln, when

from reviewmill.functions.text import words
from reviewmill.session import checkpoint_with_metrics

# Learned weights are log-odds, stored as integer thousandths.
WEIGHT_UNIT = 0.001


def with_star_labels(reviews_df: DataFrame) -> DataFrame:
    """Add `label` (0 for two stars or fewer, 1 for four or more) and drop reviews with a null text or label."""
    labelled_df = reviews_df.withColumn(
        "label",
        expr("CASE WHEN stars <= 2 THEN 0 WHEN nanvl(stars, 3) >= 4 THEN 1 END"),
    )
    return labelled_df.filter("text IS NOT NULL AND label IS NOT NULL")


def fit_naive_bayes_weights(
    labelled_df: DataFrame, cleaned: Column, smoothing: float = 10.0
) -> DataFrame:
    """Fit multinomial naive Bayes with equal priors and return a (term, weight) table for `LexiconModel`.

    Training takes one pass over the texts, and the vocabulary stays distributed. Every term gets `smoothing`
    pseudo-counts, split in proportion to class size, so that rare terms are not biased towards either class.
    """
    tokens_df = labelled_df.select("label", explode(words(cleaned)).alias("term"))
    counts_df = tokens_df.groupBy("term").agg(
        expr("count_if(label = 0) AS negative"), expr("sum(label) AS positive")
    )
    counts_df, totals = checkpoint_with_metrics(
        counts_df, negative=F.sum("negative"), positive=F.sum("positive")
    )
    negative_total, positive_total = (
        (totals[class_name] or 0) + 1 for class_name in ("negative", "positive")
    )

    smoothing_rate = smoothing / (negative_total + positive_total)
    odds = (col("positive") / positive_total + smoothing_rate) / (
        col("negative") / negative_total + smoothing_rate
    )
    return counts_df.select(
        "term", F.round(ln(odds) / WEIGHT_UNIT).cast("long").alias("weight")
    )


def positive_probability() -> Column:
    """Compute the probability of the positive class from the two logit columns."""
    return 1 / (1 + exp(col("negative_logit") - col("positive_logit")))


def class_accuracy(label: int) -> Column:
    """Return an aggregate for class recall: the fraction of reviews with this `label` whose `sentiment` matches it."""
    return avg(when(col("label") == label, (col("sentiment") == label).cast("double")))
