"""Tokenize cleaned text, build vocabularies and count terms."""

import re
from collections.abc import Collection, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    expr,
    get,
    lit,
    unwrap_udt,
)

from reviewmill.functions.fields import nested_literal
from reviewmill.functions.stemming import stem_words
from reviewmill.functions.text import extract_alphabetic_words, words
from reviewmill.operators.ranking import get_top_n, get_top_n_per_group, with_rank
from reviewmill.session import checkpoint_with_metrics, collect_bounded

_MAX_STOP_WORDS = 100_000


def get_stop_words(lexicon: DataFrame) -> list[str]:
    """Return the terms that the lexicon marks as stop words."""
    stop_terms = lexicon.filter("is_stop").select("term")
    return [
        row.term for row in collect_bounded(stop_terms, _MAX_STOP_WORDS, "a stop list")
    ]


def _with_terms(
    documents: DataFrame, tokens: Column, stop_words: Collection[str]
) -> DataFrame:
    # Only lowercase alphanumeric stop words can occur in cleaned text. Skipping the rest avoids SQL escaping.
    stop_words_sql = ", ".join(
        f"'{word}'"
        for word in sorted({"", *stop_words})
        if re.fullmatch("[a-z0-9]*", word)
    )
    filtered_terms = expr(
        f"filter(coalesce(terms, array()), word -> word NOT IN ({stop_words_sql}))"
    )
    return documents.withColumn("terms", tokens).withColumn("terms", filtered_terms)


def with_content_words(
    documents: DataFrame,
    stop_words: Collection[str],
    cleaned: Column | str = "text",
    min_length: int = 2,
) -> DataFrame:
    """Add `terms`: the alphabetic words of at least `min_length` letters, in order, excluding stop words."""
    return _with_terms(
        documents, extract_alphabetic_words(cleaned, min_length), stop_words
    )


def with_stems(
    documents: DataFrame, stop_words: Collection[str], cleaned: Column | str = "text"
) -> DataFrame:
    """Add `terms` by removing stop words and stemming the remaining words, preserving their order."""
    return _with_terms(documents, words(cleaned), stop_words).withColumn(
        "terms", stem_words("terms")
    )


def count_term_occurrences(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term in `terms` for each group of documents."""
    # Use explode_outer: with explode, Spark would evaluate every array a second time just to filter out empty ones.
    tokens = documents.select(*by, explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )
    return tokens.groupBy(*by, "term").agg(count("*").alias("occurrences"))


def compute_term_statistics(documents: DataFrame) -> DataFrame:
    """Compute each term's total `occurrences` and document frequency (`reviews`) in one pass, without document IDs."""
    term_arrays = documents.selectExpr("terms", "array_distinct(terms) AS used")
    tokens = term_arrays.selectExpr(
        "size(used) AS n_used", "posexplode(concat(used, terms)) AS (position, term)"
    )
    count_exprs = expr("count_if(position >= n_used) AS occurrences"), expr(
        "count_if(position < n_used) AS reviews"
    )
    return tokens.groupBy("term").agg(*count_exprs)


def index_terms(term_counts: DataFrame, vocab_size: int | None) -> DataFrame:
    """Build a vocabulary of the `vocab_size` most frequent terms (all terms if None), with a 0-based `term_index`.

    Ties are broken alphabetically.
    """
    order_by = desc("occurrences"), "term"
    ranked_df = (
        with_rank(term_counts, order_by, "term_index")
        if vocab_size is None
        else get_top_n(term_counts, vocab_size, order_by, "term_index")
    )
    return ranked_df.withColumn("term_index", col("term_index") - 1)


def collect_top_vocabulary(documents: DataFrame, vocab_size: int) -> dict[str, int]:
    """Collect the top `vocab_size` terms and their counts, most frequent first. Ties are broken alphabetically."""
    return dict(
        count_term_occurrences(documents)
        .orderBy(desc("occurrences"), "term")
        .take(vocab_size)
    )


def with_term_counts(documents: DataFrame, vocabulary: Collection[str]) -> DataFrame:
    """Add `term_counts`: a sparse term frequency vector of `terms` over `vocabulary`, which must not be empty."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), "terms", "term_counts"
    ).transform(documents)


def bag_of_words(
    documents: DataFrame, vocabulary: Collection[str], key_col: str
) -> DataFrame:
    """Return the document-term matrix as rows of `key_col`, term, term_index and occurrences, without a shuffle."""
    vectors = with_term_counts(documents, vocabulary or [""]).select(
        key_col, unwrap_udt("term_counts").alias("counts")
    )
    entries = vectors.selectExpr(
        key_col,
        "inline(arrays_zip(counts.indices, counts.values)) AS (term_index, occurrences)",
    )
    term = get(nested_literal(list(vocabulary), "array<string>"), "term_index")
    return entries.select(
        key_col, term.alias("term"), "term_index", col("occurrences").cast("int")
    )


def get_top_terms(documents: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Return the `n` most frequent terms per group, with a 1-based `term_rank`. Ties are broken alphabetically."""
    ranked_df = get_top_n_per_group(
        count_term_occurrences(documents, by),
        n,
        by,
        (desc("occurrences"), "term"),
        "term_rank",
    )
    return ranked_df.select(*by, "term_rank", "term", "occurrences")


def get_frequent_terms(documents: DataFrame, min_share: float) -> DataFrame:
    """Return the terms that make up at least `min_share` of all occurrences, with the total as `total_occurrences`."""
    term_counts, metrics = checkpoint_with_metrics(
        count_term_occurrences(documents), total=F.sum("occurrences")
    )
    total = lit(metrics["total"]).cast("long")
    return term_counts.filter(col("occurrences") / total >= min_share).withColumn(
        "total_occurrences", total
    )
