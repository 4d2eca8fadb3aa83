"""Topic models have no single right answer, so these tests check shape, fit and the recovery of synthetic topics."""

import random

import numpy as np
import pytest

from reviewmill.operators.topics import (
    TopicModel,
    TopicSettings,
    fit_full_vocabulary_keywords,
    top_topic_terms,
)
from reviewmill.plans import brand_sql, text, text_sql, topics
from reviewmill.plans.brand import BrandTables
from reviewmill.settings import FOCUS_FACETS
from reviewmill.sources.inputs import Inputs, Location
from reviewmill.sources.writers import write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_inputs,
    run_sql,
)


def make_topic_documents(count: int, topic_prefixes: str) -> list[list[str]]:
    """Generate single-topic documents, assigning topics round-robin. A term's first letter identifies its topic."""
    rng = random.Random(0)
    return [
        [
            topic_prefixes[i % len(topic_prefixes)] + suffix
            for suffix in rng.choices("abcdefghijkl", k=25)
        ]
        for i in range(count)
    ]


def make_topic_df(spark, count: int = 300):
    return make_df(
        spark,
        "terms array<string>",
        [(terms,) for terms in [*make_topic_documents(count, "xyz"), []]],
    )


@pytest.fixture(scope="module")
def counts(spark, sample):
    """Return the sample's document-term matrix."""
    term_counts = text.bag_of_words(spark, sample).toPandas()
    return term_counts.pivot(
        index="review_id", columns="term", values="occurrences"
    ).fillna(0)


@pytest.fixture(scope="module")
def saved(spark, sample, tmp_path_factory):
    """Fit a model on the sample, save it, and return its directory and topic-term table."""
    model_dir = str(tmp_path_factory.mktemp("topics"))
    return model_dir, topics.fit_topic_model(spark, sample, out=model_dir).toPandas()


def assert_ranked_lists(terms, vocabulary: set[str], min_distinct_terms: int) -> None:
    assert sorted(zip(terms.topic, terms.term_rank)) == [
        (topic, rank) for topic in range(5) for rank in range(1, 11)
    ]
    for _, group in terms.sort_values("term_rank").groupby("topic"):
        assert group.term.is_unique and group.weight.is_monotonic_decreasing
    assert (terms.weight == terms.weight.round(2)).all() and (terms.weight >= 0).all()
    assert set(terms.term) <= vocabulary and terms.term.nunique() >= min_distinct_terms


def get_distinct_terms(data_dir: str, from_clause: str) -> set[str]:
    return {
        term
        for (term,) in run_sql(
            data_dir, f"SELECT DISTINCT term {text_sql.explode_terms(from_clause)}"
        )[1]
    }


@pytest.mark.parametrize("count", [300, 12_000])
def test_recovers_synthetic_topics_regardless_of_document_order(spark, count):
    result = top_topic_terms(make_topic_df(spark, count), TopicSettings(topics=3))
    assert sorted(
        "".join(set(group.term.str[0]))
        for _, group in result.toPandas().groupby("topic")
    ) == ["x", "y", "z"]
    assert_same_rows(
        top_topic_terms(
            make_topic_df(spark, count).repartition(5), TopicSettings(topics=3)
        ),
        result,
    )


def test_full_vocabulary_fit_recovers_synthetic_topics(spark):
    result = fit_full_vocabulary_keywords(make_topic_df(spark), topics=3).collect()
    assert sorted(
        "".join({term[0] for term in topic.keywords}) for topic in result
    ) == ["x", "y", "z"]


def test_weights_include_duplicate_documents(spark):
    result = top_topic_terms(
        make_df(
            spark, "terms array<string>", [(["often"],)] * 4500 + [(["seldom"],)] * 500
        )
    )
    weights = dict(result.groupBy("term").sum("weight").collect())
    assert weights == pytest.approx({"often": 4500, "seldom": 500}, rel=0.15)


def test_single_term_vocabulary_yields_same_term_for_every_topic(spark):
    result = top_topic_terms(make_df(spark, "terms array<string>", [(["only"],)]))
    assert_same_rows(result.drop("weight"), [(topic, 1, "only") for topic in range(5)])


def test_settings_reject_oversized_model():
    with pytest.raises(ValueError, match="at most"):
        TopicSettings(vocabulary_size=10**6)


def test_model_log_likelihood_exceeds_unigram_baseline(saved, counts):
    topic_terms = saved[1]
    assert (
        topic_terms.groupby("term").corpus_occurrences.first() == counts.sum()
    ).all()
    topic_matrix = topic_terms.pivot(
        index="topic", columns="term", values="probability"
    ).to_numpy()
    assert (
        topic_matrix.shape == (5, 1000)
        and (topic_matrix > 0).all()
        and np.allclose(topic_matrix.sum(axis=1), 1, atol=1e-9)
    )

    term_counts = counts.to_numpy()
    mixtures = np.full((len(counts), 5), 0.2)
    for _ in range(30):
        mixtures *= (
            (term_counts / (mixtures @ topic_matrix))
            @ topic_matrix.T
            / term_counts.sum(axis=1, keepdims=True)
        )
    log_likelihood_gain = np.log(mixtures @ topic_matrix) - np.log(
        term_counts.sum(axis=0) / term_counts.sum()
    )
    assert (term_counts * log_likelihood_gain).sum() / term_counts.sum() > 0.5


def test_topic_mixtures_cluster_similar_reviews(spark, sample, counts):
    result = topics.document_topics(spark, sample).toPandas()
    assert (result.groupby("review_id").token_count.first() == counts.sum(axis=1)).all()
    shares = result.pivot(
        index="review_id", columns="topic", values="topic_share"
    ).to_numpy()
    assert (shares >= 0).all() and np.allclose(shares.sum(axis=1), 1, atol=1e-9)

    dominant_topics = shares.argmax(axis=1)
    has_term = (counts.to_numpy() > 0).astype(float)
    assert np.bincount(dominant_topics).max() < 0.7 * len(dominant_topics)
    term_overlap = has_term @ has_term.T
    same_topic = dominant_topics[:, None] == dominant_topics
    assert (
        term_overlap[same_topic & ~np.eye(len(has_term), dtype=bool)].mean()
        > 2 * term_overlap[~same_topic].mean()
    )


def test_saved_model_round_trips_and_assigns_feed_topics(spark, sample, saved):
    model_dir, topic_terms = saved
    loaded_df = (
        TopicModel.load(spark, model_dir)
        .term_weights()
        .select("topic", "term", "occurrences", "probability")
    )
    assert_same_rows(loaded_df, topic_terms.itertuples(index=False))

    keyword_texts = [
        " ".join(group.nlargest(10, "probability").term)
        for _, group in topic_terms.groupby("topic")
    ]
    entries = [None, {"reviews": None}, {"reviews": "qqqq 123"}] + [
        {"reviews": keywords.upper()} for keywords in keyword_texts
    ]
    inputs = make_inputs(spark, y_feed=[{"item_id": 1, "reviews": entries}])
    assigned_df = topics.assign_feed_topics(spark, inputs, model_dir).selectExpr(
        "entry_index", "token_count", "topic"
    )
    assert_same_rows(
        assigned_df,
        [(1, 0, None), (2, 0, None)] + [(3 + topic, 10, topic) for topic in range(5)],
    )


def test_topic_assignment_covers_every_feed_entry(spark, sample):
    assigned_df = topics.assign_feed_topics(spark, sample)
    entries_sql = f"SELECT item_id, entry_index FROM ({brand_sql.Y_ENTRIES})"
    assert_matches_sql(
        assigned_df.select("item_id", "entry_index"), sample, entries_sql
    )
    result = assigned_df.toPandas()
    assert (result.topic.isna() == (result.token_count == 0)).all()
    assert (
        result.topic_share.dropna().between(0.2, 1).all()
        and result.topic.nunique() >= 3
    )


def test_default_selection_has_five_distinct_topics(spark, large_sample):
    from_clause = f"FROM ({brand_sql.ENRICHED_REVIEWS}) WHERE year IN {FOCUS_FACETS['year']} AND state IN {FOCUS_FACETS['state']}"
    result = topics.topics_for_selection(spark, large_sample).toPandas()
    assert_ranked_lists(result, get_distinct_terms(large_sample, from_clause), 25)


def test_topics_use_only_selected_reviews(spark, sample):
    from_clause = (
        f"FROM ({brand_sql.ENRICHED_REVIEWS}) WHERE source = 'Y' AND stars = 1"
    )
    result = topics.topics_for_selection(
        spark, sample, {"source": ["Y"], "stars": [1], "city": []}
    )
    assert_ranked_lists(result.toPandas(), get_distinct_terms(sample, from_clause), 15)


@pytest.mark.parametrize("datasets", ["sample", "large_sample"])
def test_topics_are_fitted_per_sentiment(spark, request, datasets):
    data_dir = request.getfixturevalue(datasets)
    result = topics.topics_by_sentiment(spark, data_dir).toPandas()
    for label in ("positive", "negative"):
        from_clause = (
            f"FROM ({brand_sql.SCORED_REVIEWS}) WHERE sentiment_label = '{label}'"
        )
        assert_ranked_lists(
            result[result.sentiment_label == label],
            get_distinct_terms(data_dir, from_clause),
            25,
        )


def test_keywords_from_csv_export_are_distinct_stems(spark, sample, tmp_path):
    write_csv(BrandTables(spark, sample).scored(), str(tmp_path))
    inputs = Inputs(sample).using(scored_reviews=Location(str(tmp_path), "csv"))
    keywords = dict(topics.corpus_topics(spark, inputs).collect())
    assert sorted(keywords) == list(range(5)) and all(
        len(set(stems)) == 10 for stems in keywords.values()
    )
    all_stems = set().union(*keywords.values())
    assert len(all_stems) >= 25 and "foundat" in all_stems
    assert topics.corpus_topics(spark, sample, stores=["no such store"]).isEmpty()


def test_sentiment_by_topic_accounts_for_every_scored_review(spark, sample):
    result = topics.sentiment_by_topic(spark, sample).toPandas()
    [totals] = run_sql(
        sample, f"SELECT count(*), sum(sentiment) FROM ({brand_sql.SCORED_REVIEWS})"
    )[1]
    assert (result.reviews.sum(), result.positive.sum()) == totals
    assert [len(keywords) for keywords in result.dropna(subset="topic").keywords] == [
        10
    ] * 5


def test_sentiment_and_rating_are_aggregated_per_topic(spark):
    stars_by_topic = {"x": 5.0, "y": 1.0, "z": 3.0}
    reviews = [
        {
            "business_id": "b",
            "stars": stars_by_topic[terms[0][0]],
            "text": " ".join(terms),
            "date": "2020-01-01 00:00:00",
        }
        for terms in make_topic_documents(400, "xxyz")
    ]
    inputs = make_inputs(
        spark,
        y_businesses=[{"business_id": "b", "name": "Acme Beauty"}],
        y_reviews=reviews,
        lexicon=[{"term": "x" + suffix, "weight": 1} for suffix in "abcdefghijkl"],
    )
    result = topics.sentiment_by_topic(spark, inputs, TopicSettings(topics=3)).collect()
    assert_same_rows(
        [
            (
                {term[0] for term in row.keywords}.pop(),
                row.reviews,
                row.positive_share,
                row.mean_stars,
            )
            for row in result
        ],
        [("x", 200, 1.0, 5.0), ("y", 100, 0.0, 1.0), ("z", 100, 0.0, 3.0)],
    )


@pytest.mark.parametrize(
    "report",
    [topics.fit_topic_model, topics.document_topics, topics.assign_feed_topics],
)
def test_empty_vocabulary_returns_no_topics(spark, empty, report):
    assert report(spark, empty).isEmpty()
