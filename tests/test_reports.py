"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import pytest

from reviewmill.plans import market, sentiment
from tests.support import assert_same_rows, make_inputs

BRAND = "Acme Beauty"
JULY_2020 = 1_593_600_000_000


def y_store(
    store: str,
    name: str,
    latitude: float | None = None,
    categories: str = "Hair Salons",
) -> dict:
    location = {"city": "Tampa", "state": "FL", "latitude": latitude, "longitude": 0.0}
    return {"business_id": store, "name": name, "categories": categories} | location


def g_store(store: str, name: str, latitude: float = 0.0) -> dict:
    return {
        "gmap_id": store,
        "name": name,
        "category": ["Nail salon"],
        "latitude": latitude,
        "longitude": 0.0,
    }


def y_review(
    store: str,
    stars: float | None,
    text: str | None = "",
    month: str = "2020-07",
    user: str = "u",
) -> dict:
    return {
        "business_id": store,
        "user_id": user,
        "stars": stars,
        "text": text,
        "date": f"{month}-01 10:00:00",
    }


@pytest.fixture(scope="module")
def three_stores(spark):
    return make_inputs(
        spark,
        lexicon=[{"term": "good", "weight": 1}, {"term": "bad", "weight": -2}],
        y_businesses=[y_store(store, BRAND) for store in "abc"],
        y_reviews=[
            y_review("a", 5.0, "good", "2020-11"),
            y_review("a", 4.0, "good good", "2020-12"),
            y_review("b", 1.0, "good, bad", "2020-12"),
            y_review("b", 5.0, None, "2020-12"),
            y_review("a", 3.0, "bad", "2021-01"),
            y_review("b", 5.0, "Good!", "2021-01"),
            y_review("c", None, "good", "2021-03"),
            y_review("c", 4.0, "fine", "2021-03"),
        ],
        y_feed=[
            {
                "business_id": "a",
                "reviews": [
                    {"fechas": "2021-04-02", "stars": "2 stars", "reviews": "bad"}
                ],
            }
        ],
    )


def test_store_scorecard(spark, three_stores):
    columns = (
        "business_id",
        "state",
        "reviews",
        "positive",
        "positive_share",
        "mean_stars",
        "state_rank",
    )
    assert_same_rows(
        sentiment.store_scorecard(spark, three_stores).select(*columns),
        [
            ("a", "florida", 3, 2, 2 / 3, 4.0, 1),
            ("b", "florida", 2, 1, 0.5, 3.0, 2),
            ("c", "florida", 2, 1, 0.5, 4.0, 3),
        ],
    )


def test_monthly_trend(spark, three_stores):
    trend = sentiment.monthly_sentiment_trend(spark, three_stores)
    assert_same_rows(
        trend.select("year", "month", "reviews", "positive_share", "previous_share"),
        [
            (2020, 11, 1, 1.0, None),
            (2020, 12, 2, 0.5, 1.0),
            (2021, 1, 2, 0.5, 0.5),
            (2021, 3, 2, 0.5, None),
            (2021, 4, 1, 0.0, 0.5),
        ],
    )


def test_dashboard_kpis(spark, three_stores):
    yearly_kpis = {
        "reviews": (3, 4),
        "mean_stars": (10 / 3, 4),
        "positive_share": (2 / 3, 1 / 2),
        "net_rating": (0, 0),
        "stores_on_target": (1 / 2, 2 / 3),
    }
    expected = [
        ("Y", 2020, kpi, previous, None) for kpi, (previous, _) in yearly_kpis.items()
    ]
    expected += [
        ("Y", 2021, kpi, current, current - previous)
        for kpi, (previous, current) in yearly_kpis.items()
    ]
    assert_same_rows(sentiment.dashboard_kpis(spark, three_stores), expected)


def test_sentiment_by_stars(spark, three_stores):
    assert_same_rows(
        sentiment.sentiment_by_stars(spark, three_stores).select(
            "stars", "positive", "negative"
        ),
        [(None, 1, 0), (1.0, 0, 1), (3.0, 0, 1), (4.0, 1, 1), (5.0, 2, 0)],
    )


def test_top_terms_by_sentiment(spark, three_stores):
    assert_same_rows(
        sentiment.top_terms_by_sentiment(spark, three_stores, n=2).drop("state"),
        [
            ("positive", 1, "good", 5),
            ("negative", 1, "bad", 2),
            ("negative", 2, "fine", 1),
        ],
    )


def test_competitor_ratings(spark):
    data = make_inputs(
        spark,
        g_businesses=[
            g_store("g", "Rival"),
            g_store("g", "Rival"),
            g_store("h", BRAND),
            g_store("i", "Only at G"),
        ],
        g_reviews=[
            {"gmap_id": store, "rating": 4, "time": JULY_2020} for store in "gi"
        ],
        y_businesses=[y_store("a", BRAND), y_store("b", BRAND), y_store("r", "Rival")],
        y_reviews=[
            *map(y_review, "aabr", (5.0, None, 2.0, 1.0)),
            y_review("r", 5.0, month="2018-12"),
        ],
    )
    assert_same_rows(
        market.competitor_ratings(spark, data),
        [
            ("G", 2020, "Rival", 1, 1, 4.0, 1.0),
            ("Y", 2020, BRAND, 3, 2, 3.5, 0.75),
            ("Y", 2020, "Rival", 1, 1, 1.0, 0.25),
        ],
    )


def test_reviewer_overlap(spark):
    user_ratings = {
        "loyal": [("a", 5.0), ("b", 4.0), ("r", 3.0), ("pizza", 5.0)],
        "leaving": [("a", 2.0), ("r", 5.0), ("r", 5.0), ("r", 0.0)],
        "undecided": [("b", 4.0), ("r", 4.0)],
        "only here": [("a", 1.0)],
        "only there": [("r", 1.0)],
        None: [("a", 1.0), ("r", 5.0)],
    }
    data = make_inputs(
        spark,
        y_businesses=[
            *map(y_store, "abr", (BRAND, BRAND, "Rival")),
            y_store("pizza", "Pizzeria", categories="Food"),
        ],
        y_reviews=[
            y_review(*rating, user=user)
            for user, ratings in user_ratings.items()
            for rating in ratings
        ],
    )
    assert_same_rows(
        market.competitor_reviewer_overlap(spark, data),
        [("Y", "Rival", 3, 0.75, 3.5, 4.0, 1)],
    )


def test_local_competition(spark):
    # One degree of latitude is about 111 km. Store `a` is listed at two locations, and again under a different name.
    listings = [
        ("a", BRAND, 0.0),
        ("a", BRAND, 1.0),
        ("a", "Former Name", 0.0),
        ("b", BRAND, 0.0),
        ("c", BRAND, 50.0),
    ]
    listings += [("near", "X", 0.08), ("near", "X", 1.08), ("equal", "Y", 1.0)]
    listings += [("unrated", "Z", 0.0), ("far", "X", 0.1), ("nowhere", BRAND, 99.0)]
    store_ratings = {
        "a": [2, 4],
        "c": [5],
        "near": [5, 4, 3, 0],
        "equal": [3],
        "far": [5],
    }
    data = make_inputs(
        spark,
        g_businesses=[g_store(*listing) for listing in listings],
        g_reviews=[
            {"gmap_id": store, "rating": stars}
            for store, ratings in store_ratings.items()
            for stars in ratings
        ],
    )
    assert_same_rows(
        market.local_competition(spark, data),
        [
            ("G", "a", 3.0, 3, 15 / 4, 1),
            ("G", "b", None, 3, 18 / 5, None),
            ("G", "c", 5.0, 0, None, 0),
        ],
    )
