"""Tests comparing scrape gap detection with a brute-force, day-by-day check of each store."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby

from reviewmill.plans import scraping
from reviewmill.settings import Study
from reviewmill.sources.readers import read_csv
from tests.support import assert_same_rows, make_inputs

FIRST, LAST = date(2024, 2, 25), date(2024, 3, 12)
DAYS = [FIRST + timedelta(n) for n in range((LAST - FIRST).days + 1)]


def brute_force_gaps(source: str, store_id: str, items: list[dict]) -> list[tuple]:
    attempts = [
        (
            item["fetched_at"].date(),
            item["reviews"] is None or bool(item.get("has_error")),
        )
        for item in items
    ]
    gaps = (
        list(days)
        for scraped, days in groupby(DAYS, lambda day: (day, False) in attempts)
        if not scraped
    )
    return [
        (
            source,
            store_id,
            gap[0],
            gap[-1],
            len(gap),
            sum(day in gap for day, _ in attempts),
        )
        for gap in gaps
    ]


def test_gaps_are_consecutive_days_without_successful_scrape(spark, tmp_path):
    rng = random.Random(0)

    def make_item(**fields) -> dict:
        fetched_at = datetime(2024, 2, 23) + timedelta(
            rng.randrange(21), rng.choice([0, 86_399])
        )
        return {
            "fetched_at": fetched_at,
            "reviews": rng.choice([None, [], [None], [{}]]),
            **fields,
        }

    y_feed = [
        make_item(
            business_id=rng.choice(["y1", "y2", "y2", "other", None]),
            has_error=rng.choice([True, False, None]),
        )
        for _ in range(90)
    ]
    y_feed += [
        {
            "business_id": "daily",
            "fetched_at": datetime(*day.timetuple()[:3]),
            "reviews": [],
        }
        for day in DAYS
    ]
    g_feed = [
        make_item(
            place_id=rng.choice(["shared", "second", "no place", "elsewhere", None])
        )
        for _ in range(60)
    ]
    addresses = [
        ("g1", "A"),
        ("g1", "A"),
        ("moved", "A"),
        ("moved", "B"),
        ("no place", None),
    ]
    data = make_inputs(
        spark,
        y_feed=y_feed,
        g_feed=g_feed,
        y_businesses=[
            {"business_id": store_id, "name": "Rival"}
            for store_id in ("y1", "y2", "daily", "never")
        ]
        + [{"business_id": "other", "name": "Acme Beauty"}],
        g_businesses=[
            {
                "gmap_id": store_id,
                "name": "Rival",
                "address": address,
                "state": "Permanently closed",
            }
            for store_id, address in addresses
        ],
        place_directory=[
            {"address": "a", "place_id": "shared"},
            {"address": "b", "place_id": "second"},
        ],
    )
    places = {"g1": ["shared"], "moved": ["shared", "second"], "no place": ["no place"]}
    attempts = {
        ("G", store_id): [item for item in g_feed if item["place_id"] in ids]
        for store_id, ids in places.items()
    }
    for store_id in ("y1", "y2", "daily", "never"):
        attempts["Y", store_id] = [
            item for item in y_feed if item["business_id"] == store_id
        ]
    expected = [
        gap for key, items in attempts.items() for gap in brute_force_gaps(*key, items)
    ]

    gaps_df = scraping.find_scrape_gaps(
        spark, data, Study("Rival"), FIRST, LAST, out=str(tmp_path)
    )
    assert_same_rows(gaps_df, expected)
    for source in "GY":
        exported_df = read_csv(
            spark,
            f"{tmp_path}/scrape_gaps/source={source}",
            gaps_df.drop("source").schema,
        )
        assert_same_rows(exported_df, [gap[1:] for gap in expected if gap[0] == source])
