"""Small synthetic raw datasets in which nearly every value is an edge case."""

import random
from datetime import datetime

BRAND = "Acme Beauty"
NAN = float("nan")

TEXTS = [
    None,
    "",
    " ",
    "null",
    "!!!",
    "Great!",
    "great",
    " great ",
    "GOOD good bad",
    "Don't GO!! Café 5/5",
    "not good\u00a0at\u2028all\x1cbad\x85awful",
    "İstanbul \u212aind ΟΔΟΣ zero\u200bwidth 😀 great",
    'comma, "quote" back\\slash\\" and \\',
    "line\nbreak\r\nand\rreturn good\n",
    'nul\x00" byte',
    "#hash\ttab x 4ever 55 treatments",
    "good " * 3000 + "awful " * 1500,
]
EPOCH_MILLIS = [
    None,
    0,
    -1,
    1546300799999,
    1546300800000,
    1583020800000,
    1583107200000,
    1615689000000,
    1625097600000,
    1640995199999,
    1640995200000,
    253402300799999,
    253402300800000,
    -62135596800000,
    -62135596800001,
    2**63 - 1,
    -(2**63),
]
TIMESTAMPS = [
    None,
    "",
    "2018-12-31 23:59:59",
    "2019-01-01 00:00:00",
    "2020-02-29 09:30:00",
    "2020-02-28 09:30:00",
    "2021-03-14 02:30:00",
    "2021-07-01 00:00:00",
    "2021-07-01 00:30:00",
    "2021-12-31 23:59:59",
    "2022-01-01 00:00:00",
    "2021-02-29 10:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01 23:59:60",
    "2020-01-01 10:00:00\n",
    " 2020-01-01 10:00:00",
    "2020-01-01T10:00:00",
    "2020-1-1 10:00:00",
    "2020-01-01",
    "２０２０-01-01 10:00:00",
    "0000-01-01 10:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "9999-12-31 23:59:59",
]
ISO_TIMESTAMPS = [
    None,
    "a week ago",
    "2021-07-01T00:00:00.000Z",
    "2021-07-01T00:00:00Z",
    "2021-03-14T02:30:00",
    "2023-12-31T23:30:00-00:45",
    "2024-01-01T03:00:00+05:30",
    "2024-01-03T23:59:59.9999999999Z",
    "2024-01-03T20:00:00-08:00",
    "2024-01-05T10:00:00",
    "2024-01-05T10:00:00z",
    "2024-01-05T10:00:00.Z",
    "2024-01-05T10:00:00+0530",
    "2024-01-05T10:00:00+25:00",
    "2024-01-05 10:00:00Z",
    "2024-13-01T00:00:00.000Z",
    "0001-01-01T00:00:00+01:00",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59-01:00",
]
DATES = [
    None,
    "",
    "2021-02-30",
    "2021-07-01",
    "2023-12-31",
    "2024-01-04",
    "2024-01-05",
    "2024-1-5",
    "0000-01-01",
]
DATES += ["2024-01-05\n", "2024-01-05 00:00:00", "1582-10-10", "9999-12-31"]
RATING_LABELS = [
    None,
    "",
    "n/a",
    "5",
    "4 star rating",
    "4.5 star rating",
    " 4 star rating",
    "4. stars",
    "4\tstars",
    "5\n",
]
RATING_LABELS += ["-1 stars", "1e0 stars", "7 stars", "NaN"]
STARS = [None, NAN, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0]
NAMES = [BRAND] * 6 + [
    None,
    "",
    "ACME BEAUTY",
    "Acme Beauty ",
    'Cut, "Curl" & Co.',
    "A+ (Nails)",
    "Café",
]
ADDRESSES = [
    None,
    "",
    f"{BRAND}, 1 Main St, San Jose, CA 95101",
    f"{BRAND}, 1 Main St,  San Jose , CA 95101",
    f"{BRAND}, 2 Elm St, Suite 2, Miami, FL 33101",
    f"{BRAND}, 3 Oak St, New York, NY  10001\u00a0",
    f"{BRAND}, 4 Ash St, {BRAND}, Erie, PA 16501",
    f"{BRAND}, Mall",
    "A+ (Nails), 1 Elm, PARK PLAZA, Reno, NV 89501",
    "5 Hill Rd, Charleston, West Virginia",
    "6 Lake Rd, St. Louis, missouri",
    "7 Lake Rd, St. Louis, Misuri",
    ",,,",
]
COORDINATES = [
    (None, None),
    (40.0, None),
    (NAN, -75.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (40.0, -75.0),
    (40.0, -75.0),
    (40.0015, -75.0),
    (40.0031, -75.0),
    (40.3, -75.1),
    (-120.0, 36.0),
    (36.0, -120.0),
    (52.0, 179.9995),
    (52.0, -179.9993),
    (89.9995, 10.0),
    (89.9996, -170.0),
    (40.0, 285.0),
]
G_CATEGORIES = [
    None,
    [],
    [None],
    [""],
    ["Hair studio", "Hair studio"],
    ["Day spa", "Nightlife"],
    ["Spa retreat"],
]
G_CATEGORIES += [
    ["Wheelchair store"],
    ["Beauty industry"],
    ["Snail farm", None, "Studio space"],
]
Y_CATEGORIES = [
    None,
    "",
    "Beauty, Nails",
    "Beauty,Nails",
    "Beauty industry, , Nightlife",
    "beauty, beauty",
    "Bars,",
]
FOLDERS = [
    "review-New_York",
    "review-New_York-2",
    "review-Texas",
    "review",
    "review-",
    "review--2",
    "",
    "review-007",
]
FOLDERS += ["review-São Paulo+", "review-50%", "_review-a:b/c", "review-null"]
FETCH_TIMES = [
    datetime(2023, 12, 27),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
]
FETCH_TIMES += [
    datetime(2024, 1, 4, 23, 59, 59, 999999),
    datetime(2024, 1, 5),
    datetime(2024, 1, 14, 5),
]
WEIGHTS = {
    "good": 2,
    "great": 3,
    "kind": 1,
    "55": 4,
    "bad": -4,
    "awful": -5,
    "not": -2,
    "Great": -9,
    "": -9,
    "x": 0,
}
STOP_WORDS = {"not", "and", "at", "don't"}

HTML_PAGE = """<html><META CONTENT='y1' NAME="biz-id"><div class="about">A <div>b</div></div>
<table class="hours"><tr><th>Day<tr><td>Mon</td></tr></table>
<ul><li class="review"><span class="date">Jan 5, 2024</span><span class="raw"> Good &amp; "kind" </span></li></ul>"""


def make_edge_case_datasets() -> dict[str, list[dict]]:
    """Generate deterministic records sampled from the lists above, with colliding values and duplicate rows."""
    choice = random.Random(7).choice
    g_store_ids = [f"g{n}" for n in range(24)] + ["y0"]
    y_store_ids = [f"y{n}" for n in range(40)]
    g_user_ids = [None, "", "108990823942597776781", "108990823942597776782"]
    y_user_ids = ["u1", "u2", "u3"]

    def make_listing() -> dict:
        return {
            "name": choice(NAMES),
            **dict(zip(("latitude", "longitude"), choice(COORDINATES))),
        }

    def make_g_business() -> dict:
        return make_listing() | {
            "gmap_id": choice(g_store_ids),
            "address": choice(ADDRESSES),
            "category": choice(G_CATEGORIES),
            "avg_rating": choice([None, NAN, 4.5]),
            "num_of_reviews": choice([None, 0, 7, 7]),
            "price": choice([None, "", "$", "$$"]),
            "hours": choice([None, [], [[]], [["Monday", None], None]]),
            "misc": choice([None, {}, {"access": [], "payments": ["Cards"]}]),
            "state": choice(
                [None, "Open", "Open", "Permanently closed", "permanently closed"]
            ),
            "url": choice([None, "https://g.example/1", "https://g.example/2"]),
        }

    def make_y_business(business_id: str) -> dict:
        return make_listing() | {
            "business_id": business_id,
            "city": choice([None, "", " San Jose", "ERIE", "St.  Louis\u00a0"]),
            "state": choice([None, "AB", "AB", "PA", "pa", "CA", "TX"]),
            "postal_code": choice([None, "", "01234"]),
            "stars": choice(STARS),
            "review_count": choice([None, 3, 500]),
            "attributes": choice([None, {}, {"takes_cards": "None"}]),
            "categories": choice(Y_CATEGORIES),
        }

    def make_g_review() -> dict:
        return {
            "gmap_id": choice([*g_store_ids, "unlisted"]),
            "user_id": choice(g_user_ids),
            "time": choice(EPOCH_MILLIS),
            "rating": choice([None, 0, 1, 3, 5, 5]),
            "text": choice(TEXTS),
            "pics": choice([None, [], [None]]),
            "resp": choice([None, {}, {"time": 1, "text": ""}]),
            "folder": choice(FOLDERS),
        }

    def make_y_review() -> dict:
        return {
            "user_id": choice(y_user_ids),
            "business_id": choice([*y_store_ids[:8], choice(y_store_ids), "unlisted"]),
            "stars": choice(STARS),
            "useful": choice([None, -1, 2]),
            "text": choice(TEXTS),
            "date": choice(TIMESTAMPS),
        }

    def make_g_entry() -> dict:
        return {
            "reviewer_id": choice(g_user_ids),
            "stars": choice(STARS),
            "text": choice(TEXTS),
            "published_at_date": choice(ISO_TIMESTAMPS),
        }

    def make_y_entry() -> dict:
        return {
            "user_ids": choice([None, *y_user_ids]),
            "fechas": choice(DATES),
            "stars": choice(RATING_LABELS),
            "reviews": choice(TEXTS),
        }

    def make_feed(store_column: str, store_ids: list, make_entry) -> list[dict]:
        entries = [None, {}] + [make_entry() for _ in range(90)]
        entry_lists = [None, []] + [
            [choice(entries) for _ in range(choice([1, 4, 12]))] for _ in range(50)
        ]
        items = with_duplicates(
            [
                {store_column: choice(store_ids), "reviews": choice(entry_lists)}
                for _ in range(70)
            ]
        )
        return [
            item | {"item_id": n, "fetched_at": choice(FETCH_TIMES)}
            for n, item in enumerate(items)
        ]

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + [choice(records) for _ in range(len(records) // 3)]

    candidates = [
        {
            "address": f" {address.upper()}\t",
            "place_id": choice([None, "p1", "p2", "p3"]),
            "candidate_rank": rank,
        }
        for address in ADDRESSES[1:7]
        for rank in (None, 1, 1, 2)
    ]
    points = [
        (40.1, -75.0, "NJ", "New Jersey"),
        (40.1, -75.0, "PA", "Pennsylvania"),
        (52.1, -179.9, "AK", "Alaska"),
    ]
    points += [
        (36.0, -120.55, "CA", "California"),
        (0.0, 0.46, "ZZ", "Too Far"),
        (89.9, 100.0, "NP", "North Pole"),
    ]
    states = [
        ("CA", "California"),
        ("MO", "Misuri"),
        ("NV", "Nevada"),
        ("PA", "Pensilvania"),
        ("VA", "Virginia"),
    ]
    states += [("WV", "West Virginia")]
    y_users = [
        {
            "user_id": f"u{n}",
            "name": choice(TEXTS),
            "elite": choice([None, "", " ", "2020"]),
            "average_stars": choice(STARS),
        }
        for n in range(45)
    ]
    y_reviews = with_duplicates([make_y_review() for _ in range(400)])
    return {
        "g_businesses": with_duplicates([make_g_business() for _ in range(60)]),
        "y_businesses": [make_y_business(business_id) for business_id in y_store_ids],
        "g_reviews": with_duplicates([make_g_review() for _ in range(600)]),
        "y_reviews": [
            review | {"review_id": f"r{n}"} for n, review in enumerate(y_reviews)
        ],
        "y_users": with_duplicates(y_users),
        "g_feed": make_feed(
            "place_id",
            [None, "p1", "p1", "p2", "p3", "unknown", "Sin Valores", *g_store_ids[:6]],
            make_g_entry,
        ),
        "y_feed": make_feed("business_id", [None, *y_store_ids[:4]], make_y_entry),
        "listing_pages": [
            {
                "page_id": n,
                "url": "https://y.example/biz/y1",
                "html": html,
                "fetched_at": datetime(2024, 1, 5, 8),
            }
            for n, html in enumerate([None, "", "<<<", HTML_PAGE, HTML_PAGE])
        ],
        "place_directory": with_duplicates(candidates),
        "gazetteer": [
            dict(
                zip(
                    ("point_id", "latitude", "longitude", "state_code", "state_name"),
                    (-n, *point),
                )
            )
            for n, point in enumerate(points)
        ],
        "state_codes": [
            {"ordinal": n, "code": code, "name": name}
            for n, (code, name) in enumerate(states)
        ][::-1],
        "lexicon": [
            {
                "term": term,
                "weight": WEIGHTS.get(term, 0),
                "is_stop": term in STOP_WORDS,
            }
            for term in sorted({*WEIGHTS, *STOP_WORDS})
        ],
    }
