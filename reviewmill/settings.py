"""Study configuration: brand, year range and industry. Every job takes these as arguments."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Mappings from state code to state name for each provider's business table.
G_STATE_NAMES = {
    "CA": "california",
    "CT": "connecticut",
    "FL": "florida",
    "IL": "illinois",
    "MA": "massachusetts",
    "MD": "maryland",
    "MO": "missouri",
    "MT": "montana",
    "NC": "north_carolina",
    "NJ": "new_jersey",
    "NY": "new_york",
    "OH": "ohio",
    "OK": "oklahoma",
    "PA": "pennsylvania",
    "TX": "texas",
}
Y_STATE_NAMES = {
    "AZ": "arizona",
    "CA": "california",
    "DE": "delaware",
    "FL": "florida",
    "ID": "idaho",
    "IL": "illinois",
    "IN": "indiana",
    "LA": "louisiana",
    "MO": "missouri",
    "NJ": "new_jersey",
    "NV": "nevada",
    "PA": "pennsylvania",
    "TN": "tennessee",
}

# Default as-of date for date-dependent reports.
REPORT_DAY = date(2024, 1, 5)
# Every store is expected to be scraped daily from this date onward.
FIRST_SCRAPE_DAY = date(2023, 12, 27)

# Default facet selection for the topic explorer.
FOCUS_FACETS = {
    "year": (2020, 2021),
    "state": ("california", "florida", "pennsylvania"),
}


@dataclass(frozen=True)
class Study:
    """Settings for conforming a brand's reviews and mapping its stores to states."""

    brand: str = "Acme Beauty"
    first_year: int = 2019
    last_year: int = 2021
    g_states: Mapping[str, str] = field(default_factory=G_STATE_NAMES.copy)
    y_states: Mapping[str, str] = field(default_factory=Y_STATE_NAMES.copy)
    geocode_km: float = 50.0


@dataclass(frozen=True)
class Industry:
    """Include and exclude substrings for matching business categories to an industry.

    `g_exclude` applies only to G's categories, in addition to `exclude`.
    """

    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()
    g_exclude: tuple[str, ...] = ()


DEFAULT_STUDY = Study()

# Category keywords for the beauty industry. The leading space in " spa" is intentional.
BEAUTY = Industry(
    include=(
        "beauty",
        "hair",
        " spa",
        "nail",
        "eyebrow",
        "eyelash",
        "skin",
        "barber",
        "cosmetics",
        "salon",
        "massage",
    ),
    exclude=("fencing", "space", "wheelchair", "sheepskin", "sports", "erotic"),
    g_exclude=("industry",),
)
