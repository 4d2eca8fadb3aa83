"""Parsers for individual fields: addresses, rating labels, links, folder names and coded values."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rint,
    split,
    try_element_at,
    try_mod,
    url_decode,
    when,
)

from reviewmill.functions.text import strip


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, which is much cheaper than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_strict(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `value` in `mapping`, returning null for unmapped values."""
    return try_element_at(nested_literal(dict(mapping), "map<string,string>"), value)


def map_lenient(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `value` in `mapping`, leaving unmapped values unchanged."""
    return coalesce(map_strict(value, mapping), value)


def parse_address(address: Column | str, name: Column | str) -> dict[str, Column]:
    """Extract the untrimmed `city`, `state` and `postal_code` from a `name, street, city, ST zip` address.

    Parsing is positional: a missing part is null, and an extra comma or space shifts the fields.
    """
    name_prefix = coalesce(concat(name, lit(",")), lit(""))
    parts = split(strip(replace(address, name_prefix)), ",")
    state_zip = split(get(parts, 2), " ")
    return {
        "city": get(parts, 1),
        "state": get(state_zip, 1),
        "postal_code": get(state_zip, 2),
    }


def parse_star_label(label: Column | str) -> Column:
    """Extract the leading number from a label such as '4 star rating', or null if there is none."""
    return regexp_extract(label, r"\A([0-9]+(?:\.[0-9]+)?)(?: |\z)", 1).try_cast(
        "double"
    )


def user_id_from_link(link: Column | str) -> Column:
    """Extract the `userid` query parameter from a profile URL, or null if it is missing."""
    return regexp_substr(link, lit("(?<=userid=)[^&]+"))


def format_double_as_integer(number: Column) -> Column:
    """Round a double to an integer and format its exact value as plain digits. Magnitudes of 10^38 or more give null.

    A direct cast yields the shortest digits that identify the double, padded with zeros. Instead, the value is split
    losslessly into three limbs by a power of two, then recombined using decimal arithmetic.
    """
    rounded = rint(when(F.abs(number) < 1e38, number))
    base = 2**43
    high, mid, low = (
        (rounded / float(base**power) % base).cast("long").cast("decimal(38,0)")
        for power in (2, 1, 0)
    )
    return ((high * base + mid) * base + low).cast("string")


def unescape_path(path: Column) -> Column:
    """Decode `%XX` escapes in a path segment, preserving plus signs."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def state_from_folder(folder: Column | str) -> Column:
    """The state in a dump folder's name: 'review-New_York' and 'review-New_York-2' give 'New_York'."""
    return nullif(get(split(folder, "-"), 1), lit(""))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as '12.5 %', rounded half-even to two decimals; null if `denominator` is 0.

    Uses integer arithmetic because floating-point division would round ties incorrectly.
    """
    scaled = numerator * 10_000
    remainder = try_mod(scaled, denominator)
    quotient = call_function("div", scaled, nullifzero(denominator))
    basis_points = quotient + (2 * remainder + quotient % 2 > denominator).cast("long")
    percent_str = (basis_points / 100).cast("decimal(5,2)").cast("string")
    return concat(regexp_replace(percent_str, "0$", ""), lit(" %"))
