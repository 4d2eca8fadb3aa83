"""Expressions for text cleaning, tokenization and keyword matching."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Unicode whitespace, as literal characters and as a regex character class body. Java's \s and SQL's trim miss some.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def clean_text(text: Column | str) -> Column:
    """Lowercase `text` and remove everything except a-z, 0-9 and whitespace. Whitespace is not trimmed or collapsed."""
    # Java matches a class of single characters with one table lookup, twice as fast as ranges and categories.
    # Only the few characters outside that set reach the full whitespace check in the lookbehind.
    return regexp_replace(
        lower(text), f"[^{ascii_lowercase}{digits} ](?<![{WHITE_SPACE_CLASS}])", ""
    )


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def slug(text: Column | str) -> Column:
    """Lowercase `text` and replace each space with an underscore, e.g. 'New York' becomes 'new_york'."""
    return translate(lower(text), " ", "_")


def match_key(text: Column | str) -> Column:
    """Normalize `text` for matching: lowercase it, collapse whitespace to single spaces and trim."""
    return trim(regexp_replace(lower(text), f"[{WHITE_SPACE_CLASS}]+", " "))


def words(cleaned: Column | str) -> Column:
    """Tokenize cleaned text into words, preserving order."""
    return regexp_extract_all(cleaned, lit("[a-z0-9]+"), 0)


def extract_alphabetic_words(cleaned: Column | str, min_length: int = 1) -> Column:
    """Extract words with no digits and at least `min_length` letters from cleaned text, preserving order."""
    return regexp_extract_all(cleaned, lit(rf"\b[a-z]{{{min_length},}}\b"), 0)


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is a substring of `text`, ignoring case. False if `keywords` is empty."""
    patterns = [re.escape(keyword.lower()) for keyword in keywords]
    return lower(text).rlike("|".join(patterns)) if patterns else lit(False)
