"""Column expressions shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 that joins and aggregations shuffle instead of the text. Null is treated as empty."""
    return unhex(sha2(text_or_empty(text), 256))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase ASCII letters only, then return all matches of `pattern`. Null text yields an empty array."""
    lowercased = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)


def count_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern` in `text`, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(pattern)).cast("long")


def deterministic_uniform(*values: Column | str, seed: int) -> Column:
    """Hash `values` to a pseudorandom number in the open interval (0, 1) that is stable across runs and retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / 2**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once. Array functions would otherwise evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def elements_at_offsets(
    values: Column | str, start: Column, offsets: range
) -> list[Column]:
    """Return the elements at `offsets` from the 0-based `start`, with null for out-of-bounds indices.

    Inside an array function, `slice` copies the whole array, which makes a sliding window over a long text quadratic.
    """
    return [get(values, start + offset if offset else start) for offset in offsets]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of `values` in O(log n) passes using the Hillis-Steele algorithm."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)
