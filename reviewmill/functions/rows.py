"""Row-level expressions for fingerprinting and size estimation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

_NESTED_TYPES = (ArrayType, MapType, StructType)
_FIXED_WIDTH_BYTES = 8

# JSON options that write timestamps with microsecond precision; the default truncates to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_fingerprint(schema: StructType) -> Column:
    """Compute a null-safe SHA-256 hash of the columns in `schema`. Equal rows hash alike, regardless of column order.

    Comparing rows by fingerprint shuffles only 32 bytes per row instead of the full text.
    """
    columns = [
        # Adding zero normalizes -0.0 to 0.0, so these equal values serialize identically.
        (
            (col(field.name) + 0.0).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in sorted(schema, key=lambda field: field.name)
    ]
    return unhex(sha2(to_json(struct(*columns), LOSSLESS_JSON_OPTIONS), 256))


def row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row in bytes.

    Strings (as UTF-8), binary values and nested values (as JSON) count as their byte length, or 0 if null. Every other
    column counts as 8 bytes.
    """
    variable_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    variable_cols += [
        to_json(field.name)
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    fixed_bytes = lit(_FIXED_WIDTH_BYTES * (len(schema) - len(variable_cols))).cast(
        "long"
    )
    return sum(
        (zeroifnull(octet_length(column)) for column in variable_cols), fixed_bytes
    )
