"""Column name normalization, column selection and DataFrame unions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def _require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise KeyError(f"no such column: {', '.join(missing)}")


def _select_by_position(rows: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select columns by position, which also works for names that are duplicated or need quoting."""
    names = rows.columns
    indexed_df = rows.toDF(*(f"_{position}" for position in range(len(names))))
    return indexed_df.selectExpr(*(f"_{position}" for position in positions)).toDF(
        *(names[p] for p in positions)
    )


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order. Raises KeyError if any is missing."""
    _require_columns(rows, names)
    return _select_by_position(rows, [rows.columns.index(name) for name in names])


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike `DataFrame.drop`, raises KeyError if any is missing."""
    _require_columns(rows, names)
    return rows.drop(*names)


def drop_repeated_columns(rows: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    return select_columns(rows, list(dict.fromkeys(rows.columns)))


def first_columns(rows: DataFrame, n: int) -> DataFrame:
    """Keep the first `n` columns."""
    return _select_by_position(rows, range(len(rows.columns))[:n])


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Convert column names to snake case: `reviewCount` becomes `review_count` and `userIDs` becomes `user_ids`."""
    return rows.toDF(
        *(re.sub("([a-z])([A-Z])", r"\1_\2", name).lower() for name in rows.columns)
    )


def normalize_listing_export(
    export_df: DataFrame,
    width: int = 14,
    unwanted: Sequence[str] = (
        "name",
        "address",
        "is_open",
        "attributes",
        "categories",
        "hours",
    ),
) -> DataFrame:
    """Normalize a Y listings export with duplicate, extra and camel-case columns to the warehouse columns."""
    return (
        export_df.transform(drop_repeated_columns)
        .transform(first_columns, width)
        .transform(snake_case_columns)
        .transform(drop_columns, unwanted)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, tagging each with its mapping key in a leading `label_column`."""
    return union_by_name(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )
