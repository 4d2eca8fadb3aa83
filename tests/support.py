"""Test helpers for comparing results and building small input tables."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill import schemas
from reviewmill.functions.rows import LOSSLESS_JSON_OPTIONS
from reviewmill.session import create_small_dataframe
from reviewmill.sources.inputs import Inputs, Location
from reviewmill.sources.warehouse import AUDIT_LOG, Table, Warehouse

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 7)
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats and treating NaNs as equal."""
    return Counter(
        _normalize_value(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"surplus: {str(extra[:3])[:1500]}\nmissing: {str(missing[:3])[:1500]}"


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the datasets in `folder` and return the columns (with Spark type names) and rows."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so optimizations based on them give wrong results for columns containing NaN.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in schemas.RAW:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def land_json_lines(df: DataFrame, folder: Path) -> Location:
    df.write.options(**LOSSLESS_JSON_OPTIONS).json(str(folder))
    return Location(str(folder), "json-lines")


def make_inputs(spark: SparkSession, **datasets: list[dict]) -> Inputs:
    """Build in-memory inputs from the given records. Omitted columns are null and omitted datasets are empty."""
    dfs = {
        name: create_small_dataframe(spark, datasets.get(name, []), schema)
        for name, schema in schemas.RAW.items()
    }
    return Inputs(datasets=dfs)


def write_datasets(folder: Path, datasets: Mapping[str, list[dict]]) -> str:
    """Write a Parquet file for every raw dataset and return the folder. Omitted datasets are written with no rows."""
    for name, schema in schemas.RAW.items():
        arrow_table = pa.Table.from_pylist(
            datasets.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def right_join_subplan(joined_df: DataFrame) -> str:
    """Return the right subtree of a physical plan that contains a single join."""
    return re.search(
        r"(?s)\n *\+- (?:(?!\n *:).)*\Z", physical_plan(joined_df).partition("Join")[2]
    )[0]


class BrokenModel:
    """Model stub that raises an error on the first non-null text."""

    def with_logits(self, reviews, cleaned):
        error_col = when(cleaned.isNotNull(), raise_error(lit("model is down"))).cast(
            "double"
        )
        return reviews.withColumns(
            {"negative_logit": error_col, "positive_logit": error_col}
        )


def data_files(warehouse: Warehouse) -> set[Path]:
    return {
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if AUDIT_LOG.name not in path.parts
    }


def list_table_files(
    warehouse: Warehouse, *tables: Table, folder: str = ""
) -> list[Path]:
    """List the tables' Parquet files across all loads, optionally limited to the partition directory `folder`."""
    return [
        path
        for table in tables
        for path in Path(warehouse.path(table)).glob(f"load=*/{folder}/**/*.parquet")
    ]


def _overwrite_preserving_mtime(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def corrupt_files(files: list[Path]) -> None:
    """Overwrite files with garbage bytes so that reads fail, preserving their size and modification time."""
    assert files
    for path in files:
        _overwrite_preserving_mtime(path, b"?" * path.stat().st_size)


@contextmanager
def unreadable(files: list[Path]) -> Iterator[None]:
    """Corrupt files for the duration of the `with` block."""
    original_contents = {path: path.read_bytes() for path in files}
    corrupt_files(files)
    yield
    for path, content in original_contents.items():
        _overwrite_preserving_mtime(path, content)
