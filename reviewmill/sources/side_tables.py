"""Key-only copies of a warehouse table, each optimized for one lookup that would otherwise scan the table.

A side table is stored under its base table's current version and catches up on pending loads before use. It has set
semantics, so reprocessing a load after an interruption is idempotent. It can be deleted at any time.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewmill.operators.incremental import ID_COLUMNS, keys_fit_broadcast
from reviewmill.sources.catalog import NamedTable, choose_bucket_count
from reviewmill.sources.changes import Changes
from reviewmill.sources.warehouse import Table, Warehouse

_UPDATE_LOCKS: dict[tuple[str, str], threading.Lock] = {}


def _get_update_lock(warehouse: Warehouse, table: Table) -> threading.Lock:
    """Return the lock that serializes updates to a table's side tables.

    Steps of a job may load into a table in parallel, but concurrent writes to the same directory would conflict.
    """
    return _UPDATE_LOCKS.setdefault((warehouse.root, table.name), threading.Lock())


def _id_schema(table: Table) -> StructType:
    return StructType([field for field in table.schema if field.name in ID_COLUMNS])


def update_id_table(warehouse: Warehouse, table: Table) -> str | None:
    """Append the distinct (store, user) ID pairs from pending loads to the ID side table and return its path.

    Returns None if the table is empty, has no ID columns, or has no partitions to prune.
    """
    id_cols = _id_schema(table).names
    path = f"{warehouse.path(table)}/_side/ids"
    if not (id_cols and table.partition_by):
        return None
    with _get_update_lock(warehouse, table):
        changes = Changes.of(warehouse, table, path)
        if changes.pending:
            changes.new_rows().select(*id_cols).dropna().distinct().write.mode(
                "append"
            ).parquet(f"{path}/rows")
            changes.mark_done()
    return f"{path}/rows" if changes.done or changes.pending else None


def read_distinct_ids(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the (store, user) ID pairs currently in a table, across all monthly partitions."""
    schema = _id_schema(table)
    path = update_id_table(warehouse, table)
    return (
        warehouse.spark.read.schema(schema).parquet(path)
        if path
        else warehouse.read(table).select(*schema.names)
    )


def _bucketed_copy(
    warehouse: Warehouse, table: Table, name: str, num_buckets: int
) -> NamedTable:
    for generation in count():
        # Skip copies that contain a withdrawn load, as they would prevent its rows from being reloaded.
        path = f"{warehouse.path(table)}/_side/fingerprints-{num_buckets}-{generation}"
        if not (changes := Changes.of(warehouse, table, path)).withdrawn:
            break
    partition_schema = StructType(
        [table.schema[column] for column in table.partition_by]
    )
    side_table = NamedTable.open(
        warehouse.spark, name, partition_schema, path, table.partition_by, num_buckets
    )
    if changes.pending:
        side_table.append(
            warehouse.read_to_compare(table, changes.pending).select(
                "fingerprint", *table.partition_by
            )
        )
        changes.mark_done()
    return side_table


@contextmanager
def stored_fingerprints(warehouse: Warehouse, table: Table) -> Iterator[DataFrame]:
    """Yield a table's `fingerprint` and partition columns, for use in joins inside the `with` block.

    Unless small enough to broadcast, they are read from a copy bucketed by fingerprint, so only the other side of the
    join is shuffled. Each fingerprint is shuffled when added to the copy, and again only after the table grows 4x.
    """
    spark = warehouse.spark
    row_count = warehouse.count(table)
    if keys_fit_broadcast(spark, row_count):
        yield warehouse.read_to_compare(table).select(
            "fingerprint", *table.partition_by
        )
        return

    # Spark only gets bucketing metadata from a catalog. The table is external, so dropping it keeps the files.
    name = f"reviewmill_fingerprints_{uuid.uuid4().hex}"
    try:
        with _get_update_lock(warehouse, table):
            side_table = _bucketed_copy(
                warehouse, table, name, choose_bucket_count(row_count)
            )
        yield side_table.read()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
