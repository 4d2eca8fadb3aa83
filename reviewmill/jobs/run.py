"""Idempotent loading, load verification and audit logging for a job run against a warehouse."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reviewmill.operators.incremental import Batch
from reviewmill.session import (
    checkpoint_with_metrics,
    run_concurrently,
    resolve_output_dir,
    create_small_dataframe,
)
from reviewmill.sources.readers import SchemaError
from reviewmill.sources.side_tables import (
    stored_fingerprints,
    read_distinct_ids,
    update_id_table,
)
from reviewmill.sources.warehouse import AUDIT_LOG, Table, Warehouse, new_load_id
from reviewmill.sources.writers import rebalance_for_write

logger = logging.getLogger(__name__)

# Audit log statuses for loads.
EMPTY = "empty"
FULL_LOAD = "full load"
PENDING_ROWS_LOADED = "pending rows loaded"
ALREADY_REGISTERED = "already registered"
DAYS_REPLACED = "days replaced"
REPLACED = "replaced"
ERROR = "error"

# Audit log statuses for post-load verification.
COMPLETE = "complete"
PENDING = "pending"
NOTHING_TO_UPDATE = "nothing to update"


class RunFailed(RuntimeError):
    """Raised when a run has a failed step. See the audit log for details."""


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at `root`, defaulting to a new, empty one in the shared directory."""
    return Warehouse(spark, resolve_output_dir(spark, root, "warehouse"))


@dataclass(frozen=True)
class AuditEntry:
    """A single audit log entry."""

    dataset: str
    description: str
    rows_loaded: int = 0
    table_rows: int | None = None
    missing_rows: int | None = None
    load_id: str | None = None
    message: str | None = None

    @property
    def is_failure(self) -> bool:
        return self.description in (ERROR, PENDING)

    def __str__(self) -> str:
        row_summary = (
            f"{self.rows_loaded} rows loaded"
            if self.missing_rows is None
            else f"{self.missing_rows} rows missing"
        )
        return f"{self.dataset}: {self.description} ({self.message or row_summary})"


class Run:
    """Loads batches into a warehouse and logs each outcome immediately, timestamped with `now` or the current time.

    A load is logged as a full load if no existing row, in any month, has both a store and a user found in the batch.
    """

    def __init__(self, warehouse: Warehouse, now: datetime | None = None):
        self.warehouse, self.now = warehouse, now
        self.run_id = uuid.uuid4().hex
        self.outcomes: list[AuditEntry] = []
        self._logging = threading.Lock()

    def record(self, entry: AuditEntry) -> AuditEntry:
        """Append an entry to the audit log. All entries from a run are stored as a single load."""
        timestamp = self.now or datetime.now(UTC)
        run_metadata = {
            "run_id": self.run_id,
            "log_date": f"{timestamp:%Y-%m-%d}",
            "log_time": f"{timestamp:%H:%M:%S}",
        }
        entry_df = create_small_dataframe(
            self.warehouse.spark, [run_metadata | asdict(entry)], AUDIT_LOG.schema
        )
        with self._logging:
            self.warehouse.add_line(AUDIT_LOG, entry_df, self.run_id)
        self.outcomes.append(entry)
        logger.log(logging.ERROR if entry.is_failure else logging.INFO, "%s", entry)
        return entry

    def load(
        self,
        table: Table,
        batch: DataFrame | Batch,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        dataset: str | None = None,
    ) -> AuditEntry:
        """Append the rows of `batch` not yet in the table, and log the outcome under `dataset` or the table name.

        `finish` adds the table's derived columns. It runs only on new rows, so expensive transforms are acceptable.
        The load is idempotent: loading the same batch again appends nothing.
        """
        load_id = new_load_id()
        existing_count = self.warehouse.count(table)

        def append(df: DataFrame) -> int:
            return self.warehouse.append(table, finish(df), load_id)

        if self.warehouse.loads(table):
            staged_batch = (
                batch
                if isinstance(batch, Batch)
                else Batch.of(batch, table.partition_by)
            )
            status, rows_loaded = self._load_unseen(table, staged_batch, append)
        else:
            # The initial load has nothing to compare against, so write directly without staging.
            rows_loaded = append(batch.rows if isinstance(batch, Batch) else batch)
            status = classify_load(rows_loaded, rows_loaded, is_related=False)
        if not rows_loaded:
            return self.record(
                AuditEntry(dataset or table.name, status, table_rows=existing_count)
            )
        entry = AuditEntry(
            dataset or table.name,
            status,
            rows_loaded,
            existing_count + rows_loaded,
            load_id=load_id,
        )
        # Update the ID table now so that later runs do not have to scan this load for its IDs.
        run_concurrently(
            self.warehouse.spark,
            lambda: self.record(entry),
            lambda: update_id_table(self.warehouse, table),
        )
        return entry

    def _compared_with(
        self, table: Table, batch: Batch
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the existing rows to compare a batch against.

        A small batch is broadcast and joined directly to the table's files, so it needs no bucketed copy.
        """
        if batch.is_small:
            affected_partitions = (
                batch.partitions
                if tuple(batch.partition_by) == table.partition_by
                else None
            )
            return nullcontext(
                self.warehouse.read_to_compare(table, partitions=affected_partitions)
            )
        return stored_fingerprints(self.warehouse, table)

    def _load_unseen(
        self, table: Table, batch: Batch, append: Callable[[DataFrame], int]
    ) -> tuple[str, int]:
        """Append the batch's new rows and return the load status and the number of rows loaded."""
        if set(batch.schema.names) != set(table.identity.names):
            raise SchemaError(
                f"a batch for {table.name} must have the columns {', '.join(table.identity.names)}"
            )
        with self._compared_with(table, batch) as existing_df:
            new_df = stage_new_rows(batch, existing_df)
        rows_loaded, is_related = 0, False
        if new_df is not None:
            overlap_df = batch.overlap_with(read_distinct_ids(self.warehouse, table))
            steps = lambda: append(new_df), lambda: not overlap_df.isEmpty()
            rows_loaded, is_related = run_concurrently(self.warehouse.spark, *steps)
        return classify_load(batch.size, rows_loaded, is_related), rows_loaded

    def skip(self, table: Table, dataset: str | None = None) -> AuditEntry:
        """Log that a table is already up to date, without comparing any rows."""
        return self.record(
            AuditEntry(
                dataset or table.name,
                ALREADY_REGISTERED,
                table_rows=self.warehouse.count(table),
            )
        )

    def verify(
        self, table: Table, batch: Batch, dataset: str | None = None
    ) -> AuditEntry:
        """Reread the table and log whether it contains every row of `batch`."""
        with self._compared_with(table, batch) as existing_df:
            result = batch.reconcile(existing_df, by=[]).first()
        return self.record(
            AuditEntry(
                dataset or table.name, result.status, missing_rows=result.missing_rows
            )
        )

    @contextmanager
    def step(self, table: Table, dataset: str | None = None) -> Iterator[None]:
        """Catch and log errors raised while processing a table, so that the run's other steps can continue."""
        try:
            yield
        except Exception as error:
            row_count = self.warehouse.count(table)
            self.record(
                AuditEntry(
                    dataset or table.name,
                    ERROR,
                    table_rows=row_count,
                    message=str(error),
                )
            )

    def load_each(
        self, batch_builders: Mapping[Table, Callable[[], DataFrame]]
    ) -> "Run":
        """Build and load a batch for each table concurrently, each in its own `step`."""

        def load_table(table: Table) -> None:
            with self.step(table):
                self.load(table, batch_builders[table]())

        run_concurrently(
            self.warehouse.spark,
            *(partial(load_table, table) for table in batch_builders),
        )
        return self

    def raise_on_failure(self) -> "Run":
        """Raise `RunFailed` if a step failed or verification found missing rows; otherwise return the run."""
        failures = [str(entry) for entry in self.outcomes if entry.is_failure]
        if failures:
            raise RunFailed("; ".join(failures))
        return self

    def added_to(self, table: Table) -> DataFrame:
        """Return the rows that this run appended to a table."""
        run_load_ids = {entry.load_id for entry in self.outcomes}
        return self.warehouse.read(
            table,
            [
                load_id
                for load_id in self.warehouse.loads(table)
                if load_id in run_load_ids
            ],
        )

    def log(self) -> DataFrame:
        """Return this run's entries from the audit log table."""
        return self.warehouse.read(AUDIT_LOG, [self.run_id] if self.outcomes else [])


def stage_new_rows(batch: Batch, existing_df: DataFrame) -> DataFrame | None:
    """Checkpoint and return the batch rows not in `existing_df`, ready to append, or None if there are none."""
    if not batch.size:
        return None
    new_df, metrics = checkpoint_with_metrics(
        batch.unseen_in(existing_df), rows=count("*")
    )
    if not metrics["rows"]:
        return None
    # A few new rows may be spread across all tasks of a large batch. Partitioned writes are rebalanced anyway.
    return new_df if batch.partition_by else rebalance_for_write(new_df)


def classify_load(batch_size: int, rows_loaded: int, is_related: bool) -> str:
    """Return the audit log status for a load.

    `is_related` means that an existing row has both a store and a user found in the batch.
    """
    if not rows_loaded:
        return ALREADY_REGISTERED if batch_size else EMPTY
    return PENDING_ROWS_LOADED if is_related else FULL_LOAD
