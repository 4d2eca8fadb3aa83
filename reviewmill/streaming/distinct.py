"""Streaming append with row-level deduplication, regardless of how often or how late a row arrives.

The stream's keyed state holds the fingerprints of all rows seen so far. It is stored in RocksDB with no watermark, so a
micro-batch costs one lookup per row and never scans the output of earlier batches.

The table may contain rows missing from the state if the checkpoint was lost or another job wrote to the table while
the stream was stopped. On startup, their fingerprints are backfilled into the state once, through a second source.
Until the backfill completes, each micro-batch is also deduplicated against those loads.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reviewmill.functions.rows import row_fingerprint
from reviewmill.jobs.run import (
    ALREADY_REGISTERED,
    FULL_LOAD,
    PENDING_ROWS_LOADED,
    AuditEntry,
    Run,
    stage_new_rows,
)
from reviewmill.operators.incremental import Batch
from reviewmill.session import checkpoint_with_metrics, configured
from reviewmill.sources import paths
from reviewmill.sources.changes import Changes
from reviewmill.sources.warehouse import Table, new_load_id
from reviewmill.streaming.landing import TriggerConfig, checkpoint_folder, start

_STATE = "spark.sql.streaming.stateStore"
# Defaults that the session can override. With changelog checkpointing off, each batch uploads the new state files and
# a restart opens them directly. With it on, a restart would replay every fingerprint since the last snapshot.
_STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


class _BatchAppender:
    """Commits the micro-batches of one streaming run and tracks the loads that are missing from its state."""

    def __init__(
        self,
        run: Run,
        table: Table,
        folder: str,
        finish: Callable[[DataFrame], DataFrame],
    ):
        self._run = run
        self._table = table
        self._folder = folder
        self._finish = finish
        self._loads = Changes.of(run.warehouse, table, folder)
        self._unknown = self._loads.pending
        self._is_first = not self._loads.done + self._loads.pending
        # Sentinel that marks the backfill batch. It is too short to match a fingerprint, so it survives deduplication.
        self._receipt = lit(uuid.uuid4().bytes)

    def stored_fingerprints(self) -> DataFrame:
        """Return a stream that emits the fingerprints of all untracked loads in a single micro-batch."""
        warehouse = self._run.warehouse
        backfill_dir = f"{self._folder}/stored"
        paths.touch(warehouse.spark, f"{backfill_dir}/_CREATED")
        if self._unknown:
            backfill_df = warehouse.read_to_compare(self._table, self._unknown).select(
                "fingerprint"
            )
            sentinel_df = warehouse.spark.range(1, numPartitions=1).select(
                self._receipt
            )
            backfill_df.union(sentinel_df).write.parquet(
                f"{backfill_dir}/{new_load_id()}"
            )
        return (
            warehouse.spark.readStream.schema("fingerprint binary")
            .option("recursiveFileLookup", True)
            .parquet(backfill_dir)
        )

    def commit(self, batch_df: DataFrame, load_id: str) -> None:
        """Append the deduplicated rows of a micro-batch and record an audit entry."""
        warehouse = self._run.warehouse
        table = self._table
        is_sentinel = col("fingerprint") == self._receipt
        checkpointed_df, metrics = checkpoint_with_metrics(
            batch_df.filter(isnotnull("row") | is_sentinel),
            rows=count("row"),
            receipts=count_if(is_sentinel),
        )
        new_df = (
            checkpointed_df.filter("row IS NOT NULL").select("row.*")
            if metrics["rows"]
            else None
        )

        is_replay = warehouse.has_load(table, load_id)
        if new_df is not None and (
            loads_to_check := sorted({*self._unknown, *[load_id] * is_replay})
        ):
            new_df = stage_new_rows(
                Batch.of(new_df, table.partition_by),
                warehouse.read_to_compare(table, loads_to_check),
            )
        audit_entry = (
            AuditEntry(table.name, ALREADY_REGISTERED)
            if new_df is None
            else self._append(new_df, load_id, is_replay)
        )
        self._run.record(audit_entry)
        if metrics["receipts"]:
            self._loads.mark_done(self._unknown)
            self._unknown = []

    def _append(self, df: DataFrame, load_id: str, is_replay: bool) -> AuditEntry:
        if is_replay:
            # A replay can have extra rows if a lookup changed. Write them as an untracked load for the next run to backfill.
            load_id = new_load_id()
        else:
            # Safe to mark as done: Spark retries this batch until its state is also committed.
            self._loads.mark_done([load_id])
        rows_loaded = self._run.warehouse.append(self._table, self._finish(df), load_id)
        description, self._is_first = (
            FULL_LOAD if self._is_first else PENDING_ROWS_LOADED
        ), False
        return AuditEntry(self._table.name, description, rows_loaded, load_id=load_id)


def append_distinct(
    stream_df: DataFrame,
    run: Run,
    table: Table,
    trigger: TriggerConfig,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a stream that appends rows not already in `table`. `finish` adds derived columns to the new rows only.

    The number of state partitions is fixed by the session's shuffle partition setting on the first run, so configure
    it for the table's expected final size.
    """
    spark = run.warehouse.spark
    stream_name = f"distinct_{table.name}"
    appender = _BatchAppender(
        run, table, checkpoint_folder(run.warehouse, stream_name), finish
    )
    keyed_df = stream_df.select(
        row_fingerprint(table.identity).alias("fingerprint"), struct("*").alias("row")
    )
    combined_df = keyed_df.unionByName(
        appender.stored_fingerprints(), allowMissingColumns=True
    )
    with configured(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()},
    ):
        return start(
            combined_df.dropDuplicates(["fingerprint"]),
            run.warehouse,
            stream_name,
            appender.commit,
            trigger,
        )
