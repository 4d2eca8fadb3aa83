"""Streaming append with file-level deduplication, for tables in which duplicate rows are valid.

A row fingerprint cannot distinguish a duplicate post from a redelivery, so each row is stored with its source file path.
The column has negligible overhead in Parquet and is committed atomically with the row. While the checkpoint exists, Spark
processes each file once and the column is never read. A stream that starts without a checkpoint, or after table
compaction, reads the column once from the untracked loads and skips those files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewmill import schemas
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.sources.changes import Changes
from reviewmill.sources.warehouse import Table, Warehouse
from reviewmill.streaming.landing import TriggerConfig, checkpoint_folder, start

_STORED_FILES = Table("stored_files", schemas.LANDED_FILE)


def append_by_file(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    stream_name: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a stream that appends the rows whose `landed_file` was not already in `table` at startup.

    As in Spark, files are identified by path only. Rows with a null path rely on the checkpoint for deduplication.
    """
    metadata_store = Warehouse(
        warehouse.spark, checkpoint_folder(warehouse, stream_name)
    )
    load_tracker = Changes.of(warehouse, table, metadata_store.root)
    if load_tracker.pending:
        metadata_store.append(
            _STORED_FILES,
            load_tracker.new_rows().select("landed_file").dropna().distinct(),
        )
        load_tracker.mark_done()
    if metadata_store.count(_STORED_FILES):
        stream_df = join_lookup(
            stream_df,
            Lookup.saved(metadata_store.read(_STORED_FILES).distinct()),
            "landed_file",
            "left_anti",
        )

    def commit(batch_df: DataFrame, load_id: str) -> None:
        if not warehouse.has_load(table, load_id):
            load_tracker.mark_done([load_id])
            warehouse.append(table, batch_df, load_id)

    return start(stream_df, warehouse, stream_name, commit, trigger)
