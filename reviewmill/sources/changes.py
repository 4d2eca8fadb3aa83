"""Change tracking for incremental processing: by load for tables and by file for raw datasets."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from reviewmill import schemas
from reviewmill.operators.columns import union_by_name
from reviewmill.operators.joins import Lookup
from reviewmill.session import checkpoint_with_metrics, create_small_dataframe
from reviewmill.sources import paths
from reviewmill.sources.inputs import InputsLike, Location, as_inputs, scan
from reviewmill.sources.warehouse import Table, Warehouse

_TRACKED_FILES_TABLE = Table("files", schemas.TRACKED_FILES)
# Maximum number of new keys to push down as an IN filter. More would match most pages of a file anyway.
_MAX_KEYS_IN_FILTER = 1000


def get_progress_dir(warehouse: Warehouse, target: Table, job_name: str) -> str:
    """Return the directory where a job tracks its progress in building `target`.

    The state is stored inside the target's current version. Replacing or deleting that version also discards the
    state, so the job reconciles its full input against the target again.
    """
    return f"{warehouse.path(target)}/_progress/{job_name}"


@dataclass(frozen=True)
class Changes:
    """A snapshot of a table's loads, split into those a consumer has processed (`done`) and those still `pending`.

    Delivery is at-least-once: a load is marked only after processing, so a failure in between redelivers it and
    consumers must be idempotent. `withdrawn` holds marked loads that are no longer in the table.
    """

    warehouse: Warehouse
    table: Table
    marks: str
    done: list[str]
    pending: list[str]
    withdrawn: set[str]

    @classmethod
    def of(cls, warehouse: Warehouse, table: Table, progress_dir: str) -> "Changes":
        """Build a snapshot from the consumer's markers in `progress_dir`, without opening any data files."""
        marker_dir = f"{progress_dir}/done/{table.name}"
        load_ids = warehouse.loads(table)
        marked_ids = {
            marker.rpartition("/")[2]
            for marker in paths.glob_paths(warehouse.spark, f"{marker_dir}/*")
        }
        done, pending = (
            [load_id for load_id in load_ids if (load_id in marked_ids) == is_done]
            for is_done in (True, False)
        )
        return cls(
            warehouse, table, marker_dir, done, pending, marked_ids.difference(load_ids)
        )

    def new_rows(self) -> DataFrame:
        """Read the pending loads."""
        return self.warehouse.read(self.table, self.pending)

    def all_rows(self) -> DataFrame:
        """Read both processed and pending loads."""
        return self.warehouse.read(self.table, self.done + self.pending)

    def mark_done(self, load_ids: Iterable[str] | None = None) -> None:
        """Mark `load_ids` as processed. Defaults to all pending loads."""
        for load_id in self.pending if load_ids is None else load_ids:
            paths.touch(self.warehouse.spark, f"{self.marks}/{load_id}")


def _compare_snapshots(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Full outer join two snapshots. `_now` and `_before` are true if the row is in that snapshot, otherwise null."""
    return current_df.withColumn("_now", lit(True)).join(
        previous_df.withColumn("_before", lit(True)), current_df.columns, "full"
    )


class FileChanges:
    """A snapshot of a raw dataset's files, with flags for whether any are processed (`done`) or `pending`.

    A file is pending unless the previous run recorded the same size, modification time and read format. This covers
    files that arrive late, grow, or reappear after being absent for a run. A dataset that is not file-based is always
    reprocessed in full. As with `Changes`, delivery is at-least-once.
    """

    def __init__(
        self, spark: SparkSession, data: InputsLike, dataset: str, progress_dir: str
    ):
        self._notes = Warehouse(spark, progress_dir)
        self._dataset = dataset
        self._all = self._new = as_inputs(data)
        self.done = False
        self.pending = True
        self._files_differ = True

        source = self._all.source(dataset)
        if not isinstance(source, Location) or not source.is_files:
            self._files = create_small_dataframe(spark, [], _TRACKED_FILES_TABLE.schema)
            return
        self._files = source.files(spark).withColumn("format", lit(source.format))
        if self._notes.loads(_TRACKED_FILES_TABLE):
            self._compare_with_notes(source)

    def _compare_with_notes(self, source: Location) -> None:
        pending_mtime = when(isnull("_before"), col("modified_millis"))
        count_exprs = count_if(col("_now") & col("_before")), count("*")
        diff_df = _compare_snapshots(
            self._files, self._notes.read(_TRACKED_FILES_TABLE)
        )
        min_mtime, max_mtime, unchanged_count, total_count = diff_df.agg(
            F.min(pending_mtime), F.max(pending_mtime), *count_exprs
        ).first()
        self.done, self.pending, self._files_differ = (
            unchanged_count > 0,
            min_mtime is not None or not unchanged_count,
            unchanged_count < total_count,
        )
        if self.done and self.pending:
            self._new = self._all.using(
                **{
                    self._dataset: replace(
                        source, modified_since=min_mtime, modified_until=max_mtime
                    )
                }
            )

    def new_rows(self) -> DataFrame:
        """Read the pending files and any other files that fall within their modification time range."""
        return scan(self._notes.spark, self._new, self._dataset)

    def all_rows(self) -> DataFrame:
        """Read all files in the dataset."""
        return scan(self._notes.spark, self._all, self._dataset)

    def mark_done(self) -> None:
        """Mark the files as processed, using the metadata captured when they were listed."""
        if self._files_differ:
            self._notes.replace(_TRACKED_FILES_TABLE, self._files)


class JoinChanges:
    """An incremental join of a source with a lookup of distinct, non-null `keys`, where either side may have changed.

    The delta is the pending loads or files joined to existing keys, plus the full source joined to new keys. The two
    parts have disjoint keys, so each can be deduplicated independently. Earlier loads are read only for new keys.

    A small set of new keys is also pushed down to the scan as a filter for data skipping. The filter uses the
    lookup's first column; pass `source_column` if it has a different name in the source.
    """

    def __init__(
        self,
        source_changes: Changes | FileChanges,
        keys: Lookup,
        progress_dir: str,
        source_column: str | None = None,
    ):
        self._loads, self._keys = source_changes, keys
        self._notes = Warehouse(keys.table.sparkSession, progress_dir)
        self._noted = Table("keys", keys.table.schema)
        self._kept = keys
        self._added = None
        self._may_be_added = lit(True)
        self._keys_differ = True
        if self._loads.done:
            key_columns = keys.table.columns
            diff_df, metrics = checkpoint_with_metrics(
                _compare_snapshots(keys.table, self._notes.read(self._noted)),
                added=count_if(isnull("_before")),
                gone=count_if(isnull("_now")),
            )
            self._keys_differ = any(metrics.values())
            if metrics["added"]:
                self._kept = Lookup(
                    diff_df.filter("_now AND _before").select(*key_columns), keys.small
                )
                self._added = Lookup.saved(
                    diff_df.filter("_before IS NULL").select(*key_columns)
                )
                if metrics["added"] <= _MAX_KEYS_IN_FILTER:
                    filter_values = sorted(
                        {
                            row[0]
                            for row in self._added.table.select(
                                key_columns[0]
                            ).collect()
                        }
                    )
                    self._may_be_added = col(source_column or key_columns[0]).isin(
                        filter_values
                    )

    def new_rows(
        self, join_fn: Callable[[DataFrame, Lookup], DataFrame]
    ) -> DataFrame | None:
        """Apply `join_fn` to the unprocessed combinations of rows and keys, or return None if there are none."""
        delta_dfs = (
            [join_fn(self._loads.new_rows(), self._kept)] if self._loads.pending else []
        )
        delta_dfs += (
            [join_fn(self._loads.all_rows().filter(self._may_be_added), self._added)]
            if self._added
            else []
        )
        return union_by_name(delta_dfs) if delta_dfs else None

    def mark_done(self) -> None:
        """Commit keys before loads, so a failure in between never marks a load as processed for a key it missed."""
        if self._keys_differ:
            self._notes.replace(self._noted, self._keys.table)
        self._loads.mark_done()
