"""Track the review loads still pending for a scored table and split them into resumable chunks."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull

from reviewmill import schemas
from reviewmill.functions.rows import row_fingerprint
from reviewmill.jobs.run import AuditEntry, Run
from reviewmill.operators.reviews import union_providers, drop_null_text
from reviewmill.session import create_small_dataframe
from reviewmill.sources.changes import Changes, get_progress_dir
from reviewmill.sources.warehouse import (
    G_REVIEWS,
    Y_REVIEWS,
    Loads,
    Partitions,
    Table,
    Warehouse,
    new_load_id,
)

_PLAN_TABLE = Table("plan", schemas.SCORING_PLAN)
_POSITIONS_PER_MONTH = 2**20


def read_reviews_with_text(
    warehouse: Warehouse,
    g_loads: Loads = None,
    y_loads: Loads = None,
    months: Partitions = None,
) -> DataFrame:
    """Read the rows to score (those with non-null text) from both review tables, optionally by load and month."""
    g_reviews = warehouse.read(G_REVIEWS, g_loads, months)
    y_reviews = warehouse.read(Y_REVIEWS, y_loads, months)
    return drop_null_text(union_providers(g_reviews, y_reviews))


def _month_index() -> Column:
    return zeroifnull("year").cast("long") * 12 + zeroifnull("month")


def _compute_chunk_boundaries(reviews: DataFrame, num_chunks: int) -> list[int]:
    """Compute the boundary positions that split `reviews` into chunks of roughly equal size.

    Rows are counted by partition columns, so no data columns are read.
    """
    months, row_counts = zip(
        *sorted(reviews.groupBy(_month_index()).count().collect()) or [(0, 1)]
    )
    offsets = [0, *accumulate(row_counts)]
    total_rows = sum(row_counts)

    def get_position(row_index: int) -> int:
        i = bisect_right(offsets, row_index) - 1
        return (
            months[i] * _POSITIONS_PER_MONTH
            + (row_index - offsets[i]) * _POSITIONS_PER_MONTH // row_counts[i]
        )

    start_rows = sorted(
        {total_rows * chunk // num_chunks for chunk in range(num_chunks)}
    )
    return [*map(get_position, start_rows), (months[-1] + 1) * _POSITIONS_PER_MONTH]


class Backlog:
    """Tracks the loads of both review tables that have not been fully processed into `target`.

    Other jobs may already have scored some of their rows, so pending rows are still deduplicated against the target.
    """

    def __init__(self, warehouse: Warehouse, target: Table):
        self.warehouse, self.target = warehouse, target
        self._notes = Warehouse(
            warehouse.spark, get_progress_dir(warehouse, target, "reviews")
        )
        self.g, self.y = (
            Changes.of(warehouse, table, self._notes.root)
            for table in (G_REVIEWS, Y_REVIEWS)
        )

    def __bool__(self) -> bool:
        return bool(self.g.pending or self.y.pending)

    def mark_done(self, g_loads: Loads = None, y_loads: Loads = None) -> None:
        """Mark the given loads (all by default) as processed, excluding them from future backlogs."""
        self.g.mark_done(g_loads)
        self.y.mark_done(y_loads)

    def load(self, run: Run, finish: Callable[[DataFrame], DataFrame]) -> AuditEntry:
        """Process the backlog in a single load. `finish` adds derived columns to the rows missing from the target."""
        if not self:
            return run.skip(self.target)
        audit_entry = run.load(
            self.target,
            read_reviews_with_text(self.warehouse, self.g.pending, self.y.pending),
            finish,
        )
        self.mark_done()
        return audit_entry

    def unfinished_plan(self) -> "ChunkPlan | None":
        """Return the last saved plan if it has uncommitted chunks and all of its loads are still pending."""
        for plan_row in self._notes.read(_PLAN_TABLE).collect() if self else ():
            plan = ChunkPlan(self, *plan_row)
            if {*plan.g_loads, *plan.y_loads} <= {
                *self.g.pending,
                *self.y.pending,
            } and plan.remaining():
                return plan
        return None

    def new_plan(self, num_chunks: int) -> "ChunkPlan":
        """Split the backlog into `num_chunks` chunks (fewer if there are not enough rows) and save the plan."""
        if num_chunks < 1:
            raise ValueError("there must be at least one chunk")
        boundaries = _compute_chunk_boundaries(
            union_providers(self.g.new_rows(), self.y.new_rows()), num_chunks
        )
        fields = dict(
            zip(
                _PLAN_TABLE.schema.names,
                (new_load_id(), self.g.pending, self.y.pending, boundaries),
            )
        )
        self._notes.replace(
            _PLAN_TABLE,
            create_small_dataframe(self.warehouse.spark, [fields], _PLAN_TABLE.schema),
        )
        return ChunkPlan(self, **fields)


@dataclass(frozen=True)
class ChunkPlan:
    """A set of backlog loads, range-partitioned into chunks by month and row hash at the boundaries in `cuts`.

    Each chunk spans few months, large months are split across chunks, and duplicate rows land in the same chunk. Load
    ids are assigned to chunks up front, so the target table itself records which chunks are committed.
    """

    backlog: Backlog
    plan_id: str
    g_loads: list[str]
    y_loads: list[str]
    cuts: list[int]

    def load_id(self, chunk: int) -> str:
        """Return the load id used to commit a chunk."""
        return f"{self.plan_id}-{chunk}"

    def remaining(self) -> list[int]:
        """Return the indices of the uncommitted chunks."""
        committed = set(self.backlog.warehouse.loads(self.backlog.target))
        return [
            chunk
            for chunk in range(len(self.cuts) - 1)
            if self.load_id(chunk) not in committed
        ]

    def lacking(self, chunks: Sequence[int], existing_df: DataFrame) -> DataFrame:
        """Return the reviews in `chunks` whose fingerprint is not in `existing_df`.

        Both sides of the anti join are pruned to the month partitions that the chunks cover.
        """
        starts = (self.cuts[chunk] for chunk in chunks if chunk - 1 not in chunks)
        ranges = list(
            zip(
                starts,
                (
                    self.cuts[chunk + 1] - 1
                    for chunk in chunks
                    if chunk + 1 not in chunks
                ),
            )
        )

        def is_in_ranges(value: Column, scale: int) -> Column:
            return reduce(
                or_,
                (value.between(start // scale, end // scale) for start, end in ranges),
            )

        month_filter = is_in_ranges(_month_index(), _POSITIONS_PER_MONTH)
        reviews = read_reviews_with_text(
            self.backlog.warehouse, self.g_loads, self.y_loads
        ).filter(month_filter)
        position = _month_index() * _POSITIONS_PER_MONTH + pmod(
            xxhash64(*reviews.columns), lit(_POSITIONS_PER_MONTH)
        )
        keyed_df = reviews.filter(is_in_ranges(position, 1)).withColumn(
            "fingerprint", row_fingerprint(reviews.schema)
        )
        existing_fingerprints = existing_df.filter(month_filter).select("fingerprint")
        return keyed_df.join(existing_fingerprints, "fingerprint", "left_anti").drop(
            "fingerprint"
        )

    def mark_done(self) -> None:
        """Mark the plan's loads as processed, removing them from the backlog."""
        self.backlog.mark_done(self.g_loads, self.y_loads)


def chunk_plans(
    warehouse: Warehouse, target: Table, num_chunks: int
) -> Iterator[ChunkPlan]:
    """Yield any unfinished plan from a previous run and, once it is done, a new plan for any remaining backlog."""
    if unfinished_plan := Backlog(warehouse, target).unfinished_plan():
        yield unfinished_plan
    if remaining_backlog := Backlog(warehouse, target):
        yield remaining_backlog.new_plan(num_chunks)
