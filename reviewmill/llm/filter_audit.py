"""Audit what each filter in a chain removes under every possible filter order.

A document's outcome depends only on which filters it fails, so the texts are scanned once and aggregated to one
weighted row per group (`part`) and failure pattern. A pattern is encoded as 0 for a failed filter and infinity for a
passed one, and an order as each filter's position in it. The min-plus product of the two matrices gives the step that
removes each pattern in each order, and every count is a weighted scatter-add over that step.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from reviewmill.llm.expressions import text_digest
from reviewmill.llm.staging import Scratch
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.session import materialize_to_parquet

# Bounds task memory: each task stores one removal step per (pattern, order) pair.
_MAX_PATTERNS_TIMES_ORDERS = 2**24


@dataclass(frozen=True)
class DuplicateFilter:
    """Filter that rejects a document if one with a smaller id has the same `content`, even if that one was removed."""

    content: Column | str = "text"


# Either a row-level predicate that is true for failing documents, or a duplicate check.
Filter = Column | DuplicateFilter


def find_removal_steps(failures: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step per pattern (rows) and order (columns), or the filter count if never removed."""
    num_filters = failures.shape[1]
    masks = np.where(failures, 0, num_filters).astype(np.int8)
    positions = np.argsort(orders, axis=1).T.astype(np.int8)
    return reduce(
        np.minimum, map(np.add.outer, masks.T, positions), np.int8(num_filters)
    )


def count_removals(
    failures: np.ndarray, weights: Mapping[str, np.ndarray], orders: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute audit metrics by order (rows) and step (columns). `weights["removed"]` counts documents per pattern."""
    steps = find_removal_steps(failures, orders)
    doc_counts = weights["removed"]
    num_filters = orders.shape[1]

    def sum_by_step(weight: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(orders), num_filters + 1), np.int64)
        np.add.at(counts, (np.arange(len(orders)), steps), weight[:, None])
        return counts[:, :num_filters]

    removal_counts = {name: sum_by_step(weight) for name, weight in weights.items()}
    redundant_masks = (
        failures[:, orders[:, step]] & (steps < step) for step in range(num_filters)
    )
    filter_totals = np.zeros(num_filters, np.int64)
    np.add.at(filter_totals, orders, removal_counts["removed"])
    return removal_counts | {
        "kept": doc_counts.sum() - removal_counts["removed"].cumsum(axis=1),
        "redundant": np.column_stack([doc_counts @ mask for mask in redundant_masks]),
        "unique_fails": ((doc_counts * (failures.sum(axis=1) == 1)) @ failures)[orders],
        "shapley": filter_totals[orders],
    }


def _encode_filter_orders(
    names: list[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    if not names or any(sorted(order) != sorted(names) for order in orders or ()):
        raise ValueError(
            "there must be a filter, and each order must name every filter once"
        )
    if (
        2 ** len(names) * (len(orders) if orders else math.factorial(len(names)))
        > _MAX_PATTERNS_TIMES_ORDERS
    ):
        raise ValueError(
            "these are too many orders for so many filters; name those that matter"
        )
    return np.array(
        [
            [names.index(name) for name in order]
            for order in orders or permutations(names)
        ]
    )


def _count_failure_patterns(
    docs: DataFrame, filters: list[Filter], part: str, labels: DataFrame | None, id: str
) -> DataFrame:
    """Count documents per `part` and failed-filter bit `mask`, both in total (`removed`) and for each label."""
    digests = {
        bit: text_digest(rule.content)
        for bit, rule in enumerate(filters)
        if isinstance(rule, DuplicateFilter)
    }
    predicate_bits = (
        when(rule, 1 << bit).otherwise(0)
        for bit, rule in enumerate(filters)
        if bit not in digests
    )
    evaluated = docs.select(
        col(id).alias("id"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        sum(predicate_bits, lit(0)).alias("mask"),
        *(digest.alias(f"digest{bit}") for bit, digest in digests.items()),
    )
    with Scratch(docs.sparkSession) as scratch:
        rows = evaluated = scratch.save(evaluated)
        for bit in digests:
            groups = evaluated.groupBy(f"digest{bit}").agg(
                F.min("id").alias("first_id"), count("*").alias("copies")
            )
            duplicate_lookup = Lookup.saved(groups.filter("copies > 1").drop("copies"))
            rows = join_lookup(
                rows, duplicate_lookup, f"digest{bit}", "left", stored=rows is evaluated
            )
            mask = col("mask") + when(col("id") > col("first_id"), 1 << bit).otherwise(
                0
            )
            rows = rows.withColumn("mask", mask).drop("first_id", f"digest{bit}")

        label_cols = (
            {}
            if labels is None
            else {f"{name}_lost": name for name in labels.columns if name != id}
        )
        if label_cols:
            doc_labels = labels.groupBy(col(id).alias("id")).agg(
                *(bool_or(label_cols[metric]).alias(metric) for metric in label_cols)
            )
            rows = join_lookup(rows, doc_labels, "id", "left")
        aggregations = count("*").alias("removed"), *(
            count_if(metric).alias(metric) for metric in label_cols
        )
        return materialize_to_parquet(rows.groupBy("part", "mask").agg(*aggregations))


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    labels: DataFrame | None = None,
    orders: Sequence[Sequence[str]] | None = None,
    part: str = "source",
    id: str = "doc_id",
    separator: str = ",",
) -> DataFrame:
    """Return document counts per `part`, filter order and 1-based step. `orders` defaults to all permutations.

    | Column | Description |
    | --- | --- |
    | `filter_order`, `filter` | filter names joined by `separator`, and the name of this step's filter |
    | `kept`, `removed` | documents remaining after this step, and documents removed by it |
    | `redundant` | documents that fail this filter but were removed by an earlier step |
    | `unique_fails` | documents that fail only this filter |
    | `<label>_lost` | labelled documents removed by this step, per boolean column of `labels` (id, labels...) |
    | `shapley` | this filter's `removed` summed over all orders: its Shapley value times the number of orders |

    A null predicate counts as a pass, and a null part is treated as the empty string. `DuplicateFilter` treats null
    content as empty and compares texts in full regardless of length. Rows with the same id are not duplicates of each
    other, and a row with a null id is never a duplicate. Repeated rows are each counted. An id has a label if any of
    its rows in `labels` is true. Other columns are ignored, and empty input produces empty output.
    """
    names = list(filters)
    encoded_orders = _encode_filter_orders(names, orders)
    patterns = _count_failure_patterns(docs, list(filters.values()), part, labels, id)
    weight_cols = patterns.columns[2:]
    metric_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *weight_cols[1:],
        "shapley",
    ]

    def audit_group(table: pa.Table) -> pa.Table:
        failures = table["mask"].to_numpy()[:, None] >> np.arange(len(names)) & 1 == 1
        counts = count_removals(
            failures,
            {name: table[name].to_numpy() for name in weight_cols},
            encoded_orders,
        )
        named_orders = np.array(names, object)[encoded_orders]
        key_cols = {
            "part": pa.repeat(table["part"][0], encoded_orders.size),
            "filter_order": [
                separator.join(order) for order in named_orders for _ in order
            ],
            "step": np.tile(
                np.arange(1, len(names) + 1, dtype=np.int32), len(encoded_orders)
            ),
        }
        return pa.table(
            key_cols
            | {name: counts[name].ravel() for name in metric_cols}
            | {"filter": named_orders.ravel()}
        )

    schema = f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in metric_cols)}"
    return patterns.groupBy("part").applyInArrow(
        audit_group, f"{schema}, filter string"
    )
