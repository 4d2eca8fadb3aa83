"""Build a prefix trie of conversation turns and compute the tokens that prefix caching saves in each subtree.

The trie is split by depth into fixed-height bands. Each band descends from a band root, the last node of the band
above. Subtree totals are rolled up band by band: a node is exploded only to its ancestors up to its band root. The band
roots form a coarser tree, shallower by a factor of the band height, whose totals are computed recursively. Each of
those totals is then added to the band above as if it were one more node. A node therefore produces at most
`band_height` rows, and the number of rounds is the base-`band_height` logarithm of the maximum depth.

A node's key is the XOR of the 128-bit hashes of its (depth, turn) pairs. Texts are read once and never shuffled. No
step collects a node's conversations or children in one task, or more than a fixed number of a conversation's turns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    octet_length,
    row_number,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from reviewmill.llm.expressions import text_digest, text_or_empty
from reviewmill.llm.staging import Scratch, skew_join
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.operators.ranking import with_running_total
from reviewmill.session import materialize_to_parquet

_KEY_FIELDS = ("high", "low")
_ROOT = "named_struct('high', 0L, 'low', 0L)"
_TOTALS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """A trie's `nodes` and its `endings` (conv_id, node), which map each conversation to its terminal node.

    | Column of `nodes` | Description |
    | --- | --- |
    | `node`, `parent` | keys of the node and its parent; `parent` is null for the root |
    | `conv_id`, `depth` | smallest id of a conversation with this prefix, and the prefix length in turns |
    | `parent_conv_id` | the parent's `conv_id` |
    | `n_convs`, `n_children` | number of conversations with this prefix, and number of child nodes |
    | `tokens` | token count of the prefix's last turn |
    | `n_leaves` | number of leaves in the subtree, which includes the node itself |
    | `saved_tokens` | sum of (n_convs - 1) * tokens over that subtree |
    """

    nodes: DataFrame
    endings: DataFrame


def _sum_totals_by_node(df: DataFrame, node: Column) -> DataFrame:
    return (
        df.select(node.alias("node"), *_TOTALS)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
    )


def _node_key(field_expr: Callable[[str], Column]) -> Column:
    return struct(*(field_expr(field).alias(field) for field in _KEY_FIELDS))


def _cumulative_window(*segment_cols: Column | str) -> WindowSpec:
    """Return a cumulative window ordered by depth and partitioned by conversation and any `segment_cols`."""
    return (
        Window.partitionBy("conv_id", *segment_cols)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_key_increments(numbered_turns: DataFrame) -> DataFrame:
    """Return (conv_id, depth, tokens, high, low), with the hash that each turn XORs into the node key."""
    hash_cols = (
        xxhash64("depth", substring("digest", pos, 8)).alias(field)
        for field, pos in zip(_KEY_FIELDS, (1, 9))
    )
    return numbered_turns.select("conv_id", "depth", "tokens", *hash_cols)


def _build_edges(
    increments: DataFrame, start_key: Column, *segment_cols: str
) -> DataFrame:
    """Convert key increments to (`parent`, `node`) edges, starting each conversation or segment at `start_key`."""
    node = _node_key(
        lambda field: bit_xor(field)
        .over(_cumulative_window(*segment_cols))
        .bitwiseXOR(start_key[field])
    )
    parent = _node_key(lambda field: col("node")[field].bitwiseXOR(col(field)))
    return (
        increments.withColumn("node", node)
        .withColumn("parent", parent)
        .drop(*_KEY_FIELDS, *segment_cols)
    )


def _build_short_conversation_edges(turns: DataFrame) -> DataFrame:
    """Build edges for conversations that each fit in one task. This needs one shuffle, which the band window reuses."""
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "digest"))
        .cast("long")
    )
    return _build_edges(
        _compute_key_increments(turns.withColumn("depth", depth)), expr(_ROOT)
    )


def _build_long_conversation_edges(
    turns: DataFrame, turns_per_task: int, scratch: Scratch
) -> DataFrame:
    """Build edges for conversations of any length. A prefix XOR over their segments gives each segment's start key."""
    numbered_turns = with_running_total(
        turns, lit(1), "depth", ["conv_id"], ["turn", "digest"]
    )
    increments = scratch.save(
        _compute_key_increments(numbered_turns).withColumn(
            "stretch", expr(f"depth DIV {turns_per_task:d}")
        )
    )
    segments = increments.groupBy("conv_id", col("stretch").alias("depth"))
    segment_increments = segments.agg(
        *(bit_xor(field).alias(field) for field in _KEY_FIELDS)
    )
    start_keys = _build_edges(segment_increments, expr(_ROOT)).selectExpr(
        "conv_id", "depth AS stretch", "parent AS start"
    )
    return _build_edges(
        increments.join(start_keys, ["conv_id", "stretch"]), col("start"), "stretch"
    ).drop("start")


def _with_band_ancestors(edges: DataFrame, band_height: int) -> DataFrame:
    """Replace `parent` with `ancestors`, the path from each node's band root down to its parent."""
    band_window = _cumulative_window(expr(f"(depth - 1) DIV {band_height:d}"))
    return edges.withColumn("ancestors", collect_list("parent").over(band_window)).drop(
        "parent"
    )


def _build_path_levels(
    turns: DataFrame, band_height: int, turns_per_task: int, scratch: Scratch
) -> list[DataFrame]:
    """Return one path table per level. The first has a (conv_id, depth, tokens, node, ancestors) row per turn.

    Each later table describes the tree of the previous level's band roots, with each band collapsed into one edge.
    """
    turn_counts = turns.groupBy("conv_id").count()
    max_depth = turn_counts.agg(F.max("count")).first()[0] or 0
    if max_depth > turns_per_task:
        long_conv_ids = Lookup.saved(
            turn_counts.filter(col("count") > turns_per_task).select("conv_id")
        )
        short_turns, long_turns = (
            join_lookup(turns, long_conv_ids, "conv_id", how, stored=True)
            for how in ("left_anti", "left_semi")
        )
        long_paths = _with_band_ancestors(
            _build_long_conversation_edges(long_turns, turns_per_task, scratch),
            band_height,
        )
        levels = [
            scratch.save(
                _with_band_ancestors(
                    _build_short_conversation_edges(short_turns), band_height
                ).unionByName(long_paths)
            )
        ]
    else:
        levels = [
            scratch.save(
                _with_band_ancestors(
                    _build_short_conversation_edges(turns), band_height
                )
            )
        ]

    while max_depth > band_height:
        band_roots = levels[-1].filter(col("depth") % band_height == 0)
        edges = band_roots.selectExpr(
            "conv_id",
            f"depth DIV {band_height:d} AS depth",
            "node",
            "ancestors[0] AS parent",
        )
        levels.append(scratch.save(_with_band_ancestors(edges, band_height)))
        max_depth //= band_height
    return levels


def _find_terminal_nodes(paths: DataFrame, extra_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's deepest node as (conv_id, node). Any `extra_ids` without turns map to the root."""
    visited_nodes = paths.select("conv_id", "depth", "node")
    if extra_ids is not None:
        visited_nodes = visited_nodes.union(
            extra_ids.dropna().selectExpr("*", "0L", _ROOT)
        )
    return visited_nodes.groupBy("conv_id").agg(
        _node_key(lambda field: max_by(col("node")[field], "depth")).alias("node")
    )


def _sum_descendants(
    nodes: DataFrame, coarser_levels: list[DataFrame], scratch: Scratch
) -> DataFrame:
    """Sum the totals over all descendants of each ancestor in `nodes` (node, ancestors, totals...)."""
    if coarser_levels:
        band_roots = coarser_levels[0].select("node", "ancestors").distinct()
        band_totals = scratch.save(
            band_roots.join(_sum_totals_by_node(nodes, col("ancestors")[0]), "node")
        )
        deeper_totals = _sum_descendants(band_totals, coarser_levels[1:], scratch)
        band_root_totals = _sum_totals_by_node(
            band_totals.drop("ancestors").unionByName(deeper_totals), col("node")
        )
        nodes = nodes.unionByName(
            nodes.select("node", "ancestors").join(band_root_totals, "node")
        )
    # Filter before exploding: most nodes are inside a conversation's unshared suffix and contribute nothing.
    return _sum_totals_by_node(
        nodes.filter("n_leaves != 0 OR saved_tokens != 0"), explode("ancestors")
    )


def _distinct_nodes(paths: DataFrame, endings: DataFrame) -> DataFrame:
    """Return one row per node, including the root: (node, ancestors, depth, tokens, conv_id, n_convs, parent)."""
    conv_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    root = (
        endings.agg(*conv_aggs)
        .filter("n_convs > 0")
        .selectExpr("*", f"{_ROOT} AS node", "0L AS depth", "0L AS tokens")
    )
    non_root = paths.groupBy("node", "ancestors", "depth").agg(
        F.max("tokens").alias("tokens"), *conv_aggs
    )
    return non_root.withColumn("parent", element_at("ancestors", -1)).unionByName(
        root, allowMissingColumns=True
    )


def _roll_up_totals(
    nodes: DataFrame, coarser_levels: list[DataFrame], scratch: Scratch
) -> DataFrame:
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    node_metrics = {
        "n_children": zeroifnull("n_children"),
        "n_leaves": isnull("n_children").cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("tokens"),
    }
    nodes = scratch.save(
        nodes.join(child_counts, "node", "left").withColumns(node_metrics)
    )
    descendant_totals = _sum_descendants(
        nodes.select("node", "ancestors", *_TOTALS), coarser_levels, scratch
    )

    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS n"
    )
    with_parents = skew_join(nodes, parents, "parent", "n").unionByName(
        nodes.filter("depth = 0"), True
    )
    totals = (
        (col(name) + zeroifnull(col("below")[name])).alias(name) for name in _TOTALS
    )
    return with_parents.join(
        descendant_totals.select("node", struct(*_TOTALS).alias("below")),
        "node",
        "left",
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *totals,
        "tokens",
        "node",
        "parent",
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokens: Column | None = None,
    band_height: int = 8,
    turns_per_task: int = 100_000,
) -> Trie:
    """Build a trie with one node per distinct conversation prefix in `turns`, compared as (role, text) sequences.

    `turn_col` can be any sortable column; nulls sort first. Ties are broken by content hash, and duplicate rows count
    as separate turns. A null role or text is treated as empty, and texts are compared in full regardless of length. A
    turn's token count is its text's UTF-8 byte length unless `tokens` is given; a null count is treated as 0.

    `conversations` may list extra ids that have no turns and end at the root. Rows with a null id and any other
    columns are ignored. If there are no conversations, the trie has no nodes, not even the root.

    Conversations longer than `turns_per_task` are split across tasks. Neither `turns_per_task` nor `band_height`
    affects the result.
    """
    if min(band_height, turns_per_task) < 2:
        raise ValueError("a band and a task must each hold at least two turns")
    content = concat(F.hex(text_or_empty(role_col)), lit(":"), text_or_empty(text_col))
    hashed_turns = turns.filter(col(id_col).isNotNull()).select(
        col(id_col).alias("conv_id"),
        col(turn_col).alias("turn"),
        substring(text_digest(content), 1, 16).alias("digest"),
        zeroifnull(octet_length(text_col) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
    )
    with Scratch(turns.sparkSession) as scratch:
        paths, *coarser_levels = _build_path_levels(
            scratch.save(hashed_turns), band_height, turns_per_task, scratch
        )
        endings = materialize_to_parquet(
            _find_terminal_nodes(
                paths, None if conversations is None else conversations.select(id_col)
            )
        )
        nodes = _roll_up_totals(
            scratch.save(_distinct_nodes(paths, endings)), coarser_levels, scratch
        )
        return Trie(materialize_to_parquet(nodes), endings)
