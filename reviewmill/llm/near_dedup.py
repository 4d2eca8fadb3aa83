"""Near-duplicate detection with bottom-k MinHash sketches.

1. Each distinct text is a node with a sketch. Similar nodes share most of their sketch values, so they co-occur in the
   posting list of one of their rarest values. Only those are indexed (prefix filtering), which excludes boilerplate.
2. Nodes are grouped by pivot (`home`), the most typical node in their posting lists. Large groups are split into blocks
   of bounded size. A task links the members of a block by checking posting-list overlap, then a union-sketch estimate,
   then Jaccard similarity on the full sets.
3. Posting lists whose nodes are now all connected need no more work. In the others, nodes outside the largest component
   become probes and are screened against every group in the list. Screening shuffles only parity bitmaps and has no
   false negatives.
4. A probe is sent to each block where it passed screening, and is compared as in step 2. Every pair in a posting list
   is therefore connected, ruled out or compared, without materializing candidate pairs as rows.

A cluster of near duplicates takes time linear in its size. In a large set of texts that overlap but fall below the
similarity threshold, such as pages from one template, each text is still shuffled a fixed number of times. Only the
screening is quadratic, at a few machine words per pair, and it is also spread over tasks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reviewmill.llm.expressions import text_digest
from reviewmill.llm.sketches import (
    ShingleBlock,
    ParityFilter,
    SimilarityConfig,
    parity_bitmap,
)
from reviewmill.llm.staging import Scratch, skew_join
from reviewmill.operators.components import connected_components
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.session import checkpoint, materialize_to_parquet

# Per-node overhead, in shingles, added when sizing blocks. It also bounds the number of nodes per block.
_NODE_OVERHEAD = 300
# Bitmaps are much smaller than shingle sets, so one task screens this many blocks (a `wing`) against an equally large
# batch of probes.
_BLOCKS_PER_WING = 8
_SCREENED_SCHEMA = "home long, node long, label long, n_shingles long, visits boolean, blocks array<long>"


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _share(count_col: str) -> Column:
    """Hash the node into a bucket, where `count_col` holds the number of buckets."""
    return pmod(xxhash64("node", lit(count_col)), col(count_col))


def _find_candidate_blocks(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each node of a screening task with the `blocks` where it may have a match. Probes have a null `block`."""
    members = table.filter(table["block"].is_valid())
    probes = table.filter(table["block"].is_null())
    labels, sizes, blocks = (
        members[name].to_numpy() for name in ("label", "n_shingles", "block")
    )
    parity_filter = ParityFilter(
        labels, sizes, members["bitmap"].to_pylist(), similarity
    )
    is_candidate = np.zeros(len(blocks), bool)
    candidate_blocks = []
    for probe in zip(
        *(probes[name].to_pylist() for name in ("label", "n_shingles", "bitmap"))
    ):
        hits = parity_filter.passed_by(*probe)
        is_candidate[hits] = True
        candidate_blocks.append(np.unique(blocks[hits]))
    candidate_blocks += [
        [block] if is_hit else []
        for block, is_hit in zip(blocks.tolist(), is_candidate.tolist())
    ]

    nodes = pa.concat_tables([probes, members]).select(
        ["home", "node", "label", "n_shingles"]
    )
    nodes = nodes.append_column(
        "visits", pa.array(np.arange(len(candidate_blocks)) < len(probes))
    )
    return nodes.append_column(
        "blocks", pa.array(candidate_blocks, pa.list_(pa.int64()))
    )


class _NearDuplicateSearch:
    """Clusters the texts in `docs` (id, digest, text), saving intermediate results to `scratch`."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        scratch: Scratch,
    ):
        self._docs = docs
        self._similarity = similarity
        self._save = scratch.save
        self._required = similarity.required_overlaps()
        self._blocks_needed = ceil(
            F.sum(col("n_shingles") + _NODE_OVERHEAD) / block_shingles
        )

    def _nodes(self) -> DataFrame:
        """Return one row per distinct text: (digest, first_id, copies, n_shingles, sketch, node)."""
        shingled = self._docs.select(
            "id", "digest", self._similarity.shingles("text").alias("shingles")
        )
        sketch = F.slice("shingles", 1, self._similarity.sketch_size)
        size = F.size("shingles").cast("long")
        distinct_texts = (
            shingled.select(
                "id", "digest", size.alias("n_shingles"), sketch.alias("sketch")
            )
            .groupBy("digest", "n_shingles", "sketch")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        )
        return self._save(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Build the inverted index (value, node, oddness) using prefix filtering.

        A node that must share `min_overlap` sketch values with any match can be found without indexing its
        `min_overlap - 1` most frequent ones. Values unique to one node cannot produce a match and are also skipped.
        """
        sketch_values = nodes.select("node", explode("sketch").alias("value"))
        shared = self._save(
            sketch_values.groupBy("value")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        rarest_first = sort_array(collect_list(struct("holders", "value")))["value"]
        per_node = (
            skew_join(sketch_values, shared, "value", "holders")
            .groupBy("node")
            .agg(
                rarest_first.alias("values"),
                F.sum(1 - 1 / col("holders")).alias("company"),
            )
            .join(nodes.select("node", "n_shingles"), "node")
        )
        min_overlap = lit(self._required)[
            least("n_shingles", lit(len(self._required) - 1))
        ]
        prefix = F.slice("values", lit(1), F.size("values") - min_overlap + 1)
        rarity = least("n_shingles", lit(self._similarity.sketch_size)) - col("company")
        candidates = per_node.filter(F.size("values") >= min_overlap)
        return self._save(
            candidates.select(
                explode(prefix).alias("value"), "node", rarity.alias("oddness")
            )
        )

    def _residents(
        self, nodes: DataFrame, postings: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign a group (`home`) and a `block` to each node that shares a posting list with another.

        Returns the assigned nodes and the group sizes (home, blocks, residents). A list's pivot is the node with the
        lowest `oddness`, meaning the fewest rare values. Among edited copies, that is the original.
        """
        pivots = postings.groupBy("value").agg(
            F.min(struct("oddness", "node")).alias("host"), count("*").alias("listed")
        )
        with_pivots = skew_join(
            postings.drop("oddness"),
            self._save(pivots.filter("listed > 1")),
            "value",
            "listed",
        )
        assigned = with_pivots.groupBy("node").agg(F.min("host")["node"].alias("home"))
        assigned = self._save(
            assigned.join(
                nodes.select("node", "digest", "first_id", "n_shingles"), "node"
            )
        )
        groups = self._save(
            assigned.groupBy("home").agg(
                self._blocks_needed.alias("blocks"), count("*").alias("residents")
            )
        )
        members = skew_join(assigned, groups, "home", "residents").withColumn(
            "block", _share("blocks")
        )
        return self._save(members.drop("blocks", "residents")), groups

    def _texts(self, members: DataFrame) -> DataFrame:
        """Return (node, text) for the group members. These are the only texts that are shuffled."""
        lookup = Lookup.saved(members.select("digest", "first_id", "node"))
        matched = join_lookup(self._docs, lookup, "digest", stored=True).filter(
            "id <=> first_id"
        )
        return self._save(matched.select("node", "text").distinct())

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges (a, b) between the labels of similar nodes.

        `assignments` has columns (home, block, shift, node, label, visits), where `visits` marks probes. If a block has
        probes, they are compared with its members. Otherwise its members are compared with each other.
        """
        similarity = self._similarity
        min_overlaps = self._required

        def find_edges(table: pa.Table) -> pa.Table:
            labels = table["label"].to_numpy()
            is_probe = table["visits"].to_numpy()
            sets = [shingles.values.to_numpy() for shingles in table["shingles"]]
            edges: set[tuple[int, int]] = set()
            if not is_probe.all():
                block = ShingleBlock(
                    labels[~is_probe],
                    [sets[i] for i in (~is_probe).nonzero()[0]],
                    similarity,
                    min_overlaps,
                )
                probe_edges = (
                    block.link(int(labels[i]), sets[i]) for i in is_probe.nonzero()[0]
                )
                edges = (
                    edges.union(*probe_edges)
                    if is_probe.any()
                    else block.link_residents()
                )
            return pa.table(
                [pa.array([edge[end] for edge in edges], pa.int64()) for end in (0, 1)],
                ["a", "b"],
            )

        # A text is half the size of its shingle set, so shuffle the text and recompute the shingles afterwards.
        partition_cols = ("home", "block", "shift")
        partitioned = assignments.join(texts, "node").repartition(*partition_cols)
        sets = partitioned.select(
            *partition_cols,
            "label",
            "visits",
            similarity.shingles("text").alias("shingles"),
        )
        return sets.groupBy(*partition_cols).applyInArrow(find_edges, "a long, b long")

    @staticmethod
    def _seats_at_home(members: DataFrame, groups: DataFrame) -> DataFrame:
        """Assign each member to its own block, and replicate each pivot to every block of its group."""
        pivots = groups.select(
            "home", _explode_range("blocks").alias("block"), col("home").alias("node")
        )
        assignments = members.select(*pivots.columns).union(pivots).distinct()
        return assignments.withColumns(
            {"shift": lit(0), "label": col("node"), "visits": lit(False)}
        )

    def _visits(
        self, labelled: DataFrame, groups: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return a probe (node, label, n_shingles, home) for each node and group where it may still have a match."""
        entries = postings.select("value", "node").join(
            labelled.select("node", "label", "home"), "node"
        )
        entries = self._save(entries)
        label_counts = entries.groupBy("value", "label").agg(
            count("*").alias("members")
        )
        list_stats = label_counts.groupBy("value").agg(
            max_by("label", "members").alias("majority"),
            F.sum("members").alias("listed"),
            count("*").alias("split"),
        )
        unresolved = self._save(
            skew_join(
                entries, self._save(list_stats.filter("split > 1")), "value", "listed"
            )
        )

        minority = unresolved.filter("label != majority").select(
            "value", "node", col("home").alias("own_home")
        )
        probes = (
            minority.join(unresolved.select("value", "home").distinct(), "value")
            .drop("value")
            .distinct()
        )
        # Members of a single-block group have already been compared with each other.
        single_block_groups = groups.filter("blocks = 1").select(
            "home", col("home").alias("own_home")
        )
        probes = probes.join(
            single_block_groups, ["home", "own_home"], "left_anti"
        ).drop("own_home")
        return self._save(
            probes.join(labelled.select("node", "label", "n_shingles"), "node")
        )

    def _bitmaps(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute (node, bitmap) for the given nodes in one pass over their texts."""

        def compute_bitmaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bitmaps = [
                    parity_bitmap(shingles.values.to_numpy())
                    for shingles in batch["shingles"]
                ]
                yield pa.record_batch(
                    {"node": batch["node"], "bitmap": pa.array(bitmaps, pa.binary())}
                )

        node_texts = join_lookup(
            texts, Lookup.saved(nodes.distinct()), "node", "left_semi", stored=True
        )
        shingled = node_texts.select(
            "node", self._similarity.shingles("text").alias("shingles")
        )
        return self._save(
            shingled.mapInArrow(compute_bitmaps, "node long, bitmap binary")
        )

    def _screened(
        self,
        labelled: DataFrame,
        groups: DataFrame,
        probes: DataFrame,
        texts: DataFrame,
    ) -> DataFrame:
        """Return (home, node, label, n_shingles, visits, block) for probes and members that may match in that block.

        A group's probes are split into batches of bounded size (`shift`), and each batch is screened against each set
        of blocks (`wing`) in the group.
        """
        n_batches = ceil(self._blocks_needed / _BLOCKS_PER_WING)
        load = probes.groupBy("home").agg(
            n_batches.alias("shifts"), count("*").alias("visitors")
        )
        probed = self._save(
            groups.withColumn("wings", ceil(col("blocks") / _BLOCKS_PER_WING)).join(
                load, "home"
            )
        )
        probe_rows = skew_join(probes, probed, "home", "visitors")
        member_rows = skew_join(labelled, probed, "home", "residents")
        combined = self._save(
            probe_rows.unionByName(member_rows, allowMissingColumns=True)
        )

        similarity = self._similarity
        is_probe = isnull("block")
        replica = col("meeting")
        block_set = when(is_probe, replica).otherwise(col("block") % col("wings"))
        batch = when(is_probe, _share("shifts")).otherwise(replica)
        candidates = (
            combined.join(self._bitmaps(combined.select("node"), texts), "node")
            .withColumn(
                "meetings", when(is_probe, col("wings")).otherwise(col("shifts"))
            )
            .withColumn("meeting", _explode_range("meetings"))
            .select(
                "home",
                "node",
                "label",
                "n_shingles",
                "block",
                "bitmap",
                block_set.alias("wing"),
                batch.alias("shift"),
            )
            .groupBy("home", "wing", "shift")
            .applyInArrow(
                lambda table: _find_candidate_blocks(table, similarity),
                _SCREENED_SCHEMA,
            )
        )
        return self._save(
            candidates.withColumn("block", explode("blocks")).drop("blocks").distinct()
        )

    def _seats_on_visits(self, screened: DataFrame) -> DataFrame:
        """Split each block's probes into batches of bounded size, and replicate its candidate members to each batch."""
        screened = screened.withColumn("room", struct("home", "block"))
        probes = screened.filter("visits").groupBy("room")
        block_stats = self._save(
            probes.agg(
                self._blocks_needed.alias("shifts"), count("*").alias("visitors")
            )
        )
        batches = when(col("visits"), array(_share("shifts"))).otherwise(
            sequence(lit(0), col("shifts") - 1)
        )
        joined = skew_join(screened, block_stats, "room", "visitors")
        return joined.select(
            "home", "block", explode(batches).alias("shift"), "node", "label", "visits"
        )

    def _components(self, nodes: DataFrame) -> DataFrame:
        """Return (node, component) for every node that is similar to another."""
        postings = self._postings(nodes)
        members, groups = self._residents(nodes, postings)
        texts = self._texts(members)
        components = self._save(
            connected_components(
                self._links(self._seats_at_home(members, groups), texts)
            )
        )

        label = coalesce("component", "node").alias("label")
        labelled = members.join(components, "node", "left").select(
            "node", "home", "block", "n_shingles", label
        )
        labelled = self._save(labelled)
        probes = self._visits(labelled, groups, postings)
        if (
            probes.isEmpty()
            or (screened := self._screened(labelled, groups, probes, texts)).isEmpty()
        ):
            return components
        probe_edges = self._links(self._seats_on_visits(screened), texts)
        return connected_components(probe_edges.union(components))

    def classes(self) -> DataFrame:
        """Return one row per distinct text: (digest, n_shingles, copies, component_id, leads).

        `leads` marks each cluster's canonical text: the one with the smallest id, with ties broken by digest.
        """
        nodes = self._nodes()
        component = coalesce("component", "node")
        members = (
            nodes.drop("sketch")
            .join(self._components(nodes), "node", "left")
            .withColumn("component", component)
        )
        members = self._save(members)
        canonical = F.min(
            struct(isnull("first_id").alias("nameless"), "first_id", "digest")
        )
        clusters = self._save(
            members.groupBy("component").agg(
                canonical.alias("leader"), count("*").alias("texts")
            )
        )
        return skew_join(members, clusters, "component", "texts").selectExpr(
            "digest",
            "n_shingles",
            "copies",
            "leader.first_id AS component_id",
            "leader.digest = digest AS leads",
        )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    keyed = docs.select(
        col(id).alias("id"), text_digest(text).alias("digest"), col(text).alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        return materialize_to_parquet(
            _NearDuplicateSearch(keyed, similarity, block_shingles, scratch).classes()
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates and return one row per input row: (doc_id, n_shingles, component_id, kept).

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. `component_id` is the smallest id in the row's
    connected component of similar texts, and `kept` marks the row with that id. Texts that are null or have no words
    match nothing, not even each other. A null id is kept only if its cluster has no other id. Matching uses only the
    text, so duplicate rows get the same result. Other columns are ignored, and empty input gives empty output.

    Texts are never truncated. `block_shingles` bounds how much a task holds in memory and does not affect the result.
    """
    clusters = _cluster_documents(docs, similarity, id, text, block_shingles)
    rows = checkpoint(
        docs.select(col(id).alias("doc_id"), text_digest(text).alias("digest"))
    )
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return skew_join(rows, clusters.drop("leads"), "digest", "copies").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns. If rows tie within a cluster, keep one."""
    clusters = _cluster_documents(docs, similarity, id, text, block_shingles).filter(
        "n_shingles > 0"
    )
    rows = docs.select(
        col(id).alias("id"), text_digest(text).alias("digest"), struct("*").alias("row")
    )
    duplicate_digests = Lookup.saved(
        clusters.filter("copies > 1 OR NOT leads").select("digest")
    )
    deduplicated = join_lookup(
        rows, duplicate_digests, "digest", "left_anti", stored=True
    ).select("row")

    repeated_texts = clusters.filter("copies > 1 AND leads").select(
        "digest", "component_id"
    )
    if not repeated_texts.isEmpty():
        canonical = join_lookup(
            rows, Lookup.saved(repeated_texts), "digest", stored=True
        ).filter("id <=> component_id")
        deduplicated = deduplicated.union(
            canonical.dropDuplicates(["digest"]).select("row")
        )
    return deduplicated.select("row.*")
