"""Test the trie against a brute-force enumeration of all conversation prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from reviewmill.llm import reports
from reviewmill.llm.corpus import read_table
from reviewmill.llm.list_digests import hash_sorted_values
from reviewmill.llm.prefix_trie import build_trie
from reviewmill.llm.staging import Scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows

COLUMNS = "conv_id long, turn long, role string, text string"


def hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_node = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_node if node)
    for node, ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        (
            min(ids),
            len(node),
            min(ids_by_node[node[:-1]]) if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
        )
        + (
            saved_tokens[node],
            hash_ids(
                member_id
                for member_id in ids
                if len(conversations[member_id]) == len(node)
            ),
        )
        for node, ids in ids_by_node.items()
    ]


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 7 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return documents(spark, random.Random(0).sample(rows, len(rows)), COLUMNS)


def make_branching_conversations(
    count: int, max_prefix_len: int
) -> dict[int, list[tuple]]:
    """Generate conversations that each branch from a prefix of an earlier one. A third of them are identical."""
    rng = random.Random(0)
    conversations = [[("user", "hi"), ("assistant", "hello")] * (max_prefix_len // 2)]
    while len(conversations) < count:
        suffix = rng.choices(
            [("user", "hi"), ("assistant", "hi"), ("user", "é😀")], k=rng.randrange(9)
        )
        conversations.append(
            rng.choice(conversations)[: rng.randint(1, max_prefix_len)] + suffix
            if len(conversations) % 3
            else conversations[0][:16]
        )
    return dict(zip(rng.sample(range(-500, 5000), count), conversations))


@pytest.mark.parametrize("band_height", [3, 8, 100])
def test_nodes_match_brute_force(spark, band_height):
    conversations = make_branching_conversations(400, 64) | {
        9000 + n: [("user", "hi"), ("user", f"way {n}")] for n in range(150)
    }
    nodes = build_trie(
        make_turns_df(spark, conversations), band_height=band_height
    ).nodes
    assert_same_rows(
        nodes.drop("tokens", "node", "parent"),
        [row[:-1] for row in brute_force_trie(conversations)],
    )


def test_conversations_split_across_tasks_map_to_same_nodes(spark):
    conversations = make_branching_conversations(400, 64)
    trie = build_trie(
        make_turns_df(spark, conversations), band_height=4, turns_per_task=15
    )
    expected = [row[:-1] for row in brute_force_trie(conversations)]
    assert_same_rows(trie.nodes.drop("tokens", "node", "parent"), expected)
    terminals_df = trie.endings.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert_same_rows(
        terminals_df,
        [(conv_id, len(turns)) for conv_id, turns in conversations.items()],
    )


def test_handles_edge_case_turns_and_empty_conversations(spark):
    long_text = random_text(0, 200_000)
    conversations = {
        n: [("user", text), (None, long_text + str(n % 2))]
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    conversations |= {
        20: [("a", "b:c")],
        21: [("a:b", "c")],
        22: [("", "")],
        23: [(None, None)],
    }
    conversations |= {
        24: [("u", "x"), ("u", "y")],
        25: [("u", "y"), ("u", "x")],
        26: [("u", "x")] * 2,
    }
    malformed_rows = [
        (30, 0, "u", "y"),
        (30, None, "u", "x"),
        *[(31, 5, "u", "x")] * 2,
        (None, 0, "u", "no id"),
    ]
    turns = make_turns_df(spark, conversations).union(
        documents(spark, malformed_rows, COLUMNS)
    )
    conv_ids_df = documents(
        spark, [(-10,), (9,), (100,), (100,), (20,), (None,)], "conv_id long"
    )

    all_conversations = conversations | {
        30: conversations[24],
        31: conversations[26],
        -10: [],
        9: [],
        100: [],
    }
    expected = {
        conv_id: [(role or "", text or "") for role, text in conv_turns]
        for conv_id, conv_turns in all_conversations.items()
    }
    assert_same_rows(
        reports.shared_prefixes(turns, conv_ids_df), brute_force_trie(expected)
    )


def test_tied_turns_sort_deterministically_and_token_count_is_configurable(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((1, "abc"), (2, "cab"), (3, "bca"))
        for text in texts
    ]
    trie = build_trie(documents(spark, rows, COLUMNS), tokens=lit(10))
    nodes = trie.nodes.select("depth", "n_convs", "saved_tokens")
    assert_same_rows(nodes, [(0, 3, 60), (1, 3, 60), (2, 3, 40), (3, 3, 20)])
    terminals_df = trie.endings.join(trie.nodes.select("node", "depth"), "node")
    assert_same_rows(terminals_df.drop("node"), [(1, 3), (2, 3), (3, 3)])


def test_deep_trie_bounds_iterations_and_ancestors_per_node(spark, monkeypatch):
    max_ancestor_counts = []
    original_save = Scratch.save

    def save_spy(scratch: Scratch, df):
        saved_df = original_save(scratch, df)
        if "ancestors" in saved_df.columns:
            max_ancestor_counts.append(
                saved_df.agg(F.max(size("ancestors"))).first()[0]
            )
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_spy)
    text_expr = "if(id < 30000 OR id % 2 = 0, 'ab', 'c') AS text"
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role", text_expr
    )
    nodes = build_trie(turns, band_height=32).nodes.select(
        "depth", "n_convs", "n_leaves", "saved_tokens"
    )
    shared_nodes = [
        (depth, 2, 2, 2 * (15_001 - max(depth, 1))) for depth in range(15_001)
    ]
    assert_same_rows(
        nodes, shared_nodes + [(depth, 1, 1, 0) for depth in range(15_001, 20_001)] * 2
    )
    assert max(max_ancestor_counts) == 32 and len(max_ancestor_counts) < 10


def test_chunked_digest_matches_full_list_digest(spark):
    lists = {
        "hot": random.Random(0).sample(range(-(10**15), 10**15), 3000),
        "short": [10, 9, 100],
        None: [1],
    }
    rows = [(name, value) for name, values in lists.items() for value in values] + [
        ("short", None)
    ]
    digests_df = hash_sorted_values(
        documents(spark, rows, "name string, value long"), "name", "value", piece_size=7
    )
    assert_same_rows(
        digests_df, [(name, hash_ids(values)) for name, values in lists.items()]
    )


def test_empty_input_returns_no_nodes_or_only_root(spark):
    turns = documents(spark, [], COLUMNS)
    assert reports.shared_prefixes(turns).isEmpty()
    assert_same_rows(
        reports.shared_prefixes(turns, documents(spark, [(4,)], "conv_id long")),
        brute_force_trie({4: []}),
    )


def test_report_matches_brute_force_on_sample(spark, sample):
    turns = read_table(spark, sample, "conversations")
    conversations = defaultdict(list)
    for row in sorted(turns.collect()):
        conversations[row.conv_id].append((row.role, row.text))
    assert_same_rows(reports.shared_prefixes(turns), brute_force_trie(conversations))
