"""Tests for joins, ranking, column normalization, array zipping and facet filtering."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from reviewmill.operators import columns, facets
from reviewmill.operators.feeds import zip_and_explode
from reviewmill.operators.joins import BROADCAST_BYTES_KEY, Lookup, join_lookup
from reviewmill.operators.ranking import with_rank, with_running_total
from tests.support import assert_same_rows, make_df, physical_plan

# Broadcast threshold in bytes that fits 1,000 rows of the `lookup` fixture, but not all 10,000.
HOT_KEY_BUDGET = 100_000


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed join keys: a third are one hot key, a third are null and the rest are unique."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 20_000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [10**9, HOT_KEY_BUDGET, 1], ids=["broadcast", "hot keys only", "shuffle"]
)
def test_lookup_join_matches_plain_join(configure, skewed, lookup, how, limit):
    configure(BROADCAST_BYTES_KEY, limit)
    assert_same_rows(
        join_lookup(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_large_lookup_join_avoids_partition_skew_on_hot_keys(configure, skewed, lookup):
    configure(BROADCAST_BYTES_KEY, HOT_KEY_BUDGET)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.33
    assert largest_partition_share(join_lookup(skewed, lookup, "key", "left")) < 0.15


def test_chained_large_lookup_joins_do_not_grow_physical_plan(
    configure, skewed, lookup
):
    configure(BROADCAST_BYTES_KEY, HOT_KEY_BUDGET)
    joined = join_lookup(skewed, lookup, "key", "left_semi")
    join_count = physical_plan(joined).count("Join")
    assert (
        physical_plan(join_lookup(joined, lookup, "key", "left_semi")).count("Join")
        == join_count
    )


def test_lookup_size_is_measured_when_estimate_exceeds_threshold(spark, configure):
    configure(BROADCAST_BYTES_KEY, 8000)
    assert Lookup.of(spark.range(100_000).filter("id < 100")).small
    assert not Lookup.of(spark.range(100_000).filter("id < 200")).small


def test_rank_matches_row_number_when_groups_span_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    choice = random.Random(1).choice
    rows = [
        (choice(["big", "big", "big", "small", None]), choice([None, 1, 2, 3]), n)
        for n in range(3000)
    ]
    df = make_df(spark, "team string, points int, id int", rows)
    order_by = (desc("points"), "id")
    ranked = with_rank(df, order_by, "rank", by=["team"])
    expected = df.withColumn(
        "rank", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_same_rows(ranked, expected)
    assert "SinglePartition" not in physical_plan(ranked)


def test_unordered_running_totals_have_no_gaps_or_overlaps(spark):
    df = spark.range(1, 500, numPartitions=7)
    spans = sorted(
        (row.end - row.id, row.end)
        for row in with_running_total(df, col("id"), "end").collect()
    )
    assert [start for start, _ in spans] == [0] + [end for _, end in spans[:-1]]


def test_normalize_listing_export_keeps_first_duplicate_column(spark):
    export = spark.sql(
        "SELECT 1 AS businessId, 2 AS `a.b`, 3 AS businessId, 4 AS userIDs, 5 AS isOpen, 6 AS note"
    )
    normalized = columns.normalize_listing_export(export, width=4, unwanted=["is_open"])
    assert normalized.first().asDict() == {"business_id": 1, "a.b": 2, "user_ids": 4}


@pytest.mark.parametrize("operation", [columns.drop_columns, columns.select_columns])
def test_missing_column_error_includes_column_name(spark, operation):
    with pytest.raises(KeyError, match="absent"):
        operation(spark.range(1), ["id", "absent"])


def test_union_by_name_fills_missing_columns_with_null(spark):
    dfs = spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")
    assert_same_rows(columns.union_by_name(dfs), [(1, 2, None), (4, None, 3)])


def test_zip_and_explode_uses_length_of_first_array(spark):
    rows = [
        (1, ["a", "b"], ["x", "y", "z"]),
        (2, ["c"], None),
        (3, ["d"], ["w"]),
        (4, [], ["v"]),
        (5, None, None),
    ]
    items = make_df(spark, "item int, users array<string>, texts array<string>", rows)
    assert_same_rows(
        zip_and_explode(items, {"users": "user", "texts": "text"}),
        [
            (1, 0, "a", "x", False),
            (1, 1, "b", "y", False),
            (2, 0, "c", None, False),
            (3, 0, "d", "w", True),
        ],
    )


def test_empty_facet_selection_applies_no_filter(spark):
    df = make_df(
        spark,
        "business_id string, stars double",
        [("a", 5.0), ("b", 5.0), ("a", None), (None, 1.0)],
    )
    for stores, stars, expected_count in (
        ([], None, 4),
        (["a"], None, 2),
        (["a"], 5, 1),
    ):
        assert (
            facets.filter_by_facets(
                df, facets.build_store_rating_selection(stores, stars)
            ).count()
            == expected_count
        )
    with pytest.raises(KeyError, match="colour"):
        facets.filter_by_facets(df, {"colour": ["red"]})
