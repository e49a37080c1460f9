"""Tests for skew handling and for the physical plan properties that large inputs require."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscore.plans.ordering import RunningAggregates, with_global_row_number
from shelfscore.plans.skew import (
    BROADCAST_ROWS_SETTING,
    HotKeys,
    broadcast_if_small,
    salted_join,
    sharded_join,
)
from shelfscore.queries.index import REPORTS
from tests.support import (
    assert_same_rows,
    data_folder,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

SKEWED_ROWS = [
    ("hot" if number % 3 == 0 else f"k{number % 900}", number) for number in range(3000)
] + [(None, -1)] * 20


@pytest.fixture
def skewed(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield make_df(spark, SKEWED_ROWS, "key string, number int")


def _largest_partition_share(df):
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), ("other", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], ["number"], how),
        skewed.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert (
        _largest_partition_share(skewed.join(counts_df, "key").filter("count > 0"))
        > 1 / 3
    )
    assert (
        _largest_partition_share(
            salted_join(skewed, counts_df, ["key"], ["number"]).filter("count > 0")
        )
        < 1 / 5
    )


def test_sharded_join_distributes_large_group_across_partitions(spark, skewed):
    left_df = skewed.join(skewed.groupBy("key").count(), "key")
    right_df = left_df.filter("number < 30").withColumnRenamed("number", "partner")
    joined_df = sharded_join(
        left_df, right_df, ["key"], size="count", scatter_by=["number"]
    )
    assert_same_rows(joined_df, left_df.join(right_df, ["key", "count"]))
    assert _largest_partition_share(joined_df) < 0.6


def test_running_aggregates_across_slices(skewed):
    df = skewed.filter("key IS NOT NULL").withColumn(
        "value", F.nullif(F.col("number") * 7919 % 1009, F.lit(0))
    )
    aggregates = RunningAggregates(df, HotKeys.find(df, "key"), ["number"])
    result_df = aggregates.max_before(aggregates.rows, F.col("value"), "most")
    result_df = aggregates.count_before(
        aggregates.min_after(result_df, F.col("value"), "least"), "earlier"
    )
    assert _largest_partition_share(result_df.filter("earlier >= 0")) < 1 / 3

    groups = {}
    for key, number, value in sorted(collect_rows(df)):
        groups.setdefault(key, {})[number] = value
    expected = [
        (
            number,
            max(filter(None, values[:n]), default=None),
            min(filter(None, values[n + 1 :]), default=None),
            n,
        )
        for group in groups.values()
        for values in [list(group.values())]
        for n, number in enumerate(group)
    ]
    assert_same_rows(result_df.select("number", "most", "least", "earlier"), expected)


def test_global_row_number_avoids_single_partition(spark, skewed):
    values = random.Random(1).sample(range(10_000), 500)
    ranked_df = with_global_row_number(
        make_df(spark, zip(values), "value int"), [F.desc("value")]
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert_same_rows(
        ranked_df.select("place", "value"),
        enumerate(sorted(values, reverse=True), start=1),
    )


def _report_plan(spark, name):
    return get_physical_plan(REPORTS[name](spark, data_folder("sf0.001")))


def test_rating_summary_prunes_filters_and_preaggregates_before_single_shuffle(spark):
    plan = _report_plan(spark, "rating_summary")
    assert "ReadSchema: struct<item_id:string,rating:int>" in plan
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(rating)]" in plan
    assert "partial_sum" in plan and len(re.findall(r"\) Exchange", plan)) == 1


def test_lines_are_parsed_once(spark):
    # A single projection evaluates a common subexpression once; filters and generators would re-evaluate it.
    plan_nodes = re.split(
        r"\n\n\(\d+\) ", _report_plan(spark, "search_every_combination")
    )
    for parse_expr in ("_end_mark", "split(raw_line"):
        assert [node.split()[0] for node in plan_nodes if parse_expr in node] == [
            "Project"
        ]
    assert sum(node.startswith("Scan parquet") for node in plan_nodes) == 2


@pytest.mark.parametrize(
    "name", ["top_books_per_year", "trending_books", "similar_books"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"row_number\(\), 10, Partial", _report_plan(spark, name))


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(6000).selectExpr("if(id < 1000, 0, id) AS key")
    assert not HotKeys.find(df, "key", at_most=6000)
    with settings(spark, {"spark.sql.shuffle.partitions": 100}):
        hot_keys = HotKeys.find(df, "key", at_most=6000)
    assert_same_rows(df.filter(hot_keys.shards > 1).distinct(), [(0,)])


def test_broadcast_respects_row_threshold(spark, as_if_large):
    df, keys_df = spark.range(100), spark.range(10)
    with settings(spark, {BROADCAST_ROWS_SETTING: 10}):
        assert "BroadcastHashJoin" in get_physical_plan(
            df.join(broadcast_if_small(keys_df, 10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(keys_df, 11), "id")
        )
