"""Test that skew handling distributes hot keys across tasks and matches plain windows and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, zeroifnull

from gridseries.operators import skew
from gridseries.session import temporary_conf_default
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("cluster_scale")


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 200 + ["warm"] * 40 + [f"cold {n % 30}" for n in range(120)]
    records = [
        {"k": k, "n": n, "v": rng.choice([None, None, 1, 2, 7])}
        for n, k in enumerate(keys)
    ]
    rng.shuffle(records)
    return make_df("k string, n int, v bigint", records)


def test_only_large_groups_are_hot(rows):
    is_hot = skew.hot_group_filter(rows, ["k"])
    assert collect_tuples(rows.filter(is_hot).select("k").distinct(), "k") == [
        ("hot",),
        ("warm",),
    ]
    assert skew.hot_group_filter(rows.filter(~is_hot), ["k"]) is None


def test_hot_group_is_split_into_balanced_partitions(rows):
    groups = skew.OrderedGroups.split(
        rows, ["k"], ["n"], skew.hot_group_filter(rows, ["k"])
    )
    partition_sizes_df = groups.blocked.groupBy(spark_partition_id()).count()
    assert max(size for (size,) in collect_tuples(partition_sizes_df, "count")) <= 80


def test_split_windows_match_plain_windows(rows):
    v = col("v")
    groups = (
        skew.OrderedGroups.split(rows, ["k"], ["n"], skew.hot_group_filter(rows, ["k"]))
        .with_previous("previous", "v")
        .with_next("next", "v")
        .with_running(so_far=skew.running_sum(v), least=skew.running_min(v * -col("n")))
        .with_running(greatest_ahead=skew.running_max(v * col("n")), backwards=True)
        .with_sums(total=v)
    )
    window = Window.partitionBy("k")
    expected_df = rows.withColumns(
        {
            "previous": lag(v).over(window.orderBy("n")),
            "next": lead(v).over(window.orderBy("n")),
            "so_far": zeroifnull(F.sum(v).over(window.orderBy("n"))),
            "least": F.min(v * -col("n")).over(window.orderBy("n")),
            "greatest_ahead": F.max(v * col("n")).over(window.orderBy(desc("n"))),
            "total": F.sum(v).over(window),
        }
    )
    assert_same_rows(groups.rows(), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_matches_plain_join(rows, executed_plans, how):
    lookup_df = (
        rows.filter("k NOT IN ('warm', 'cold 3')")
        .groupBy("k")
        .agg(F.max("n").alias("last"))
    )
    assert_same_rows(
        skew.lookup_join(rows, lookup_df, ["k"], how), rows.join(lookup_df, "k", how)
    )
    assert any("Union" in plan and "hot_group" in plan for plan in executed_plans)


def test_any_number_of_groups_can_be_hot(spark):
    df = spark.range(10_500 * 21 + 1).select((col("id") / 21).cast("int").alias("k"))
    assert collect_tuples(df.filter(~skew.hot_group_filter(df, ["k"])), "k") == [
        (10_500,)
    ]


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, rows):
    left_df = rows.select("k", "n", col("n").alias("a"))
    right_df = rows.filter("n % 7 = 0").select("k", "n", col("n").alias("b"))
    expected_df = left_df.drop("n").join(right_df.drop("n"), "k")
    assert_same_rows(skew.salted_join(left_df, right_df, ["k"], salt="n"), expected_df)
    with (
        temporary_conf_default(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_conf_default(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        partition_sizes_df = (
            skew.salted_join(left_df, right_df, ["k"], salt="n")
            .groupBy(spark_partition_id())
            .count()
        )
        assert (
            max(size for (size,) in collect_tuples(partition_sizes_df, "count"))
            < expected_df.count() / 2
        )


def test_ensure_min_partitions_respects_config_and_never_reduces_partitions(spark):
    with temporary_conf_default(spark, skew.MIN_TASKS_CONF, "6"):
        result_dfs = (
            skew.ensure_min_partitions(spark.range(99, numPartitions=n), "id")
            for n in (1, 9, 40)
        )
        assert [df.rdd.getNumPartitions() for df in result_dfs] == [6, 9, 40]
