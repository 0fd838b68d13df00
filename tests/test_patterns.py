"""Test profile clustering for cluster count and independence from partitioning."""

from statistics import fmean, median

import numpy as np
import pytest
from gridseries.operators.clusters import cluster_profiles
from tests.brute_force import group_by_key
from tests.comparison import collect_tuples
from tests.made_up import make_df


def make_profiles_df(profiles):
    rows = (
        {"source": f"S{n}", "profile": list(profile)}
        for n, profile in enumerate(profiles)
    )
    return make_df("source string, profile array<double>", rows)


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_is_limited_by_distinct_profiles(distinct):
    profiles = [[1 + n / 10, 1 - n / 10] * 12 for n in range(distinct)]
    clustered_df = cluster_profiles(make_profiles_df(profiles + profiles[:1] * 30))
    assert collect_tuples(clustered_df.select("cluster").distinct(), "cluster") == [
        (n,) for n in range(distinct)
    ]


def test_clusters_do_not_depend_on_partitioning():
    profiles_df = make_profiles_df(np.random.default_rng(3).uniform(0.5, 1.5, (20, 24)))
    single_partition_df, multi_partition_df = (
        cluster_profiles(profiles_df.repartition(n), attempts=2) for n in (1, 5)
    )
    assert collect_tuples(single_partition_df, "source", "cluster") == collect_tuples(
        multi_partition_df, "source", "cluster"
    )
