"""Test physical plans for partition pruning, predicate pushdown, shuffles and join strategies."""

import re

import pytest

from gridseries import Inputs
from gridseries.functions.instants import WEEK
from gridseries.operators import latest, listing, seasonal
from gridseries.operators.versioning import get_stored_state
from gridseries.plans.ingestion import import_store
from gridseries.plans.models import update_coverage
from gridseries.queries import coverage, ingestion, quality
from gridseries.queries.clock import NOW
from tests.made_up import utc_ts, make_measurements_df, make_measurement


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_scanned_months(plan, column):
    filters = re.search(rf"PartitionFilters: \[([^]]*{column}[^]]*)]", plan)
    return filters and set(map(int, re.findall(r"(?<!#)\b2024\d\d\b", filters[1])))


def test_time_filters_prune_partitions_and_are_pushed_down(
    spark, sample_dir, warehouse, plan_of
):
    import_store(Inputs(spark, sample_dir).measurements, warehouse)
    store_df = warehouse.measurements.read()
    plan = plan_of(
        listing.find_measurements(store_df, start_ts=NOW - WEEK, metric="gaz")
    )
    assert re.search(r"PartitionFilters: .*ts_month#\d+ >= 202404", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*EqualTo\(metric,gaz\)", plan
    )
    assert (steps(plan, "TakeOrderedAndProject"), steps(plan, "Exchange")) == (1, 0)
    key_range_plan = plan_of(latest.get_latest_in_range(store_df, NOW - WEEK, NOW))
    assert re.search(
        r'PushedFilters: .*GreaterThanOrEqual\(ukey,\{"date":"20240401"', key_range_plan
    )


def test_scoring_uses_broadcast_join_and_prunes_key_column(spark, sample_dir, plan_of):
    plan = plan_of(seasonal.flag_recent(Inputs(spark, sample_dir).measurements, NOW))
    assert (steps(plan, "Exchange"), steps(plan, "BroadcastHashJoin")) == (1, 1)
    assert not re.search("ReadSchema: .*ukey", plan)


def test_filters_do_not_duplicate_record_parsing(spark, sample_dir, plan_of):
    plan = plan_of(ingestion.normalize_feed(spark, sample_dir))
    assert plan.count("StructField(results,ArrayType(MapType") == 1


@pytest.mark.parametrize(
    "query",
    [
        coverage.missing_day_outages,
        ingestion.normalize_feed,
        quality.stuck_values,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, sample_dir, executed_plans, query
):
    query(spark, sample_dir).toArrow()
    assert not re.search("Cartesian|NestedLoop|EvalPython", "".join(executed_plans))


def test_lookup_of_recent_and_old_keys_scans_only_their_partitions(warehouse):
    rows = [
        make_measurement(utc_ts(f"{month:02d}-{day} 00:00"), 1)
        for month in range(1, 7)
        for day in (10, 20)
    ]
    ts_update = rows[-1] | {"version": 2, "ts": utc_ts("03-01 00:00")}
    import_store(make_measurements_df(*rows, ts_update), warehouse)
    state_df = get_stored_state(
        make_measurements_df(rows[0], rows[-1]), warehouse.measurements.read()
    )
    assert sorted(row.stored_version for row in state_df.collect()) == [1, 2]
    plan = state_df._jdf.queryExecution().executedPlan().toString()
    assert get_scanned_months(plan, "key_month") == {202401, 202406}


def test_key_range_filters_exclude_gaps_between_days(warehouse, plan_of):
    rows = [make_measurement(utc_ts(f"01-{day} 00:00"), 1) for day in (10, 11, 20)]
    import_store(make_measurements_df(*rows), warehouse)
    plan = plan_of(
        latest.prune_to_keys(warehouse.measurements.read(), make_measurements_df(*rows))
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert re.findall(r'"date":"202401(\d\d)', pushed_filters) == [
        "10",
        "11",
        "20",
        "20",
    ]


def test_coverage_update_scans_only_affected_partition(warehouse, executed_plans):
    import_store(
        make_measurements_df(
            *(make_measurement(utc_ts(f"0{month}-10"), 1) for month in range(1, 5))
        ),
        warehouse,
    )
    update_coverage(warehouse, NOW.date())
    warehouse.measurements.append(
        make_measurements_df(make_measurement(utc_ts("02-20"), 1)), "late"
    )
    executed_plans.clear()
    update_coverage(warehouse, NOW.date())
    scans = re.findall(
        r"FileScan .*warehouse/measurements\].*", "\n".join(executed_plans)
    )
    assert scans and all(
        get_scanned_months(scan, "(?:key|ts)_month") == {202402} for scan in scans
    )


def test_model_build_shuffles_by_key_once(spark, sample_dir, executed_plans):
    coverage.build_and_check_models(spark, sample_dir)
    assert "".join(executed_plans).count("Exchange hashpartitioning(ukey") == 1
