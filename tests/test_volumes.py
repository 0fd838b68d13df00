"""Shuffle, broadcast and per-task data sizes stay bounded. All test data is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from gridseries import Inputs
from gridseries.functions.instants import DAY, QUARTER_HOUR, SECOND
from gridseries.operators import feed, forecast, history, skew, validation, versioning
from gridseries.operators.latest import prune_keys_by_time_range, get_latest_rows
from gridseries.operators.resampling import hourly_load
from gridseries.operators.seasonal import DEFAULT_DETECTION
from gridseries.operators.sieve import BloomFilter
from gridseries.operators.trailing import flag_on_schedule
from gridseries.queries import coverage, ingestion
from gridseries.queries.clock import NOW, FORECAST_ORIGIN
from gridseries.session import materialize, temporary_conf_default
from tests.comparison import assert_same_rows, collect_tuples
from tests.hostile import write_dataset
from tests.made_up import (
    make_archive,
    make_archives_df,
    make_page,
    make_pages_df,
    make_reading,
    make_readings_df,
    record,
    make_sheet,
    make_measurements_df,
    make_measurement,
)


@pytest.fixture(scope="module")
def store_rows():
    """Generate seven weeks of load for eight zones and forecasts for one, with about 2% revised."""
    rng, rows = random.Random(3), []
    series_keys = [(f"Zone {n}", "consommation") for n in range(8)] + [
        ("Zone 0", "prevision_j1")
    ]
    for ts in (NOW - n * QUARTER_HOUR for n in range(49 * 96, 0, -1)):
        for source, metric in series_keys:
            for version in range(1, 2 + (rng.random() < 0.02)):
                inserted_at = ts + 600 * rng.random() * SECOND
                value = rng.randrange(900, 1000)
                rows.append(
                    make_measurement(
                        ts,
                        value,
                        source,
                        metric,
                        version=version,
                        inserted_at=inserted_at,
                    )
                )
    return rows


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory, store_rows):
    timestamps = [row["ts"].isoformat() for row in store_rows[::400]]
    return write_dataset(
        tmp_path_factory.mktemp("store"),
        measurements=store_rows,
        readings=[
            make_reading(n, 1, ts=ts, perimetre="Zone 1")
            for n, ts in enumerate(timestamps)
        ],
    )


def test_history_with_underestimated_size_is_not_broadcast(
    spark, store_dir, executed_plans
):
    df = Inputs(spark, store_dir).measurements
    history_df = materialize(get_latest_rows(df).withColumn("value", lit(-1.0)))
    with temporary_conf_default(spark, skew.BROADCAST_BYTES_CONF, "1024"):
        assert (
            versioning.find_store_mismatches(history_df, df).count()
            == history_df.count()
        )
    assert not re.search(
        r"BroadcastHashJoin \[(xxhash64\()?ukey", "".join(executed_plans)
    )


@pytest.mark.parametrize(("limit", "most_passing"), [(1024, 40_000), (1 << 20, 10_300)])
def test_bloom_filter_has_no_false_negatives_and_fits_broadcast_limit(
    spark, limit, most_passing
):
    df = spark.range(40_000).select(nullif("id", lit(0)).alias("k"))
    members_df = df.filter("k IS NULL OR k % 4 = 0")
    with temporary_conf_default(spark, skew.BROADCAST_BYTES_CONF, str(limit)):
        bloom_filters = BloomFilter.of(members_df, ["k"]), BloomFilter.of_repeated(
            df.union(members_df), ["k"]
        )
    for bloom_filter in bloom_filters:
        candidates_df, unmatched_df = bloom_filter.split(df)
        assert members_df.exceptAll(candidates_df).isEmpty()
        assert 40_000 - unmatched_df.count() == candidates_df.count() <= most_passing
        assert bloom_filter.table.count() * len(bloom_filter.table.columns) * 8 <= limit


def test_shuffle_partitions_scale_with_table_size_unless_configured(spark, store_dir):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(conf_key, "5")
    for session in (default_session, configured_session):
        session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert Inputs(session, store_dir).measurements.columns
    assert int(default_session.conf.get(conf_key, "1")) > 16
    assert configured_session.conf.get(conf_key) == "5"


def test_latest_rows_in_place_matches_default(spark, hostile_dir):
    df = Inputs(spark, hostile_dir).measurements
    assert_same_rows(get_latest_rows(df, in_place=True), get_latest_rows(df))


def get_max_shuffle_partitions(column, plans):
    counts = re.findall(rf"hashpartitioning\({column}#[^)]*, (\d+)\)", "".join(plans))
    return max(map(int, counts))


@pytest.fixture(scope="module")
def many_pages():
    return [make_page(n, [record(consommation=n)] * 10) for n in range(40)]


def test_feed_parsing_partitions_scale_with_page_count(spark, many_pages):
    with temporary_conf_default(spark, "spark.gridseries.taskBytes", "8192"):
        half_df, full_df = (
            feed.parse_feed(make_pages_df(*many_pages[:n])) for n in (20, 40)
        )
    assert full_df.rdd.getNumPartitions() >= 2 * half_df.rdd.getNumPartitions() - 1 > 16
    assert full_df.count() == 400


def test_sheet_parsing_partitions_scale_with_archive_count(spark):
    content = make_sheet("Nature|Date|Heures|Consommation", "N|2024-01-01|00:00|1")
    with temporary_conf_default(spark, "spark.gridseries.taskBytes", "16384"):
        lines_df = history.extract_sheet_lines(
            make_archives_df(*(make_archive(n, content) for n in range(20))), NOW
        )
    assert lines_df.rdd.getNumPartitions() > 16
    assert lines_df.count() == 20


def test_store_import_uses_splits_small_enough_to_sort_in_memory(spark, store_dir):
    warehouse = ingestion.create_seeded_warehouse(Inputs(spark.newSession(), store_dir))
    sql_conf = warehouse.spark._jsparkSession.sessionState().conf()
    assert sql_conf.filesMaxPartitionBytes() <= 16 << 20
    assert all(".zstd." in path for path in warehouse.measurements.read().inputFiles())


def test_scheduled_runs_are_exploded_per_timestamp_not_per_row(
    spark, store_dir, executed_plans
):
    df = Inputs(spark, store_dir).measurements
    flag_on_schedule(df, NOW, QUARTER_HOUR, 4, DEFAULT_DETECTION)
    explode_plan = next(plan for plan in executed_plans if "explode(sequence" in plan)
    assert "HashAggregate" in explode_plan.partition("explode(sequence")[2]


def test_versioning_partitions_scale_with_reading_count(spark):
    readings = [make_reading(n, n, perimetre=f"Zone {n % 100}") for n in range(400)]
    batches = (
        validation.accepted_readings(make_readings_df(*readings[:n]))
        for n in (200, 400)
    )
    with temporary_conf_default(spark, skew.TASK_BYTES_CONF, "4096"):
        half_df, full_df = (
            versioning.build_new_versions(df, make_measurements_df()) for df in batches
        )
    assert full_df.rdd.getNumPartitions() >= 2 * half_df.rdd.getNumPartitions() - 1 > 16
    assert collect_tuples(full_df, "position", "version") == [
        (n, n // 100 + 1) for n in range(400)
    ]


def test_readings_for_same_series_and_day_share_a_partition(spark):
    timestamps = [(NOW + n * QUARTER_HOUR).isoformat() for n in range(40)]
    readings = [
        make_reading(
            n,
            n,
            ts=timestamps[n % 40],
            source=f"Zone {n // 80}",
            perimetre=f"Zone {n // 80}",
        )
        for n in range(400)
    ]
    accepted_df = validation.accepted_readings(make_readings_df(*readings))
    with temporary_conf_default(spark, skew.TASK_BYTES_CONF, "4096"):
        versions_df = versioning.build_new_versions(
            accepted_df, make_measurements_df(make_measurement(NOW, -1, "Zone 0"))
        )
    rows = versions_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) > 1
    assert len({(row.source, row.task) for row in rows}) == 5
    expected = {n: 1 + n // 40 % 2 + (n in (0, 40)) for n in range(400)}
    assert {row.position: row.version for row in rows} == expected


@pytest.mark.parametrize(
    "training",
    [
        lambda df: forecast.build_training_set(df, [FORECAST_ORIGIN]),
        lambda df: forecast.build_training_set_from_hourly(
            hourly_load(df), FORECAST_ORIGIN
        ),
    ],
    ids=["from_the_store", "from_hours"],
)
def test_model_fitting_partitions_scale_with_training_set_size(
    spark, store_dir, training
):
    store_df = Inputs(spark, store_dir).measurements
    with temporary_conf_default(spark, skew.TASK_BYTES_CONF, "100000"):
        half_df, full_df = (
            forecast.fit(training(df))
            for df in (store_df.filter("source < 'Zone 4'"), store_df)
        )
    assert full_df.rdd.getNumPartitions() >= 1.5 * half_df.rdd.getNumPartitions() > 12
    columns = "source", "level", "error_p10", "error_p90", "usual_error", "sigma"
    assert_same_rows(
        full_df.select(*columns), forecast.fit(training(store_df)).select(*columns)
    )


def test_pruning_standard_keys_does_not_sort(spark, store_dir, executed_plans):
    prune_keys_by_time_range(
        Inputs(spark, store_dir).measurements, None, FORECAST_ORIGIN
    )
    assert executed_plans and "Sort" not in "".join(executed_plans)


def test_pruning_keeps_in_range_keys_of_any_format():
    prefix = '{"date":"20240408'
    keys = [
        "",
        "plain",
        "é",
        prefix,
        f"{prefix} ",
        f'{prefix}"',
        f'{prefix}"\U0010ffff',
        f"{prefix}9",
    ]
    for key in keys:
        df = make_measurements_df(
            make_measurement(NOW, 1, ukey=key),
            make_measurement(NOW, 2),
            make_measurement(NOW - 9 * DAY, 3),
        )
        assert collect_tuples(prune_keys_by_time_range(df, NOW, NOW), "value") == [
            (1,),
            (2,),
        ]
