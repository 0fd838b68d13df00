"""Test compaction, repair and maintenance of the materialized latest table."""

import pytest

from gridseries import Warehouse
from gridseries.operators.latest import STORED_COLUMNS, get_latest_rows
from gridseries.plans import maintenance
from gridseries.plans.ingestion import import_store, run_readings_ingest
from gridseries.sources.tables import UpsertTable
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import (
    NEW_YEAR,
    utc_ts,
    make_reading,
    make_readings_df,
    make_measurements_df,
    make_measurement,
)

FIRST_DAY = utc_ts("03-01 00:00").date()
JANUARY = make_measurement(utc_ts("01-15 00:00"), 1, version=2)
FEBRUARY = make_measurement(utc_ts("02-15 00:00"), 1)
ROWS = [
    JANUARY,
    JANUARY,
    FEBRUARY,
    JANUARY | {"version": 1, "value": 9, "inserted_at": utc_ts("03-01 00:00")},
    FEBRUARY | {"version": 2, "value": None, "inserted_at": utc_ts("03-01 23:59")},
    FEBRUARY
    | {"version": 3, "ts": utc_ts("03-02 00:00"), "inserted_at": utc_ts("03-02 00:00")},
    make_measurement(utc_ts("03-04 00:00"), 4),
]


def test_compaction_preserves_latest_values_and_is_idempotent(
    spark, warehouse, stopping_at
):
    source, compacted, recompacted = warehouse.measurements, *(
        Warehouse.scratch(spark).measurements for _ in "12"
    )
    source.append(make_measurements_df(*ROWS), "first")
    with stopping_at(compacted.path):
        maintenance.run_compaction(source.read(), compacted)
    report = maintenance.run_compaction(source.read(), compacted)
    assert report.details == {"rows_before": 7, "rows_after": 6}
    assert_same_rows(get_latest_rows(compacted.read()), get_latest_rows(source.read()))
    maintenance.run_compaction(compacted.read(), recompacted)
    assert_same_rows(recompacted.read(), compacted.read())
    with pytest.raises(ValueError, match="already holds a store"):
        maintenance.run_compaction(source.read(), source)


def test_merge_resumes_idempotently_and_skips_unchanged_partitions(
    warehouse, stopping_at
):
    def list_january_files():
        return [
            path for path in warehouse.latest.read().inputFiles() if "202401" in path
        ]

    def merge_and_count_days(df):
        report = maintenance.update_latest_table(df, warehouse, FIRST_DAY)
        assert_same_rows(
            warehouse.latest.read().select(*STORED_COLUMNS), get_latest_rows(df)
        )
        return report.details["days_merged"]

    store_df = make_measurements_df(*ROWS)
    maintenance.start_latest_table(store_df, warehouse, FIRST_DAY)
    initial_files = list_january_files()
    with stopping_at("2024-03-02"):
        maintenance.update_latest_table(store_df, warehouse, FIRST_DAY)
    extended_df = make_measurements_df(
        *ROWS, make_measurement(utc_ts("03-04 12:00"), 5)
    )
    assert [
        merge_and_count_days(store_df),
        merge_and_count_days(store_df),
        merge_and_count_days(extended_df),
    ] == [2, 0, 1]
    assert list_january_files() == initial_files != []


def test_upsert_writes_deltas_until_partition_needs_compaction(warehouse, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MAX_PARTS", 3)
    table = warehouse.latest
    rows = [make_measurement(utc_ts(f"01-{day} 00:00"), 0) for day in range(10, 30)]
    table.replace(make_measurements_df(*rows))
    rows_written = []
    for version in range(2, 6):
        rows.append(rows[0] | {"version": version, "value": version})
        rows_written.append(
            maintenance.upsert_latest(
                table, make_measurements_df(rows[-1]), f"v{version}"
            )
        )
        assert_same_rows(
            table.read().select(*STORED_COLUMNS),
            get_latest_rows(make_measurements_df(*rows)),
        )
    assert rows_written == [1, 1, 20, 1]


def test_batch_and_warehouse_compaction_preserve_intake_log(spark, warehouse):
    readings_df = make_readings_df(make_reading(1, 1), make_reading(2, 2))
    target = Warehouse.scratch(spark)
    run_readings_ingest(readings_df, warehouse)
    assert maintenance.run_batch_compaction(warehouse).details["store_intake"] == 1
    maintenance.compact_warehouse(warehouse, target)
    for destination in (warehouse, target):
        assert run_readings_ingest(readings_df, destination).rows_written == 0


def test_repair_records_removal_reasons_and_allows_further_ingestion(spark, warehouse):
    versions = [(1, 1), (1, 1), (2, 1), (4, 0), (4, 2), (7, 1)]
    import_store(
        make_measurements_df(
            *(make_measurement(NEW_YEAR, v, version=n) for n, v in versions)
        ),
        warehouse,
    )
    target = Warehouse.scratch(spark)
    report = maintenance.repair_warehouse(warehouse, target)
    assert report.details == {"rows_removed": 3, "rows_renumbered": 2}
    assert collect_tuples(
        target.removed_rows.read(), "version", "reason", "copies"
    ) == [
        (1, "copy", 1),
        (2, "unchanged", 1),
        (4, "lost_race", 1),
    ]
    run_readings_ingest(make_readings_df(make_reading(1, 9)), target)
    store_df = target.measurements.read()
    assert collect_tuples(store_df, "version", "value") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 9),
    ]
    rerun_report, _ = maintenance.run_repair(store_df, Warehouse.scratch(spark))
    assert rerun_report.details == {"rows_removed": 0, "rows_renumbered": 0}


def test_repair_publishes_nothing_if_latest_value_would_change(warehouse, monkeypatch):
    first_versions_df = maintenance.repaired_chains(make_measurements_df(*ROWS)).filter(
        "version = 1"
    )
    monkeypatch.setattr(maintenance, "repaired_chains", lambda df: first_versions_df)
    with pytest.raises(RuntimeError, match="would change a latest value"):
        maintenance.run_repair(make_measurements_df(*ROWS), warehouse)
    assert warehouse.measurements.batches() == []
