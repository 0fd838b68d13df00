"""Table writes are atomic and idempotent, and never delete existing files."""

import shutil
from pathlib import Path

import pytest

from gridseries.session import get_shared_dir
from gridseries.sources import folders, schemas
from gridseries.sources.tables import AppendTable, SnapshotTable
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up import utc_ts, make_measurements_df, make_measurement

JANUARY = utc_ts("01-31 23:59")
FEBRUARY = utc_ts("02-01 00:00")


def test_unwritten_tables_are_empty(warehouse):
    for table in (warehouse.measurements, warehouse.coverage, warehouse.shipped_lines):
        assert table.read().count() == 0
    assert not Path(warehouse.root).exists()


def test_append_is_idempotent_and_partitions_by_utc_month(spark, warehouse):
    table = warehouse.measurements
    df = make_measurements_df(
        make_measurement(JANUARY, 1), make_measurement(FEBRUARY, 2)
    )
    written_counts = [
        table.append(df, "a"),
        table.append(df, "a"),
        table.append(make_measurements_df(), "b"),
    ]
    assert written_counts == [2, 0, 0]
    assert table.batches() == ["a", "b"]
    parquet_df = spark.read.parquet(table.path)
    assert collect_tuples(parquet_df, "ts_month", "value") == [(202401, 1), (202402, 2)]


def test_interrupted_append_commits_no_rows(warehouse, stopping_at):
    table = warehouse.measurements
    table.append(make_measurements_df(make_measurement(JANUARY, 1)), "a")
    with stopping_at("batch=b"):
        table.append(make_measurements_df(make_measurement(JANUARY, 2)), "b")
    assert collect_tuples(table.read(), "value") == [(1,)]
    assert table.append(make_measurements_df(make_measurement(JANUARY, 2)), "b") == 1


def test_replace_is_atomic_with_snapshot_isolation(spark, tmp_path, stopping_at):
    table = SnapshotTable(spark, str(tmp_path / "table"), schemas.MEASUREMENTS)
    table.replace(
        make_measurements_df(
            make_measurement(JANUARY, 1), make_measurement(FEBRUARY, 2)
        )
    )
    old_snapshot_df = table.read()
    with stopping_at("snapshot="):
        table.replace(make_measurements_df())
    table.replace(table.read().filter("value = 2"))
    assert (old_snapshot_df.count(), table.read().count(), len(table.superseded())) == (
        2,
        1,
        1,
    )


def test_partitions_are_overwritten_or_cleared_independently(warehouse):
    table = warehouse.latest
    table.replace(
        make_measurements_df(
            make_measurement(JANUARY, 1), make_measurement(FEBRUARY, 2)
        )
    )
    table.replace(make_measurements_df(make_measurement(FEBRUARY, 3)), "named")
    table.replace(make_measurements_df(make_measurement(FEBRUARY, 4)), "named")
    assert collect_tuples(table.read(), "value") == [(1,), (3,)]
    table.replace(make_measurements_df(), partitions=[202401])
    assert collect_tuples(table.read(), "value") == [(3,)]


def test_read_lists_one_directory_regardless_of_snapshot_count(warehouse, monkeypatch):
    table = warehouse.latest
    list_calls = []
    original_children = folders.children
    table.replace(
        make_measurements_df(
            make_measurement(JANUARY, 1), make_measurement(FEBRUARY, 2)
        )
    )
    (manifest,) = Path(table.path).glob("snapshot=*/_manifest.json")
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: list_calls.append(1) or original_children(*args),
    )

    def count_listings_after(snapshot_ids):
        """Add no-op (manifest-only) snapshots, then count the directory listings in one read."""
        for snapshot_id in snapshot_ids:
            (snapshot_dir := Path(table.path, f"snapshot={snapshot_id:010d}-")).mkdir()
            shutil.copy(manifest, snapshot_dir)
        list_calls.clear()
        assert table.read().count() == 2
        return len(list_calls)

    assert (
        count_listings_after(range(2, 11)) == count_listings_after(range(11, 2001)) == 1
    )


def test_compaction_reduces_files_and_preserves_rows_and_offsets(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(AppendTable, "MAX_FOLDS", 2)
    table = warehouse.measurements
    rows = [make_measurement(JANUARY, n) for n in range(7)]
    for batch_index, row in enumerate(rows):
        table.append(make_measurements_df(row), f"b{batch_index}")
        if batch_index % 2:
            assert (table.fold(), table.fold()) == (2, 0)
    assert len(table.read().inputFiles()) == 2
    assert collect_tuples(table.read(), "batch", "value") == [
        (f"b{n}", n) for n in range(7)
    ]
    assert collect_tuples(table.read(after=5), "value") == [(5,), (6,)]
    assert table.append(make_measurements_df(rows[0]), "b0") == 0
    assert_same_rows(spark.read.parquet(table.path).select(*rows[0]), rows)


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("not a table")
    with pytest.raises(ValueError, match="no part of this table"):
        AppendTable(spark, str(tmp_path), schemas.MEASUREMENTS).read()


def test_rejects_path_traversal_in_batch_name(warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.measurements.append(make_measurements_df(), "../elsewhere")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
