"""End-to-end CLI tests, from synthetic raw files to a validated data mart."""

import json
import os

import pytest

from gridseries import Warehouse, cli
from gridseries.functions.instants import HOUR, WEEK
from gridseries.sources import landed, schemas
from tests.comparison import collect_tuples
from tests.made_up import (
    NEW_YEAR,
    make_df,
    make_page,
    record,
    make_sheet,
    make_measurements_df,
    make_measurement,
    make_zip,
)


@pytest.fixture
def run(capsys, warehouse):
    def run_command(*args):
        cli.main([*map(str, args), "--warehouse", warehouse.root])
        lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in lines if line.startswith("{")]

    return run_command


@pytest.fixture
def downloads(tmp_path):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    sheet_text = make_sheet(
        "Périmètre|Nature|Date|Heures|Gaz", "Île|N|2024-01-01|00:00|1"
    )
    (downloads_dir / "history.zip").write_bytes(make_zip({"history.xls": sheet_text}))
    land_page(downloads_dir / "7-100.json", gaz=2)
    return downloads_dir


def land_page(
    path, landed_at=NEW_YEAR + 2 * WEEK, date_heure="2024-01-15T00:00Z", **metrics
):
    path.write_text(make_page(0, [record(date_heure=date_heure, **metrics)])["body"])
    os.utime(path, (landed_at.timestamp(),) * 2)


@pytest.fixture
def usual_load(run, tmp_path):
    """Seed the warehouse with baseline loads of 0 or 1 for the first four hours of the year."""
    rows = [
        make_measurement(NEW_YEAR + hour * HOUR, n % 2, f"S{n}")
        for n in range(20)
        for hour in range(4)
    ]
    make_measurements_df(*rows).write.parquet(str(tmp_path / "usual"))
    run("import", "--input", tmp_path / "usual")


def test_poll_id_and_offset_are_parsed_from_file_name(spark, downloads):
    pages_df = landed.read_page_files(spark, str(downloads))
    assert collect_tuples(pages_df, "poll_id", "page_offset") == [(7, 100)]


def test_files_are_ingested_and_build_exits_on_failed_data_tests(run, downloads):
    (report,) = run("ingest", "--pages", downloads, "--archives", downloads)
    assert report["details"] == {"history_rows": 1, "feed_rows": 1}
    assert run("detect", "--min-samples", 3)[0]["rows_written"] == 0
    run("build", "--now", "2024-01-03T12:00")
    land_page(downloads / "8-0.json", gaz="NaN")
    run("ingest", "--pages", downloads / "8-0.json")
    with pytest.raises(SystemExit, match="data tests failed"):
        run("build", "--now", "2024-01-16T12:00")


def test_stream_ingest_processes_new_pages_incrementally(run, downloads, warehouse):
    run("stream-ingest", "--pages", downloads, "--drain")
    land_page(downloads / "8-0.json", landed_at=NEW_YEAR, gaz=3)
    run("stream-ingest", "--pages", downloads, "--drain")
    assert collect_tuples(warehouse.measurements.read(), "version", "value") == [
        (1, 2),
        (2, 3),
    ]


def test_pages_with_equal_mtime_are_ordered_by_poll_and_offset_in_any_directory(
    spark, tmp_path
):
    for base_dir in (tmp_path / "here", tmp_path / "elsewhere"):
        (pages_dir := base_dir / "pages").mkdir(parents=True)
        for value, stem in enumerate(
            ["9-0", "9-20", "9-100", "9-100_again", "10-0"], 1
        ):
            land_page(pages_dir / f"{stem}.json", NEW_YEAR, gaz=value)
        cli.main(
            [
                "ingest",
                "--pages",
                str(pages_dir),
                "--warehouse",
                str(base_dir / "warehouse"),
            ]
        )
        measurements_df = Warehouse(
            spark, str(base_dir / "warehouse")
        ).measurements.read()
        assert collect_tuples(measurements_df, "version", "value") == [
            (n, n) for n in range(1, 6)
        ]


def test_list_commands_apply_filters_limit_and_order(run, downloads):
    def list_values(*args):
        return [row["value"] for row in run(*args)]

    assert run("count") == [{"total_rows": 0, "is_empty": True}]
    land_page(downloads / "8-0.json", gaz=3, fioul=7)
    run("ingest", "--pages", downloads, "--archives", downloads)
    assert run("count") == [{"total_rows": 4, "is_empty": False}]
    assert list_values(
        "list-measurements", "--metric", "gaz", "--order", "ASC", "--limit", 2
    ) == [1, 2]
    assert list_values("list-measurements", "--start-ts", "2024-01-02") == [7, 2, 3]
    (history_row,) = run(
        "list-measurements", "--source", "Île", "--end-ts", "2024-01-01"
    )
    assert history_row["ts"] == "2024-01-01T00:00:00+00:00"
    assert (
        list_values("list-latest"),
        list_values("list-latest", "--ukey", history_row["ukey"]),
    ) == ([7, 3, 1], [1])
    for invalid_args in (["--limit", 0], ["--limit", 5001], ["--order", "up"]):
        with pytest.raises(SystemExit):
            run("list-latest", *invalid_args)


def test_build_exits_when_warehouse_does_not_exist(run):
    with pytest.raises(SystemExit, match="no warehouse at"):
        run("build")


def test_streamed_anomalies_are_listed_and_trigger_an_alert(
    run, usual_load, warehouse, tmp_path
):
    (pages_dir := tmp_path / "pages").mkdir()
    for hour in range(4):
        ts = NEW_YEAR + WEEK + hour * HOUR
        land_page(pages_dir / f"{hour}-0.json", ts, ts.isoformat(), consommation=99)
    run("ingest", "--pages", pages_dir)
    run("stream-detect", "--drain")
    assert [row["value"] for row in run("list-anomalies", "--source", "Nord")] == [
        99
    ] * 4
    make_df(schemas.CONTAINER_LOGS, []).write.parquet(str(tmp_path / "logs"))
    run("monitor", "--logs", tmp_path / "logs", "--now", "2024-01-08T04:00")
    burst_alerts_df = warehouse.alert_events.read().filter("kind = 'anomaly_burst'")
    assert collect_tuples(burst_alerts_df, "subject", "status") == [("Nord", "opened")]


def test_service_catches_up_on_ingestion_and_detection_runs(run, usual_load, tmp_path):
    (pages_dir := tmp_path / "pages").mkdir()
    land_page(
        pages_dir / "1-0.json",
        NEW_YEAR + WEEK + HOUR / 2,
        "2024-01-08T00:00Z",
        consommation=99,
    )
    for until in ("2024-01-08T00:40", "2024-01-08T01:00"):
        run(
            "service",
            "--pages",
            pages_dir,
            "--first-run",
            "2024-01-08T00:00",
            "--until",
            until,
        )
    flagged_at = [row["inserted_at"][11:16] for row in run("list-anomalies")]
    assert flagged_at == ["00:30", "00:45", "01:00"]
