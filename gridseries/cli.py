"""The command line: run a job against a warehouse, or a ready-made query against a data folder."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.instants import DAY, HOUR, as_utc
from gridseries.operators import listing
from gridseries.operators.logs import DETECTION_INTERVAL, INGEST_INTERVAL
from gridseries.operators.seasonal import DEFAULT_DETECTION, DetectionSettings
from gridseries.plans.detection import run_detection, run_due_detections
from gridseries.plans.forecasting import (
    predict_load,
    predict_with_deployed,
    run_retraining,
    train_load_model,
)
from gridseries.plans.ingestion import (
    import_anomalies,
    import_store,
    run_anomalies_ingest,
    run_ingest_cycle,
    run_readings_ingest,
)
from gridseries.plans.maintenance import (
    compact_warehouse,
    repair_warehouse,
    run_batch_compaction,
)
from gridseries.plans.models import build_models
from gridseries.plans.monitoring import run_monitoring
from gridseries.plans.refresh import run_refresh
from gridseries.plans.runs import RunReport
from gridseries.queries import (
    anomalies,
    coverage,
    forecasting,
    ingestion,
    quality,
    series,
    serving,
    store,
    streams,
)
from gridseries.session import build_session
from gridseries.sources import folders, landed, schemas
from gridseries.sources.warehouse import Warehouse
from gridseries.streaming.ingestion import start_feed_ingest, start_service
from gridseries.streaming.runner import read_landing_stream
from gridseries.streaming.scoring import start_detection

Arguments = argparse.Namespace


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `gridseries.queries` that take `data_dir`, keyed by name."""
    modules = (
        ingestion,
        store,
        coverage,
        serving,
        anomalies,
        quality,
        series,
        forecasting,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Jobs print one JSON line per run report; read commands print one per row."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("gridseries").setLevel(logging.INFO)
    if args.command == "queries":
        queries = discover_queries().items()
        print(
            "\n".join(f"{name:<28} {inspect.getdoc(query)}" for name, query in queries)
        )
    elif args.command == "query":
        result = discover_queries()[args.name](build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)
    elif args.command in _READ_COMMANDS:
        handler, *options = _READ_COMMANDS[args.command]
        filters = {
            name: vars(args)[name] for name in (o.replace("-", "_") for o in options)
        }
        for row in handler(_open_warehouse(args), **filters).collect():
            print(json.dumps(row.asDict(), ensure_ascii=False))
    else:
        for report in _JOBS[args.command][0](_open_warehouse(args), args):
            print(json.dumps(dataclasses.asdict(report)))


def _import(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Copy an existing store of measurements into the warehouse."""
    return [
        import_store(
            _read_parquet(warehouse, args.input, schemas.MEASUREMENTS), warehouse
        )
    ]


def _import_anomalies(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Copy an existing table of anomaly flags into the warehouse."""
    return [
        import_anomalies(
            _read_parquet(warehouse, args.input, schemas.ANOMALIES), warehouse
        )
    ]


def _ingest(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Ingest changes from new feed pages, backfilling history first if the store is empty."""
    pages, archives = _read_feed_inputs(warehouse, args)
    return [run_ingest_cycle(pages, warehouse, args.now, archives, args.strict)]


def _stream_ingest(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Stream feed pages from a landing directory, ingesting each exactly once."""
    pages = landed.read_page_files(warehouse.spark, args.pages, streaming=True)
    start_feed_ingest(
        pages, warehouse, None if args.drain else INGEST_INTERVAL
    ).awaitTermination()
    return []


def _service(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Ingest every 5 minutes and detect every 15, or catch up with both until a given time."""
    pages = landed.read_page_files(warehouse.spark, args.pages, streaming=True)
    interval = None if args.until else INGEST_INTERVAL
    settings = _build_detection_settings(args)
    start_service(
        pages, warehouse, args.first_run, args.until, interval, settings
    ).awaitTermination()
    report = args.until and run_due_detections(
        warehouse, args.first_run, args.until, settings
    )
    return [report] if report else []


def _stream_detect(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Score each row once as it reaches the store, and store the flags."""
    stream = read_landing_stream(
        warehouse.spark, warehouse.measurements.path, schemas.MEASUREMENTS
    )
    interval = None if args.drain else DETECTION_INTERVAL
    start_detection(
        stream, warehouse, interval, _build_detection_settings(args)
    ).awaitTermination()
    return []


def _post_readings(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Ingest new and changed values from a table of posted readings."""
    readings = _read_parquet(warehouse, args.input, schemas.READINGS)
    return [run_readings_ingest(readings, warehouse, args.strict)]


def _post_anomalies(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Append a table of posted anomaly flags."""
    posts = _read_parquet(warehouse, args.input, schemas.ANOMALY_POSTS)
    return [run_anomalies_ingest(posts, warehouse, args.strict)]


def _detect(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Score recent values against their seasonal baseline and store the flags."""
    return [
        run_detection(
            warehouse.measurements.read(),
            warehouse,
            args.now,
            _build_detection_settings(args),
        )
    ]


def _build(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Build the coverage mart and test the models. Exits with status 1 if a test fails."""
    position = warehouse.measurements.position()
    build = build_models(
        warehouse.measurements.read(), warehouse, args.now.date(), position
    )
    build.checks.show(truncate=False)
    if not build.passed:
        raise SystemExit("some data tests failed")
    return []


def _refresh(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Ingest, detect anomalies and rebuild coverage in a single run."""
    pages, archives = _read_feed_inputs(warehouse, args)
    return run_refresh(
        pages, warehouse, args.now, archives, _build_detection_settings(args)
    ).stages


def _monitor(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Open, repeat and resolve alerts."""
    logs = _read_parquet(warehouse, args.logs, schemas.CONTAINER_LOGS)
    tables = warehouse.measurements.read(), warehouse.anomalies.read(), logs
    return [run_monitoring(*tables, warehouse, args.now)]


def _train(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Fit and save the load models for a forecast origin."""
    return [train_load_model(warehouse.measurements.read(), warehouse, args.origin)]


def _predict(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Forecast the week from an origin, with its saved models or the deployed ones."""
    predict = predict_with_deployed if args.deployed else predict_load
    return [predict(warehouse, args.origin)]


def _retrain(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Retrain where drift or error has grown, and promote or roll back."""
    return [run_retraining(warehouse.measurements.read(), warehouse, args.now)]


def _compact(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Copy the store to another warehouse, deduplicating by key and version."""
    return [compact_warehouse(warehouse, Warehouse(warehouse.spark, args.target))]


def _repair(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Copy the store to another warehouse, repairing its version chains."""
    return [repair_warehouse(warehouse, Warehouse(warehouse.spark, args.target))]


def _compact_batches(warehouse: Warehouse, args: Arguments) -> list[RunReport]:
    """Compact small batches from frequent writes into large files, in place."""
    return [run_batch_compaction(warehouse)]


def _list_measurements(warehouse: Warehouse, **filters: object) -> DataFrame:
    """List stored rows of all versions."""
    return listing.find_measurements(warehouse.measurements.read(), **filters)


def _list_latest(warehouse: Warehouse, **filters: object) -> DataFrame:
    """List current values, one per key."""
    return listing.find_latest(warehouse.measurements.read(), **filters)


def _list_anomalies(warehouse: Warehouse, **filters: object) -> DataFrame:
    """List stored anomaly flags."""
    return listing.find_anomalies(warehouse.anomalies.read(), **filters)


def _count(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows."""
    return listing.row_count(warehouse.measurements.read())


def _open_warehouse(args: Arguments) -> Warehouse:
    """Open the warehouse, which must already exist unless the command can create one.

    The check prevents a mistyped path from being treated as an empty warehouse.
    """
    spark = build_session()
    if args.command not in _COMMANDS_ALLOWING_NEW_WAREHOUSE and not folders.exists(
        spark, args.warehouse
    ):
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _read_parquet(warehouse: Warehouse, path: str, schema: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _read_feed_inputs(
    warehouse: Warehouse, args: Arguments
) -> tuple[DataFrame, DataFrame | None]:
    archives = (
        landed.read_archive_files(warehouse.spark, args.archives)
        if args.archives
        else None
    )
    return landed.read_page_files(warehouse.spark, args.pages), archives


def _build_detection_settings(args: Arguments) -> DetectionSettings:
    lookback = args.lookback_days * DAY
    evaluation = args.evaluation_hours * HOUR
    return DetectionSettings(
        args.metric, lookback, evaluation, args.threshold, args.min_samples
    )


def _parse_timestamp(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


def _parse_limit(text: str) -> int:
    try:
        return listing.Page(limit=int(text)).limit
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the tables"},
    "now": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "the job's clock, in ISO-8601",
    },
    "origin": {
        "type": _parse_timestamp,
        "required": True,
        "help": "first hour of the forecast",
    },
    "input": {"required": True, "help": "Parquet file or folder"},
    "pages": {"required": True, "help": "folder of JSON pages"},
    "archives": {"help": "folder of history ZIP files"},
    "logs": {"required": True, "help": "Parquet file or folder of container logs"},
    "target": {"required": True, "help": "root folder of the new warehouse"},
    "strict": {
        "action": "store_true",
        "help": "fail on invalid rows instead of quarantining",
    },
    "deployed": {
        "action": "store_true",
        "help": "use the models that retraining has deployed",
    },
    "drain": {"action": "store_true", "help": "stop after the input that is there"},
    "first-run": {
        "type": _parse_timestamp,
        "required": True,
        "help": "when detection is first due",
    },
    "until": {"type": _parse_timestamp, "help": "catch up to this time and stop"},
    "metric": {"default": DEFAULT_DETECTION.metric},
    "lookback-days": {"type": int, "default": DEFAULT_DETECTION.lookback // DAY},
    "evaluation-hours": {"type": int, "default": DEFAULT_DETECTION.evaluation // HOUR},
    "threshold": {"type": float, "default": DEFAULT_DETECTION.threshold},
    "min-samples": {"type": int, "default": DEFAULT_DETECTION.min_samples},
}
_DETECTION_OPTIONS = (
    "metric",
    "lookback-days",
    "evaluation-hours",
    "threshold",
    "min-samples",
)
_JOBS = {
    "import": (_import, "input"),
    "import-anomalies": (_import_anomalies, "input"),
    "ingest": (_ingest, "pages", "archives", "now", "strict"),
    "stream-ingest": (_stream_ingest, "pages", "drain"),
    "service": (_service, "pages", "first-run", "until", *_DETECTION_OPTIONS),
    "stream-detect": (_stream_detect, "drain", *_DETECTION_OPTIONS),
    "post-readings": (_post_readings, "input", "strict"),
    "post-anomalies": (_post_anomalies, "input", "strict"),
    "detect": (_detect, "now", *_DETECTION_OPTIONS),
    "build": (_build, "now"),
    "refresh": (_refresh, "pages", "archives", "now", *_DETECTION_OPTIONS),
    "monitor": (_monitor, "logs", "now"),
    "train": (_train, "origin"),
    "predict": (_predict, "origin", "deployed"),
    "retrain": (_retrain, "now"),
    "compact": (_compact, "target"),
    "repair": (_repair, "target"),
    "fold": (_compact_batches,),
}
_FILTERS = {
    "start-ts": {"type": _parse_timestamp, "help": "earliest instant, included"},
    "end-ts": {"type": _parse_timestamp, "help": "latest instant, included"},
    "source": {},
    "metric": {},
    "ukey": {"help": "business key"},
    "limit": {"type": _parse_limit, "default": listing.DEFAULT_LIMIT},
    "order": {
        "type": str.lower,
        "choices": listing.ORDERS,
        "default": listing.DEFAULT_ORDER,
    },
}
_READ_COMMANDS = {
    "list-measurements": (_list_measurements, *_FILTERS),
    "list-latest": (_list_latest, "ukey", "limit", "order"),
    "list-anomalies": (
        _list_anomalies,
        "start-ts",
        "end-ts",
        "source",
        "metric",
        "limit",
        "order",
    ),
    "count": (_count,),
}
_COMMANDS_ALLOWING_NEW_WAREHOUSE = {
    "count",
    *(
        name
        for name, (_, *options) in _JOBS.items()
        if {"input", "pages"} & set(options)
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridseries", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query = subparsers.add_parser("query", help="Run a ready-made query.")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    for registry, option_specs in (
        (_JOBS, _OPTIONS),
        (_READ_COMMANDS, _OPTIONS | _FILTERS),
    ):
        for name, (handler, *options) in registry.items():
            command = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            for option in ("warehouse", *options):
                command.add_argument(f"--{option}", **option_specs[option])
    return parser
