"""Queries that build, validate and refresh the coverage mart, and report outages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries import Inputs, Warehouse
from gridseries.functions.instants import DAY, as_utc, timestamp_literal
from gridseries.operators.coverage import daily_actuals, find_outages
from gridseries.operators.latest import filter_as_of, get_latest_rows
from gridseries.plans import models
from gridseries.plans.refresh import run_refresh
from gridseries.queries.clock import NOW, TODAY
from gridseries.queries.ingestion import create_seeded_warehouse


def daily_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build and return the coverage mart, which shows whether each series has data on each day."""
    warehouse = Warehouse.scratch(spark)
    latest = get_latest_rows(Inputs(spark, data_dir).measurements, in_place=True)
    models.build_coverage(latest, warehouse, today)
    return models.read_coverage(warehouse)


def build_and_check_models(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the staging view, latest view and mart, and return their data quality report."""
    measurements = Inputs(spark, data_dir).measurements
    return models.build_models(measurements, Warehouse.scratch(spark), today).checks


def refresh_daily_coverage(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = NOW - DAY,
    today: date = TODAY,
) -> DataFrame:
    """Build the mart as of `built_at`, merge in the later rows, and return the changed cells."""
    measurements = Inputs(spark, data_dir).measurements
    warehouse = Warehouse.scratch(spark)
    snapshot = get_latest_rows(filter_as_of(measurements, built_at), in_place=True)
    models.build_coverage(snapshot, warehouse, as_utc(built_at).date())
    incoming = measurements.filter(
        measurements["inserted_at"] > timestamp_literal(built_at)
    )
    _, changes = models.refresh_coverage(measurements, incoming, warehouse, today)
    return changes


def scheduled_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW + DAY
) -> DataFrame:
    """Run the refresh pipeline on a copy of the store, and return a summary by day and series."""
    inputs = Inputs(spark, data_dir)
    return run_refresh(inputs.feed_pages, create_seeded_warehouse(inputs), now).summary


def missing_day_outages(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the ranges of consecutive missing days for each series."""
    return find_outages(
        daily_actuals(get_latest_rows(Inputs(spark, data_dir).measurements)), today
    )
