"""A small synthetic dataset of edge cases for the tests.

The data is skewed: about a third of each table is one hot key or one duplicated row. It includes
keys that are inconsistent with their rows, infinite and retracted values, and timestamps exactly
on the boundaries that the jobs use.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gridseries.functions.instants import DAY, HOUR, MINUTE, SECOND, WEEK
from gridseries.metrics import BREAKDOWNS, FUELS
from gridseries.operators.logs import CONTAINER_LABEL, SHIPPING_LABEL
from gridseries.queries.clock import NOW
from gridseries.sources import schemas
from tests.made_up import (
    make_archive,
    utc_ts,
    make_anomaly,
    make_page,
    make_reading,
    record,
    make_sheet,
    make_measurement,
    table,
    make_zip,
)

MILLISECOND = timedelta(milliseconds=1)
SOURCES = ("Nord", "nord", 'Poste "A"\\Est', "", "Île 🔌", "Ｎord")
NULL_AND_INFINITE_VALUES = (None, math.inf, -math.inf)

SCHEMAS = {
    "measurements": schemas.MEASUREMENTS,
    "feed_pages": schemas.FEED_PAGES,
    "history_archives": schemas.HISTORY_ARCHIVES,
    "readings": schemas.READINGS,
    "anomalies": schemas.ANOMALIES,
    "anomaly_posts": schemas.ANOMALY_POSTS,
    "container_logs": schemas.CONTAINER_LOGS,
    "read_requests": schemas.READ_REQUESTS,
}


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    measurements = _generate_measurements(rng)
    anomalies = _generate_anomalies(rng, measurements)
    return write_dataset(
        data_dir,
        measurements=measurements,
        feed_pages=list(_generate_pages(rng)),
        history_archives=list(_generate_archives(rng)),
        readings=list(_generate_readings(rng)),
        anomalies=anomalies,
        anomaly_posts=list(_generate_anomaly_posts(rng, anomalies)),
        container_logs=list(_generate_logs(rng)),
        read_requests=list(_generate_requests(rng, measurements)),
    )


def _generate_load_value(
    rng: random.Random, source_index: int, hours_ago: int
) -> float:
    seasonality = math.sin((hours_ago + 6 * source_index) * math.tau / 24)
    level_shift = 300 if source_index == 2 and hours_ago < 60 else 0
    spike = 900 if rng.random() < 0.02 else 0
    return float(
        round(1000 + 150 * seasonality + rng.gauss(0, 15)) + level_shift + spike
    )


def _generate_initial_versions(rng: random.Random) -> Iterator[dict]:
    for source_index, (source, days) in enumerate(zip(SOURCES, (40, 24, 20, 3, 3, 3))):
        for hours_ago in range(days * 24):
            ts, load = NOW - hours_ago * HOUR, _generate_load_value(
                rng, source_index, hours_ago
            )
            if (
                utc_ts("03-31 21:00") <= ts <= utc_ts("04-01 03:00")
                or source_index == 3
                and hours_ago > 10
            ):
                load = 1000.0
            if rng.random() < 0.97:
                yield make_measurement(ts, load, source)
            if source_index == 0 and hours_ago < 240:
                for metric in ("prevision_j", "prevision_j1"):
                    lead_time = rng.choice([DAY, 2 * DAY, 2 * DAY + MILLISECOND])
                    forecast = make_measurement(
                        ts, _generate_load_value(rng, 0, hours_ago), source, metric
                    )
                    yield forecast | {"inserted_at": ts - lead_time}
    # High-volume slots at both boundaries of the evaluation day, with sub-minute timestamp jitter.
    for weeks_ago in range(14):
        for slot in (NOW, NOW - DAY, NOW - DAY - MINUTE, NOW - 5 * HOUR + 7 * MINUTE):
            for area in range(5):
                ts = slot - weeks_ago * WEEK + rng.choice([0, 0, 0, 20.5, 40]) * SECOND
                load = (
                    500.0
                    if slot.minute == 7 and weeks_ago
                    else _generate_load_value(rng, 0, 0)
                )
                load += 700 if weeks_ago < 2 and area == 0 else 0
                delay = rng.choice(
                    [0 * SECOND, 0 * SECOND, 15 * SECOND, DAY, 8 * DAY, 12 * WEEK]
                )
                inserted_at = min(ts + delay, NOW + HOUR)
                for nature in rng.choice([["N"], ["N"], ["N", "C"], ["N", "C", "é"]]):
                    value = load + rng.choice([0, 0, 3]) * (nature != "N")
                    row = make_measurement(
                        ts, value, "Relais", nature=nature, perimetre=f"P{area}"
                    )
                    yield row | {"inserted_at": inserted_at}
    for hours_ago in range(-3, 24, 2):
        ts = NOW - hours_ago * HOUR
        for fuel in FUELS:
            components = {name: rng.randint(-2, 9) for name in BREAKDOWNS.get(fuel, ())}
            metric_values = components | {
                fuel: sum(components.values()) + rng.choice([0, 0, 2, -2.25, 30])
            }
            yield from (
                make_measurement(ts, value, "Nord", name)
                for name, value in metric_values.items()
            )
        yield make_measurement(ts, 0.0, "nord", "solaire")
    malformed_keys = (
        "",
        "not json",
        "[1]",
        '{"perimetre":"Nord"}',
        '{"perimetre":"Nord","nature":1}',
    )
    yield from (
        make_measurement(NOW - HOUR, 900.0, ukey=ukey) for ukey in malformed_keys
    )


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = list(_generate_initial_versions(rng))
    for _ in range(len(rows) // 6):
        original = rng.choice(rows)
        delay = rng.choice(
            [0 * HOUR, -HOUR, 5 * MINUTE, 3 * HOUR, rng.randrange(1, 300) * HOUR]
        )
        revision = {"version": original["version"] + rng.choice([0, 1, 1, 1, 2])}
        revision["inserted_at"] = original["inserted_at"] + delay
        overrides = rng.choices(
            [
                {},
                {"value": (original["value"] or 0) + rng.randint(-9, 9)},
                {"value": None},
                {
                    "value": rng.choice(
                        NULL_AND_INFINITE_VALUES[1:]
                        if original["source"] != "Relais"
                        else [None]
                    )
                },
                {"source": rng.choice(SOURCES)},
                {"ts": original["ts"] + rng.choice([250 * MILLISECOND, -9 * DAY])},
            ],
            weights=[3, 12, 3, 1, 1, 2],
        )[0]
        rows.append(original | revision | overrides)
    # A series that exists only until its single key is revised to another metric.
    ephemeral = make_measurement(NOW - 3 * DAY, 5.0, "Éphémère", "gaz")
    rows += [
        ephemeral,
        ephemeral | {"metric": "autre", "version": 2, "inserted_at": NOW},
    ]
    hot_key_row = make_measurement(NOW - 2 * DAY + 15 * MINUTE, 1000.0)
    for version in range(len(rows) // 4):
        inserted_at = hot_key_row["ts"] + rng.randrange(3000) * MINUTE
        value = rng.choice([None, 990.0, 1000.0, 1010.0])
        rows += [
            hot_key_row,
            hot_key_row
            | {"version": version, "value": value, "inserted_at": inserted_at},
        ]
    rng.shuffle(rows)
    return rows


def _generate_timestamp_string(rng: random.Random) -> str | None:
    ts = NOW - rng.randrange(30) * HOUR
    valid = [
        f"{ts:%Y-%m-%dT%H:%M:%S}Z",
        f"{ts:%Y-%m-%d %H:%M}",
        f"{ts:%Y-%m-%dT%H:%M:%S}.250900+00:00",
        f"{ts - 210 * MINUTE:%Y-%m-%dT%H:%M}-03:30",
    ]
    invalid = [
        None,
        "",
        "2024-04-08",
        "2024-02-30T00:00:00Z",
        "2024-04-07T24:00:00Z",
        "hier",
    ]
    return rng.choice(valid if rng.random() < 0.85 else invalid)


def _generate_readings(rng: random.Random) -> Iterator[dict]:
    for seq in rng.sample(range(10_000), 600):
        value = rng.choice([1.0, 1.0, 2.0, 1000.0, math.nan, *NULL_AND_INFINITE_VALUES])
        row = make_reading(seq, value, received_at=NOW + rng.randrange(4) * MINUTE)
        if rng.random() < 1 / 3:
            yield row | {"ts": "2024-04-06T12:15:00Z"}
        else:
            dimensions = {
                name: rng.choice([*SOURCES, None]) for name in ("source", "perimetre")
            }
            nature = rng.choice(["N"] * 8 + ["", None])
            batch_fields = {"batch_id": seq % 3 * seq % 7}
            yield row | dimensions | batch_fields | {
                "ts": _generate_timestamp_string(rng),
                "nature": nature,
            }


def _generate_pages(rng: random.Random) -> Iterator[dict]:
    values = [
        5,
        5,
        7.25,
        " 12.5 ",
        "1e3",
        "NaN",
        "-Infinity",
        True,
        False,
        "true",
        None,
    ]
    values += ["ND", "1,5", "1d", "", [1], {"x": 1}]
    for page_id in range(40):
        records = [
            record(
                perimetre=rng.choice([*SOURCES, None, ...]),
                nature=rng.choice(["N"] * 8 + [None, ...]),
                date_heure=rng.choice([_generate_timestamp_string(rng)] * 4 + [...]),
                jour=rng.choice([" 2024-04-08", "2024-13-01", ...]),
                horaire=rng.choice(["08:30 ", "08:30:00", ...]),
                edition="2024-01-01",
                total_count=9,
                **{
                    name: rng.choice(values)
                    for name in ("consommation", "gaz", "Gaz ", "a.b")
                },
            )
            for _ in range(rng.randrange(6))
        ]
        hot_key_values = [rng.choice(values) for _ in range(5)]
        hot_key_records = [
            record(date_heure="2024-04-08T12:00Z", consommation=value)
            for value in hot_key_values
        ]
        poll_fields = {"poll_id": page_id // 4, "page_offset": rng.choice([0, 100])}
        yield make_page(
            page_id,
            records + hot_key_records,
            polled_at=NOW + rng.randrange(3) * HOUR,
            **poll_fields,
        )
    fields = '"nature":"N","date_heure":"2024-04-08T11:00:00Z"'
    bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"results":null,"total_count":3}',
        '{"results":{"gaz":1}}',
        '{"results":[],"total_count":"7"}',
        f'{{"results":[{{{fields},"gaz":1}},{{"ga',
        f'{{"results":[{{{fields},"gaz":1}}]}} trailing',
        f'{{"results":[7,null,[],{{{fields},"gaz":1,"\\u00e9olien":2,"gaz":3}}],"total_count":4}}',
        f'{{"results":[{{{fields},"gaz":4,"nested":{{"x":1,"x":2}}}}],"total_count":1.5}}',
    ]
    yield from (
        make_page(100 + n, body, polled_at=NOW) for n, body in enumerate(bodies)
    )


def _generate_archives(rng: random.Random) -> Iterator[dict]:
    cells = ["1000", "1000", "-7.5", " 3 ", "", "NA", "NaN", "ND", "1,5", "-"]
    for archive_id in range(6):
        lines = []
        for _ in range(40):
            ts = NOW - rng.choice([3 * DAY, rng.randrange(60) * HOUR])
            fields = [
                rng.choice(["Nord", "Nord", " Nord", "Île", ""]),
                rng.choice(["N"] * 8 + ["", "NA"]),
                rng.choice([f"{ts:%Y-%m-%d}"] * 12 + ["2024-02-30", "07/04/2024"]),
                rng.choice([f"{ts:%H:%M}"] * 12 + ["24:00", "10", "10:00:00"]),
                *rng.choices(cells, k=5),
            ]
            lines.append("|".join(fields[: rng.choice([0, 1, 5, 8, 8, 8, 8, 9])]))
        header = (
            "Périmètre|Nature|Date|Heures|Consommation|Prévision J-1|%%|CONSOMMATION "
        )
        header = header.replace("Périmètre", "Zone") if archive_id == 5 else header
        yield make_archive(
            archive_id, make_sheet(header, *lines, end=rng.choice(["\n", "\r\n"]))
        )
    yield make_archive(10, None)
    yield make_archive(11, make_zip({"history.xls": "Nature"})[:-9])
    yield make_archive(12, make_zip({"notes.txt": "nothing"}))
    yield make_archive(13, "\xd0\xcf\x11\xe0 binary")
    yield make_archive(14, make_sheet("Nature|Date|Heures"))


def _generate_anomalies(rng: random.Random, measurements: list[dict]) -> list[dict]:
    flagged_rows = (
        rng.sample(measurements, 200)
        + [row for row in measurements if row["source"] == "Relais"][:60]
    )
    anomalies = [
        make_anomaly(
            row["ts"] + rng.choice([0, 0, 0, 1, 60, 61]) * MINUTE,
            rng.choice([row["value"], row["value"], 1001.0, None]),
            source=row["source"],
            metric=row["metric"],
            zscore=rng.choice([3.5, -3.5, 4.0, math.nan]),
            inserted_at=NOW - rng.randrange(72) * HOUR,
        )
        for row in flagged_rows
        for _ in range(rng.randint(1, 3))
    ]
    return anomalies + [
        make_anomaly(NOW - HOUR, 900.0 + n % 150) for n in range(len(anomalies) // 2)
    ]


def _generate_anomaly_posts(
    rng: random.Random, anomalies: list[dict]
) -> Iterator[dict]:
    invalid_overrides = [{"dow": 7}, {"hour": -1, "minute": 60}]
    invalid_overrides += [{"std": None}, {"source": None}, {"dow": None}]
    for post_id in range(150):
        anomaly = rng.choice(anomalies)
        ts = rng.choice([anomaly["ts"].isoformat(), _generate_timestamp_string(rng)])
        overrides = rng.choice([{}] * 10 + [{"value": math.nan}, *invalid_overrides])
        yield anomaly | {
            "post_id": post_id,
            "ts": ts,
            "received_at": NOW - 4 * DAY,
        } | overrides


def _generate_logs(rng: random.Random) -> Iterator[dict]:
    shipping_labels = {SHIPPING_LABEL: "promtail", CONTAINER_LABEL: "/ds_ingest"}
    label_sets = [shipping_labels] * 6 + [
        None,
        {SHIPPING_LABEL: "promtail"},
        shipping_labels | {SHIPPING_LABEL: "no"},
    ]
    messages = [
        "INFO flow ingest_cycle rows=12 duration=300.00s errors=0",
        "ERROR flow ingest_cycle rows=0 duration=300.01s errors=1",
        "INFO flow anomaly_detection_cycle rows_written=3 duration=901s errors=0",
        "INFO flow anomaly_detection_cycle rows=3 duration=1.0s errors=0",
        "INFO flow ingest_cycle rows=1 duration=1.0s errors=0\n",
        "info flow slow reply, no ERROR raised",
        " WARNING",
    ]
    for _ in range(300):
        ts = (
            NOW
            - rng.choice([0, 180, 181, rng.randrange(180), rng.randrange(4000)])
            * MINUTE
        )
        line = rng.choice(
            [f"{ts:%Y-%m-%d %H:%M:%S},000 {rng.choice(messages)}"] * 9 + [""]
        )
        yield {"ts": ts, "labels": rng.choice(label_sets), "line": line}
    yield from [
        {"ts": NOW - HOUR, "labels": shipping_labels, "line": f"- - {messages[0]}"}
    ] * 150


def _generate_requests(rng: random.Random, measurements: list[dict]) -> Iterator[dict]:
    for request_id in range(150):
        row = rng.choice(measurements)
        yield {
            "request_id": request_id,
            "endpoint": rng.choice(
                ["measurements", "latest", "anomalies"] * 5 + ["Latest"]
            ),
            "start_ts": rng.choice([None, None, row["ts"], row["ts"] - WEEK, NOW]),
            "end_ts": rng.choice([None, None, row["ts"], row["ts"] + DAY]),
            "source": rng.choice([None, "", row["source"], row["source"]]),
            "metric": rng.choice([None, "", row["metric"], row["metric"], "gaz"]),
            "ukey": rng.choice([None, None, "", row["ukey"]]),
            "row_limit": rng.choice(
                [None, 1, 2, 127, 128, 129, 1000, 5000] * 2 + [0, 5001]
            ),
            "sort_order": rng.choice([None, "asc", "ASC", "Desc"] * 4 + ["", "up"]),
        }
