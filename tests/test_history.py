"""Tests for parsing zipped history sheets into readings. The corrupt archives are synthetic."""

from collections import Counter

import pytest

from gridseries.operators import history
from gridseries.queries import ingestion
from gridseries.queries.ingestion_sql import FEED_READINGS_SQL
from gridseries.sources.archives import column_name
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.made_up import make_archive, make_archives_df, utc_ts, make_sheet, make_zip

NOW = utc_ts("01-03 12:00")


def parse_archives(*contents):
    archives_df = make_archives_df(
        *(make_archive(n, content) for n, content in enumerate(contents))
    )
    return history.parse_history(history.extract_sheet_lines(archives_df, NOW))


@pytest.mark.parametrize(
    "header, name",
    [
        ("Périmètre", "perimetre"),
        ("Heures", "heure"),
        (" Prévision J-1  ", "prevision_j1"),
        ("PRÉVISION J-1", "prevision_j_1"),
        ("Taux de Co2", "taux_co2"),
        ("Hydraulique - Fil de l'eau + éclusée", "hydraulique_fil_eau_eclusee"),
        ("Gaz - Cogén.", "gaz_cogen"),
        ("Énergie__marée / m²", "energie_maree_m2"),
        (" %%", " %%"),
    ],
)
def test_normalizes_column_names(header, name):
    assert column_name(header) == name


def test_reads_first_sheet_through_previous_day():
    sheet_text = make_sheet(
        "Périmètre|Nature|Date|Heures|Consommation|Prévision J-1",
        "Île\x85|N|2024-01-01|00:00|55000|54800|surplus",
        "",
        "|N|2024-01-02|23:45|ND",
        "Île|N|2024-01-03|00:00|56000|55900",
        "Footer text",
        end="\r\n",
    )
    readings_df = parse_archives(
        make_zip(
            {"notes.txt": "", "a/history.XLS": sheet_text, "annex.xls": sheet_text}
        )
    )
    assert collect_tuples(readings_df, "item_no", "metric", "source", "value") == [
        (2, "consommation", "Île\x85", 55000),
        (2, "prevision_j1", "Île\x85", 54800),
        (4, "prevision_j1", None, None),
    ]


def test_duplicate_columns_keep_rightmost_and_missing_source_uses_default():
    readings_df = parse_archives(
        make_sheet("Nature|Date|Heures|Gaz|GAZ ", "N|2024-01-01|00:00|1|2")
    )
    assert collect_tuples(readings_df, "source", "metric", "value") == [
        ("France", "gaz", 2)
    ]


def test_long_sheet_preserves_all_rows_and_line_numbers():
    lines = [f"N|2024-01-01|00:00|{line_no}" for line_no in range(2, 6002)]
    readings_df = parse_archives(make_sheet("Nature|Date|Heures|Gaz", *lines))
    assert collect_tuples(readings_df, "item_no", "value") == [
        (n, n) for n in range(2, 6002)
    ]


def test_invalid_archives_report_a_rejection_reason_and_no_readings():
    valid_zip = make_zip(
        {
            "history.xls": make_sheet(
                "Nature|Date|Heures|Gaz", "N|2024-01-01|00:00|12345"
            )
        }
    )
    rejected_df = parse_archives(
        None,
        valid_zip.replace(b"12345", b"54321"),
        make_zip({"history.xls.bak": ""}),
        "\xd0\xcf\x11\xe0\xa1\xb1",
        make_sheet("Nature|Jour|Heures"),
    )
    assert collect_tuples(rejected_df, "input_id", "fault", "detail") == [
        (0, "unreadable", "File is not a zip file"),
        (1, "unreadable", "Bad CRC-32 for file 'history.xls'"),
        (2, "no_sheet", "no member ends in .xls or .xlsx"),
        (3, "bad_sheet", "a binary workbook, not tab-separated text"),
        (4, "bad_sheet", "the header lacks Date"),
    ]


def test_sheet_exceeding_buffer_limit_is_validated_and_fully_read(monkeypatch):
    monkeypatch.setattr("gridseries.sources.archives._HELD_SHEET_BYTES", 100)
    lines = [f"N|2024-01-01|00:00|{line_no}" for line_no in range(2, 3000)]
    valid_zip = make_zip({"history.xls": make_sheet("Nature|Date|Heures|Gaz", *lines)})
    parsed_df = parse_archives(valid_zip, valid_zip.replace(b"\t2999", b"\t9992"))
    assert collect_tuples(parsed_df.filter("input_id = 0"), "value") == [
        (n,) for n in range(2, 3000)
    ]
    assert collect_tuples(parsed_df.filter("input_id = 1"), "fault") == [
        ("unreadable",)
    ]


def test_readings_match_brute_force(spark, data_dir):
    expected = brute_force.history_readings(data_dir)
    assert_same_rows(ingestion.bootstrap_history(spark, data_dir), expected)


def test_header_counts_match_brute_force(spark, data_dir):
    counts = Counter()
    for row in brute_force.table(data_dir, "history_archives"):
        _, _, lines = brute_force.open_sheet(row["content"])
        counts.update(set(lines[0] if lines else []))
    expected = [
        {"header": header, "column_name": column_name(header), "archives": count}
        for header, count in counts.items()
    ]
    assert_same_rows(ingestion.history_header_names(spark, data_dir), expected)


def test_archive_audit_matches_brute_force(spark, data_dir):
    expected = []
    for row in brute_force.table(data_dir, "history_archives"):
        status, member, _ = brute_force.open_sheet(row["content"])
        category_counts = Counter(
            category for _, category, _, _ in brute_force.classify_lines(row["content"])
        )
        line_counts = {
            f"{c}_lines": category_counts[c]
            for c in ("untyped", "bad_time", "recent", "kept")
        }
        expected.append(row | {"status": status, "member": member} | line_counts)
    assert_same_rows(ingestion.archive_audit(spark, data_dir), expected)


def test_store_reconciliation_matches_brute_force(spark, data_dir):
    latest_by_key = {
        row["ukey"]: row
        for row in brute_force.add_unique_keys(brute_force.history_readings(data_dir))
    }
    expected = []
    for ukey, row in latest_by_key.items():
        stored_row = brute_force.latest(data_dir).get(ukey, {})
        if stored_row.get("value") != row["value"]:
            values = {
                "history_value": row["value"],
                "stored_value": stored_row.get("value"),
            }
            expected.append(
                row | values | {"status": "different" if stored_row else "missing"}
            )
    assert_same_rows(ingestion.history_store_reconcile(spark, data_dir), expected)


@pytest.mark.usefixtures("cluster_scale")
def test_cold_start_matches_brute_force(spark, data_dir):
    feed_table = run_sql(
        f"""SELECT r.*, polled_at AS inserted_at, 'feed' AS origin
            FROM ({FEED_READINGS_SQL}) r JOIN feed_pages USING (page_id)
            ORDER BY polled_at, page_id, record_no""",
        data_dir,
    )
    history_rows = [
        row | {"origin": "history"} for row in brute_force.history_readings(data_dir)
    ]
    expected = brute_force.assign_versions(
        brute_force.add_unique_keys(history_rows + feed_table.to_pylist()), state={}
    )
    assert_same_rows(ingestion.ingest_cold_start(spark, data_dir), expected)
