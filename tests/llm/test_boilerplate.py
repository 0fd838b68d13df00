"""Tests for boilerplate removal by per-site document frequency, using synthetic pages."""

import pytest
from pyspark.sql.functions import lit, parse_url

from gridseries.llm import queries, queries_sql
from gridseries.llm.boilerplate import remove_boilerplate
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.made_up import make_df


def make_web_pages_df(*sites):
    rows = [{"host": host, "text": text} for host, texts in sites for text in texts]
    rows_with_ids = (row | {"doc_id": doc_id} for doc_id, row in enumerate(rows))
    return make_df("doc_id long, host string, text string", rows_with_ids)


def collect_cleaned_texts(pages_df, **options):
    cleaned_df = remove_boilerplate(pages_df, "host", **options)
    return [row.text for row in cleaned_df.sort("doc_id").collect()]


@pytest.mark.parametrize("at_scale", [False, True])
def test_removes_line_only_from_sites_above_max_ratio(request, at_scale):
    if at_scale:
        request.getfixturevalue("cluster_scale")
    unique_texts = [f"own {n}" for n in range(60)]
    menu_texts = [f"Menu\n{text}" for text in unique_texts]
    pages_df = make_web_pages_df(
        ("above", menu_texts[:31] + unique_texts[31:]),
        ("at", menu_texts[:30] + unique_texts[30:]),
    )
    assert (
        collect_cleaned_texts(pages_df, max_ratio=0.5)
        == unique_texts + menu_texts[:30] + unique_texts[30:]
    )


def test_counts_lines_once_per_page_and_leaves_small_sites_unchanged():
    texts = ["echo\necho\necho\necho", "twice", "twice", "other"]
    assert collect_cleaned_texts(make_web_pages_df(("small", texts))) == texts


def test_handles_nulls_blank_lines_and_surrounding_whitespace():
    pages_df = make_web_pages_df(
        (None, ["Menu", " Menu\r\n\na\nMenu", "b\n\nMenu\n", "\n", None, ""])
    )
    cleaned_df = (
        remove_boilerplate(pages_df, "host").sort("doc_id").drop("doc_id", "host")
    )
    assert list(map(tuple, cleaned_df.collect())) == [
        ("", 1, 1),
        ("\na", 4, 2),
        ("b\n\n", 4, 1),
        ("\n", 2, 0),
        (None, 0, 0),
        ("", 1, 0),
    ]


def test_counts_duplicate_rows_and_does_not_merge_duplicate_or_null_ids():
    rows = [
        (1, "Menu\na"),
        (1, "Menu\na"),
        (1, "b\nc"),
        (None, "d\nMenu"),
        (None, "e\nf"),
    ]
    cleaned_df = remove_boilerplate(make_corpus_df(rows), "source").select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(cleaned_df) == [
        (1, "a"),
        (1, "a"),
        (1, "b\nc"),
        (None, "d"),
        (None, "e\nf"),
    ]


@pytest.mark.parametrize("at_scale", [False, True])
def test_distinct_pages_preserves_heavily_duplicated_page(request, at_scale):
    if at_scale:
        request.getfixturevalue("cluster_scale")
    unique_texts = [f"own {n}" for n in range(3)]
    pages_df = make_web_pages_df(
        (
            "site",
            [f"Menu\n{text}" for text in unique_texts] + ["story\nend"] * 300 + [None],
        )
    )
    assert collect_cleaned_texts(pages_df, distinct_pages=True) == unique_texts + [
        "story\nend"
    ] * 300 + [None]
    # Without distinct_pages, the duplicates are emptied and push the menu below the threshold.
    assert collect_cleaned_texts(pages_df) == [
        f"Menu\n{text}" for text in unique_texts
    ] + [""] * 300 + [None]


def test_removes_all_boilerplate_from_very_long_pages():
    shared_lines = [f"shared {n}" for n in range(30_000)]
    pages_df = make_web_pages_df(
        ("site", ["\n".join([*shared_lines, f"own {n}", "footer"]) for n in range(3)])
    )
    assert collect_cleaned_texts(pages_df) == ["own 0", "own 1", "own 2"]


def test_accepts_column_expression_as_host():
    pages_df = make_web_pages_df(
        *((f"https://a.example/{n}", [f"Menu\n{n}"]) for n in range(3))
    )
    cleaned_df = remove_boilerplate(pages_df, parse_url("host", lit("HOST")))
    assert to_sorted_tuples(cleaned_df.select("text")) == [("0",), ("1",), ("2",)]


def test_passes_through_edge_cases_conflicting_columns_and_empty_input():
    pages_df = with_conflicting_columns(make_corpus_df(make_edge_case_rows()))
    cleaned_df = remove_boilerplate(pages_df, "source")
    added_columns = ["n_lines", "n_removed"]
    assert to_sorted_tuples(cleaned_df.drop(*added_columns)) == to_sorted_tuples(
        pages_df.drop(*added_columns)
    )
    assert remove_boilerplate(make_corpus_df([]), "source").count() == 0


def test_query_matches_reference_sql(spark, larger_dir):
    expected = run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL, larger_dir)
    assert sum(expected["n_removed"].to_pylist()) > 100
    assert_same_rows(queries.site_boilerplate(spark, larger_dir), expected)
