"""Tests for exact-match benchmark decontamination, using synthetic items and documents."""

import re

import pytest

from gridseries.llm import queries, queries_sql
from gridseries.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_corpus_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.made_up import make_df

QUESTION = [f"q{n}" for n in range(20)]
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, "; ".join(QUESTION[5:18]).upper()),
    (2, "Two words"),
    (3, "école"),
    (4, "same same same"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]


def make_benchmark_df(items=ITEMS):
    return make_df(
        "item_id long, text string",
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


def reference_overlap(text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    doc_words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = tokenize(item)
        ngrams = {
            tuple(item[start : start + 13])
            for start in range(max(len(item) - 12, 1))
            if item
        }
        ngram_size = min(len(item), 13)
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("shard_bytes", [None, 1500])
def test_overlap_matches_brute_force_with_single_or_sharded_broadcast(shard_bytes):
    texts = [
        "_".join(QUESTION[:12]),
        "-".join(QUESTION[:13]).title(),
        f"{generate_text(1, 30_000)} {' '.join(QUESTION)}",
        f"{generate_text(2, 38)} two\nWORDS",
        f"{generate_text(2, 39)} two words",
        "a nameless item, two",
        "ÉCOLE",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (22, "two words"),
        (None, "two words"),
    ] * 2
    docs_df = with_conflicting_columns(make_corpus_df(rows))
    benchmark_df = with_conflicting_columns(make_benchmark_df())
    marked_df = mark_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    actual_df = marked_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc_id, *reference_overlap(text)) for doc_id, text in rows
    )


@pytest.mark.usefixtures("cluster_scale")
def test_removes_contaminated_spans_or_whole_documents():
    texts = ["  Keep: TWO words, this; two words école.", "Clean!", None, "école"]
    rows = list(enumerate(texts, 1))
    cleaned_rows = (
        remove_contaminated_spans(
            mark_contamination(make_corpus_df(rows), make_benchmark_df())
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == ["  Keep: this; ", "Clean!", None, ""]
    assert list(map(tuple, cleaned_rows[0].spans)) == [(1, 3), (4, 7)]
    uncontaminated_df = drop_contaminated(make_corpus_df(rows), make_benchmark_df())
    assert to_sorted_tuples(uncontaminated_df) == [
        (2, "Clean!", "site"),
        (3, None, "site"),
    ]


def test_splits_words_only_on_non_alphanumeric_ascii():
    candidate_separators = [
        *map(chr, range(0x100)),
        "\u212a",
        "\u3000",
        "\U0001f600",
        "x" * 200_000,
    ]
    rows = [
        (doc_id, f"two{separator}words")
        for doc_id, separator in enumerate(candidate_separators)
    ]
    cleaned_df = remove_contaminated_spans(
        mark_contamination(make_corpus_df(rows), make_benchmark_df())
    )
    actual_df = cleaned_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "text"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc_id, *reference_overlap(text), "" if reference_overlap(text)[-1] else text)
        for doc_id, text in rows
    )


def test_handles_empty_corpus_or_benchmark():
    assert mark_contamination(make_corpus_df([]), make_benchmark_df()).count() == 0
    assert (
        drop_contaminated(
            make_corpus_df([(1, "two words")]), make_benchmark_df([])
        ).count()
        == 1
    )


def test_query_matches_reference_sql_without_python_udfs(
    spark, larger_dir, executed_plans
):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP_SQL, larger_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, larger_dir), expected)
    assert not re.search(
        "Python|Pandas|MapInArrow|NestedLoop|Cartesian", "".join(executed_plans)
    )
    (scan_plan,) = (plan for plan in executed_plans if "posexplode" in plan)
    assert (
        scan_plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in scan_plan
    )
