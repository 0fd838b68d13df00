"""Pipeline tests on a synthetic corpus. Each stage consumes the previous stage's output."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from gridseries.llm.__main__ import main
from gridseries.llm.queries import read_table
from gridseries.llm.runtime import checkpoint_to_parquet
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.made_up import make_df

FOOTER = "All rights reserved by the makers of this site"
QUESTION = generate_text("question", 30)
CLEAN = [(n, generate_text(n, 80)) for n in range(100, 260)]
TOXIC = [(n, f"{generate_text(n, 80)} zorgl you zorgl") for n in range(300, 330)]
WITH_FOOTER = [(n, f"{generate_text(n, 12)}\n{FOOTER}") for n in range(400, 410)]
# Document 500 is a duplicate of 400 only after the footer is removed.
DUPLICATES = [(500, generate_text(400, 12)), (501, generate_text(100, 80).upper())]
CONTAMINATED = (502, f"{generate_text(502, 80)} {QUESTION}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 300)}
        for doc_id, _ in CLEAN[:100] + TOXIC[:20]
    ]
    docs_df = make_corpus_df(
        [
            *CLEAN,
            *TOXIC,
            *WITH_FOOTER,
            *DUPLICATES,
            CONTAMINATED,
            *make_edge_case_rows(),
        ]
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": make_df("doc_id long, toxic int", labels),
        "benchmark": make_df(
            "item_id long, text string", [{"item_id": 1, "text": QUESTION}]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_applies_its_transform_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(read_table(spark, folder))
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_to_parquet(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in dropped_ids_df.collect())
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [
        list(range(300, 330)),
        [],
        [-1, 0, 21, 500, 501],
        [502],
    ]
    rows = docs_df.collect()
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in rows
        if row.text
    )
    assert {row.document for row in rows} == {"extra"}

    packed_df = corpus_pipeline.pack_documents(spark, docs_df, folder)
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(reference_token_ids(r.text, 2)) for r in rows
    )
    comparison_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pipeline_df = corpus_pipeline.run_pipeline(spark, folder)
    assert to_sorted_tuples(pipeline_df.select(comparison_columns)) == to_sorted_tuples(
        packed_df.select(comparison_columns)
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark, folder):
    duplicate_text = f"{generate_text('story', 40)}\n{generate_text('ending', 40)}"
    docs_df = make_corpus_df([*CLEAN, *((n, duplicate_text) for n in range(600, 680))])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, folder), name)
    assert sorted(map(tuple, docs_df.select("doc_id", "text").collect())) == [
        *CLEAN,
        (600, duplicate_text),
    ]


def test_each_stage_handles_empty_corpus(spark, folder):
    docs_df = make_corpus_df([])
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.count() == 0


def test_cli_runs_single_operator(spark, folder, tmp_path):
    main(["repetition_rules", "--data", folder, "--output", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_table(spark, folder).count()
    )
