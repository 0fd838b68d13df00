"""Tests that the cached encoder matches the reference tokenizer and token files round-trip."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gridseries.llm import queries, tokenization
from gridseries.llm.token_files import read_token_files, write_token_files
from gridseries.llm.tokenization import ID_TYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_edge_case_rows,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    tokenizer_path,
    to_sorted_tuples,
    with_conflicting_columns,
)

SPACES = " \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
PARTS = [*SPACES, *"'.,1²é—😀", "  ", "a", "The", "s", "ll", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(st.sampled_from(PARTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_path()).read_text())


@settings(max_examples=600, deadline=None)
@given(st.lists(TRICKY_TEXTS | st.text(), max_size=5))
@example(["ends in blank lines\n\n", "next text"])
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts], end_id=2)
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text, 2) for text in texts
    ]


def test_full_fragment_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_FRAGMENTS", 20)
    small_cache_encoder = Encoder(Path(tokenizer_path()).read_text())
    for text in (generate_text(1, 900), generate_text(2, 900), generate_text(1, 900)):
        assert small_cache_encoder.encode([text.encode()], 0)[
            0
        ].tolist() == reference_token_ids(text, 0)


def test_invalid_utf8_decodes_to_replacement_character(encoder):
    assert encoder.encode([b"a\xff b"], 0)[0].tolist() == reference_token_ids("a� b", 0)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    file_name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    encoded = Encoder(Path(tokenizer_path(file_name)).read_text()).encode(
        [t.encode() for t in texts], 0
    )
    expected = load_reference_tokenizer(file_name).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[:-1].tolist() for ids in encoded] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_with_contiguous_offsets_in_id_order(
    spark, tmp_path, end_id
):
    rows = make_edge_case_rows()
    write_token_files(
        with_conflicting_columns(make_corpus_df(rows)), str(tmp_path), end_id, shards=4
    )
    actual = read_token_files(spark, str(tmp_path)).sort("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in actual
    ) == (
        to_sorted_tuples(
            (doc_id, reference_token_ids(text, end_id)) for doc_id, text in rows
        )
    )


def test_shards_support_numpy_memmap_and_orphaned_files_are_ignored(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(12)]
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half written")
    manifest_df = write_token_files(
        make_corpus_df(enumerate(texts)), str(tmp_path), 0, shards=3
    )
    token_ids, offsets = [], []
    for shard in manifest_df.sort("shard").collect():
        token_ids += np.memmap(tmp_path / f"{shard.name}.tokens", "<u2").tolist()
        offsets += (
            shard.base + np.memmap(tmp_path / f"{shard.name}.offsets", "<u8")[:-1]
        ).tolist()
    assert manifest_df.count() == 3
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:])] == [
        reference_token_ids(t, 0) for t in texts
    ]
    assert read_token_files(spark, str(tmp_path)).count() == 12


def test_output_path_supports_reserved_uri_characters(spark, tmp_path):
    output_dir = tmp_path / "run #2 100%"
    write_token_files(make_corpus_df([(1, "text")]), str(output_dir), 0)
    assert len(list(output_dir.glob("shard-*"))) == 3
    assert read_token_files(spark, str(output_dir)).count() == 1


def test_empty_corpus_writes_no_shards_and_existing_dataset_is_not_overwritten(
    spark, tmp_path
):
    assert write_token_files(make_corpus_df([]), str(tmp_path), 0).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_corpus_df([(1, "late")]), str(tmp_path), 0)


def test_token_file_index_query_matches_reference_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc in queries.read_table(spark, sample_dir).sort("doc_id").collect():
        ids = np.array(reference_token_ids(doc.text, 0), "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_tuples(
        queries.token_file_index(spark, sample_dir)
    ) == to_sorted_tuples(expected)
