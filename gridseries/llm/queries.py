"""Predefined `(spark, data_dir)` queries that run each operator on a corpus with default settings.

The data directory contains `documents.parquet` (`doc_id`, `text`, `source`, ...). Some queries also
need `labels.parquet` (`doc_id`, `quality`, `toxic`) or `benchmark.parquet` (`item_id`, `text`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_size,
    array_sort,
    col,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    sha2,
    struct,
)

from gridseries.llm.boilerplate import remove_boilerplate
from gridseries.llm.context_tree import context_tree_scores
from gridseries.llm.decontamination import mark_contamination
from gridseries.llm.labelled import is_held_out
from gridseries.llm.packing import tokenize_and_split, pack_pieces
from gridseries.llm.repetition import evaluate_repetition
from gridseries.llm.simhash import near_duplicate_groups
from gridseries.llm.subword_classifier import fit_classifier, score_quality
from gridseries.llm.token_files import read_token_files, write_token_files
from gridseries.llm.toxicity import fit_toxicity, score_toxicity
from gridseries.llm.unigram import unigram_scores
from gridseries.session import new_scratch_path

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0
QUALITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its texts and count the lines removed."""
    cleaned = remove_boilerplate(read_table(spark, data_dir), host="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", "text")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filters."""
    evaluated = evaluate_repetition(read_table(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    repetition_cols = [
        "covered_fraction",
        "longest_repeat",
        array_size("spans").alias("n_spans"),
    ]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *repetition_cols
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match the benchmark, with a digest of the matched item ids."""
    marked_docs = mark_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_sort(col("item_ids").cast("array<string>"))
    return marked_docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir), output_dir, FILE_END_ID)
    docs = read_token_files(spark, output_dir)
    return docs.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(5)
    model = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    scored = score_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram and context-tree log10 probabilities, with a 10% holdout."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(10)
    join_key = struct("doc_id", "content_hash").alias("document")
    word_scores = unigram_scores(docs, ~held_out).select("*", join_key)
    tree_scores = context_tree_scores(docs, ~held_out).select(
        join_key, col("log10_probability").alias("score"), "bits_per_byte"
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        word_scores.join(tree_scores, "document")
        .withColumn("copy", exploded_copies)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            col("log10_probability").alias("base_score"),
            "score",
            "bits_per_byte",
        )
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is flagged as toxic."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), "toxic")
    return score_toxicity(docs, model).select(
        "doc_id", "expected_severity", "grade", "toxic"
    )
