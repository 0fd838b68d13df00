"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels
and benchmark tables. A stage processes the full output of the previous one, and all but the last
preserve the input columns. Null and empty texts pass through the first two stages and are
deduplicated to one document in the third, which is packed as a single end-of-sequence token.
Empty input produces empty output.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from gridseries import build_session
from gridseries.llm.boilerplate import remove_boilerplate
from gridseries.llm.decontamination import drop_contaminated
from gridseries.llm.packing import tokenize_and_split, pack_pieces
from gridseries.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, read_table
from gridseries.llm.runtime import checkpoint_to_parquet
from gridseries.llm.simhash import drop_near_duplicates
from gridseries.llm.toxicity import drop_toxic, fit_toxicity


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a severity model fitted on the labelled data in `sf_dir`."""
    model = fit_toxicity(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels"), "toxic"
    )
    return drop_toxic(docs, model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, keeping all rows and updating `n_chars` if text changes.

    Exact duplicates count as one page, so a heavily duplicated text reaches the next stage intact.
    """
    pages = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    cleaned = remove_boilerplate(pages, "source", distinct_pages=True)
    return cleaned.select(document.alias("cleaned")).select("cleaned.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id` per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def filter_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece, with its token `ids`, their checksum and sequence offset."""
    packed = pack_pieces(
        tokenize_and_split(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", filter_contaminated_documents),
    ("best_fit_packing", pack_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA OUTPUT")
    run_pipeline(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
