"""Remove boilerplate lines that appear on a large fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    array_sort,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gridseries.llm.batches import WHITESPACE
from gridseries.llm.findings import annotate_documents, without_positions
from gridseries.operators.skew import lookup_join

MAX_RATIO = 0.02
MIN_PAGES = 3


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    distinct_pages: bool = False,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all content.
    Lines are split on line feeds and trimmed for comparison; blank lines are always kept. A line
    counts once per page and every occurrence is removed, so a page may end up empty.

    Returns all rows and columns, plus `n_lines` and `n_removed`. Pages with a null host are grouped
    as one site. A null text counts as a page, has no lines and stays null. Duplicate rows count as
    separate pages, and a line exactly at `max_ratio` is kept.

    With `distinct_pages`, identical texts within a host count as one page in both the line and site
    counts. Use it before deduplication; otherwise a heavily duplicated page is classified entirely
    as boilerplate and every copy is emptied.
    """
    site = xxhash64(host).alias("site")
    content_hash = xxhash64(host, "text")
    lines = split("text", "\n")
    line_hashes = transform(lines, _line_hash)
    n_pages = count_distinct("content_hash") if distinct_pages else count("*")
    # Hash before exploding: in the same `select`, the full text would be rehashed for every line.
    hashed_pages = pages.select(
        "doc_id", content_hash.alias("content_hash"), site, "text"
    )

    frequent_lines = (
        hashed_pages.select(
            "site", "content_hash", explode(array_distinct(line_hashes)).alias("line")
        )
        .filter(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(n_pages.alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    site_page_counts = hashed_pages.groupBy("site").agg(n_pages.alias("site_pages"))
    boilerplate = (
        lookup_join(frequent_lines, site_page_counts, ["site"])
        .filter(col("pages") / col("site_pages") > max_ratio)
        .select("site", "line")
    )
    occurrences = hashed_pages.select(
        "doc_id",
        "content_hash",
        "site",
        posexplode(line_hashes).alias("position", "line"),
    )
    boilerplate_positions = (
        lookup_join(occurrences, boilerplate, ["site", "line"], "left_semi")
        .groupBy("doc_id", "content_hash")
        .agg(array_sort(collect_set("position")).alias("positions"))
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        cleaned_text = array_join(without_positions(lines, finding["positions"]), "\n")
        return {
            "text": when(finding.isNull(), col("text")).otherwise(cleaned_text),
            "n_lines": zeroifnull(array_size(lines)).cast("long"),
            "n_removed": zeroifnull(array_size(finding["positions"])).cast("long"),
        }

    return annotate_documents(
        pages, content_hash, boilerplate_positions, build_output_columns
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))
