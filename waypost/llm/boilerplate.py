"""Line-level deduplication: remove lines that appear on many sites, such as banners and licence notices.

Distinct sites per line are estimated with HyperLogLog sketches, which Spark merges across partitions, so a line on a
million sites costs one small sketch per partition. Exact counts are computed only for lines whose estimate is near
the threshold, and those have few sites. The texts are shuffled once, to join them with the line indices to remove.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from waypost.llm.documents import row_key, unwrap_rows, wrap_rows
from waypost.llm.steps import store, store_result

MIN_SITES = 8
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold fall back to an exact count.
SKETCH_MARGIN_STD_ERRORS = 6

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear under at least ``min_sites`` distinct values of ``site_col``.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and trimmed for comparison; blank lines are never
    removed. With ``keep_first``, each line is retained in the lowest ``doc_id`` that contains it, so text copied to
    many sites is not dropped from the corpus entirely.

    Null text stays null and has zero lines; empty text has one line. Null sites are not counted, but their documents
    are still cleaned. Duplicate rows and rows with null or duplicate ids are cleaned independently; a null id never
    counts as the first occurrence. Empty input produces an empty result.
    """
    spans = store_result(
        docs.sparkSession,
        "cuts",
        lambda: _find_lines_to_remove(docs, min_sites, site_col, keep_first),
    )
    joined = (
        wrap_rows(docs, key=row_key())
        .join(spans, "key", "left")
        .withColumn("lines", split("doc.text", "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "gone")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return unwrap_rows(
        joined,
        text=when(col("gone").isNull(), col("doc.text")).otherwise(cleaned_text),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed=coalesce(array_size("gone"), lit(0)).cast("long"),
    )


def _find_lines_to_remove(
    docs: DataFrame, min_sites: int, site_col: str, keep_first: bool
) -> DataFrame:
    """Return the line indices to remove (``gone``) for each row ``key`` that contains boilerplate."""
    indexed_lines = posexplode(split("text", "\n")).alias("place", "line")
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    lines = store(
        docs.select(
            row_key().alias("key"),
            when(docs[site_col].isNotNull(), xxhash64(site_col)).alias("site"),
            "text",
        )
        .select("key", "site", indexed_lines)
        .filter(trimmed_line != "")
        .withColumn("line", xxhash64(trimmed_line)),
        "lines",
    )
    to_remove = lines.join(
        store(find_frequent_lines(lines, min_sites), "boilerplate"), "line"
    )
    if keep_first:
        to_remove = to_remove.filter(
            col("key.doc_id").isNull() | (col("key.doc_id") > col("first_id"))
        )
    return to_remove.groupBy("key").agg(collect_set("place").alias("gone"))


def find_frequent_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` hash with at least ``min_sites`` distinct sites, and its lowest id as ``first_id``."""
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", SKETCH_BITS))
    margin = max(
        1.0, SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites
    )
    candidates = store(
        lines.groupBy("line")
        .agg(approx_site_count.alias("sites"), F.min("key.doc_id").alias("first_id"))
        .filter(col("sites") >= min_sites - margin),
        "line-spread",
    )
    near_threshold = col("sites") <= min_sites + margin
    exact_counts = (
        lines.join(candidates.filter(near_threshold), "line")
        .groupBy("line", "first_id")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        candidates.filter(~near_threshold)
        .unionByName(exact_counts.filter(col("sites") >= min_sites))
        .drop("sites")
    )
