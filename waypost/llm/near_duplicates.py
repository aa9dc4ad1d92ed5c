"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets collapse into one node, so exact duplicates add no comparisons. Nodes whose
signatures match in a band share a bucket. Instead of generating all pairs in a bucket, each member is first compared
with the bucket's representative, which connects a group of any size with one comparison per member. If nodes connected
through buckets still span several components, an exact prefix filter finds the few candidate pairs that could merge
them. This ensures that every edge that could change the result is verified.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from waypost.llm import arrays
from waypost.llm.documents import row_key, unwrap_rows, wrap_rows
from waypost.llm.memory import release_memory
from waypost.llm.prefix_filter import pairs_across_groups
from waypost.llm.steps import (
    limit_arrow_batch_size,
    store,
    store_with_count,
    store_lookup,
    store_result,
)
from waypost.llm.superminhash import band_keys, shingle_sets, compute_signatures
from waypost.llm.union_find import components
from waypost.operators.ranking import first_per_group

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# The LSH false-negative rate is 1 in 80,000 for a pair at similarity 0.8, and 1 in 100 million at 0.85.
BANDS = 48
BAND_SLOTS = 7


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    bands: int = BANDS,
    band_slots: int = BAND_SLOTS,
) -> DataFrame:
    """Group documents into connected components, linking pairs with shingle Jaccard similarity >= ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in the component) and ``kept`` (true where ``doc_id``
    equals ``component_id``). A lower threshold requires more or narrower bands.

    Null, empty or blank text has no shingles and forms a singleton component. Text shorter than ``shingle_words`` words
    is one shingle. Each row is treated as a document: duplicate rows get identical results, and different texts with
    the same id are grouped independently. ``component_id`` is null only if every member's id is null. Empty input
    produces an empty result.
    """
    grouped = _with_components(docs, shingle_words, threshold, bands, band_slots)
    return unwrap_rows(
        grouped, **{name: col(name) for name in ("n_shingles", "component_id", "kept")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    bands: int = BANDS,
    band_slots: int = BAND_SLOTS,
) -> DataFrame:
    """Return the unmodified rows that :func:`group_near_duplicates` marks ``kept``, deduplicated by id and text."""
    retained = _with_components(
        docs, shingle_words, threshold, bands, band_slots
    ).filter("kept")
    return unwrap_rows(
        first_per_group(retained, ["key"], [xxhash64(col("doc").cast("string"))])
    )


def _with_components(
    docs: DataFrame, shingle_words: int, threshold: float, bands: int, band_slots: int
) -> DataFrame:
    if (
        not 0 < threshold <= 1
        or min(shingle_words, bands, band_slots) < 1
        or bands * band_slots >= 2**15
    ):
        raise ValueError(
            "threshold must be within (0, 1], the sizes positive and the signature under 32,768 slots"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = limit_arrow_batch_size(docs).select(row_key().alias("key"), "text")
    sketches = _compute_sketches(texts, shingle_words, bands, band_slots)
    groups = store_result(
        docs.sparkSession,
        "groups",
        lambda: _find_components(texts, sketches, shingle_words, ratio),
    )
    joined = wrap_rows(docs, key=row_key()).join(groups, "key", "left")
    component_id = coalesce("component_id", "key.doc_id")
    is_canonical = component_id.eqNullSafe(col("key.doc_id"))
    return joined.fillna(0, ["n_shingles"]).withColumns(
        {"component_id": component_id, "kept": is_canonical}
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each distinct row ``key`` that has shingles."""
    sketches = store(sketches, "sketches").filter("n_shingles > 0")
    members = _shared_bucket_members(sketches)
    shingles = _rebuild_shingle_sets(texts, sketches, members, shingle_words)

    pairs = _pair_with_representatives(members)
    edges = store(_verify_pairs(pairs, shingles, threshold), "links")
    roots = components(edges)
    cross_pairs = pairs_across_groups(
        _find_unresolved_clusters(pairs, roots).join(shingles, "node"), threshold
    )
    cross_edges, n_cross_edges = store_with_count(
        _verify_pairs(cross_pairs, shingles, threshold), "links"
    )
    if n_cross_edges:
        roots = components(edges.union(cross_edges))

    grouped = store(
        _with_root(sketches.select("key", "node", "n_shingles").distinct(), roots),
        "grouped",
    )
    component_ids = store(
        grouped.groupBy("root").agg(F.min("key.doc_id").alias("component_id")),
        "group-names",
    )
    return grouped.join(component_ids, "root").select(
        "key", "n_shingles", "component_id"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    """Compute each row's ``node`` (a hash of its full shingle set), ``n_shingles`` and LSH ``buckets``."""

    @arrow_udf("node long, n_shingles long, buckets array<long>")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        release_memory()
        shingles, offsets = shingle_sets(batch, shingle_words)
        node_ids = np.array(
            [
                xxh3_64_intdigest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            np.uint64,
        )
        bucket_keys = band_keys(
            compute_signatures(shingles, offsets, bands * band_slots), bands
        )
        buckets = arrays.list_array(
            bucket_keys.ravel().view(np.int64), np.arange(len(offsets)) * bands
        )
        columns = [node_ids.view(np.int64), np.diff(offsets), buckets]
        return pa.StructArray.from_arrays(columns, ["node", "n_shingles", "buckets"])

    return texts.select("key", sketch_batch("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for the members of every bucket with more than one node."""
    nodes = store(sketches.select("node", "buckets").dropDuplicates(["node"]), "nodes")
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    return store(members.join(shared_buckets, "bucket"), "members")


def _rebuild_shingle_sets(
    texts: DataFrame, sketches: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` for each node in a shared bucket, using one of the node's texts."""

    @arrow_udf("array<long>")
    def shingle_batch(batch: pa.Array) -> pa.Array:
        release_memory()
        hashes, offsets = shingle_sets(batch, shingle_words)
        return arrays.list_array(hashes.view(np.int64), offsets)

    node_keys = (
        sketches.groupBy("node")
        .agg(F.min("key").alias("key"))
        .join(members, "node", "semi")
    )
    node_texts = texts.join(store_lookup(node_keys, "holders"), "key").dropDuplicates(
        ["node"]
    )
    return store(
        node_texts.select("node", shingle_batch("text").alias("shingles")), "sets"
    )


def _pair_with_representatives(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's representative: the node whose buckets have the largest total size."""
    total_sizes = members.groupBy("node").agg(F.sum("size").alias("company"))
    representative = F.max(struct("company", "node"))["node"].alias("other")
    pivots = store(
        members.join(total_sizes, "node").groupBy("bucket").agg(representative),
        "pivots",
    )
    return store(
        members.join(pivots, "bucket")
        .filter("node != other")
        .select("node", "other")
        .distinct(),
        "pairs",
    )


def _find_unresolved_clusters(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of each candidate ``cluster`` spanning several verified components, with the ``largest`` one."""
    nodes = store(
        _with_root(components(pairs).withColumnRenamed("root", "cluster"), roots),
        "clusters",
    )
    largest_components = (
        nodes.groupBy("cluster", "root")
        .count()
        .groupBy("cluster")
        .agg(
            when(count("*") > 1, F.max(struct("count", "root"))["root"]).alias(
                "largest"
            )
        )
    )
    return nodes.join(store(largest_components.dropna(), "split-clusters"), "cluster")


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity is at least ``threshold``."""
    joined = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    is_similar = (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return joined.filter(is_similar).select("node", "other")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
