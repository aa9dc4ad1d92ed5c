"""Suffix-array deduplication: remove every long byte string that occurs more than once in the corpus.

Duplicate substrings are adjacent in suffix order, and only suffixes with a common prefix need to be sorted together,
so the suffix array is built in independent shards:

1. The *anchor* of a suffix is the minimizer (lowest-hash half-length substring) of its first ``min_bytes`` bytes.
   Suffixes that share that prefix have the same anchor. Consecutive suffixes with the same anchor form a *segment*.
2. An anchor that occurs only once in the corpus cannot be part of a repeat. The remaining segments are deduplicated
   into *variants* with an occurrence count, so a text with a billion copies is sorted once.
3. The variants are partitioned by anchor, and each shard is suffix-sorted using prefix-free parsing.
4. The repeated spans of each variant are joined back to all its segments and removed from the texts.

To handle skew, a hot anchor whose variants do not fit in a shard is split into individual suffixes keyed by prefix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from waypost.llm import arrays
from waypost.llm.documents import bind_once, row_key, unwrap_rows, wrap_rows
from waypost.llm.memory import release_memory
from waypost.llm.prefix_free import suffix_order
from waypost.llm.steps import (
    limit_arrow_batch_size,
    store,
    store_with_count,
    store_result,
)

MIN_BYTES = 200
SEGMENT_SUFFIXES = 1024
SHARD_BYTES = 1 << 18
HOT_ANCHOR_BYTES = SHARD_BYTES
COMPARED_BYTES = 1 << 20

_VARIANT_KEY = ["anchor", "content"]
_SEGMENTS_SCHEMA = "key struct<doc_id: long, text_hash: long>, start int, length int, anchor long, content long, hits int"
_VARIANT_SPANS_SCHEMA = "anchor long, content long, span_start long, span_end long"
_RESULT_SCHEMA = (
    "kept binary, n_removed long, spans array<struct<start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_anchor_bytes: int = HOT_ANCHOR_BYTES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` UTF-8 bytes long and occurs more than once.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, half-open) and ``kept``, the remaining bytes.
    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. A span may start or end inside a character; ``whole_characters`` expands such spans to
    character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate rows count as
    repeats of each other. Empty input returns an empty result. ``hot_anchor_bytes``, the maximum number of bytes sorted
    per anchor, only affects the query plan.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = limit_arrow_batch_size(docs).select(
        row_key().alias("key"), col("text").cast("binary").alias("data")
    )
    spans = store_result(
        docs.sparkSession,
        "spans",
        lambda: _find_repeated_spans(texts, min_bytes, hot_anchor_bytes),
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(batch: pa.Array, repeated_spans: pa.Array) -> pa.Array:
        release_memory()
        return _remove_repeated_spans(batch, repeated_spans, whole_characters)

    rows = (
        wrap_rows(docs, key=row_key())
        .join(spans, "key", "left")
        .withColumn("cut", remove_spans_udf("doc.text", "spans"))
    )
    n_bytes = coalesce(octet_length("doc.text"), lit(0)).cast("long")
    return unwrap_rows(
        rows,
        n_bytes=n_bytes,
        **{name: col("cut")[name] for name in ("n_removed", "spans", "kept")},
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, hot_anchor_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` for each row ``key`` that has any. Spans may overlap."""
    segments = store_result(
        texts.sparkSession,
        "shared-segments",
        lambda: _find_shared_segments(texts, min_bytes),
    )
    span = struct(
        *(
            (col("start") + col(f"span_{bound}")).alias(bound)
            for bound in ("start", "end")
        )
    )
    spans = segments.join(
        _find_variant_spans(texts, segments, min_bytes, hot_anchor_bytes), _VARIANT_KEY
    )
    return spans.groupBy("key").agg(collect_set(span).alias("spans"))


def _find_shared_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segments = store(
        texts.mapInArrow(
            partial(_split_into_segments, min_bytes=min_bytes), _SEGMENTS_SCHEMA
        ),
        "segments",
    )
    shared_anchors = store(
        segments.groupBy("anchor").agg(F.sum("hits").alias("hits")).filter("hits > 1"),
        "anchors",
    )
    return segments.drop("hits").join(shared_anchors, "anchor", "semi")


def _find_variant_spans(
    texts: DataFrame, segments: DataFrame, min_bytes: int, hot_anchor_bytes: int
) -> DataFrame:
    """Deduplicate segments into variants and return the repeated spans within each variant."""
    locations = segments.groupBy(*_VARIANT_KEY).agg(
        count("*").alias("copies"),
        F.min(struct("key", "start", "length")).alias("place"),
    )
    slices_by_doc = locations.groupBy("place.key").agg(
        collect_list(
            struct(*_VARIANT_KEY, "copies", "place.start", "place.length")
        ).alias("wanted")
    )

    def extract_slices(data: Column) -> Column:
        return transform(
            "wanted",
            lambda x: x.withField("data", substring(data, x["start"] + 1, x["length"])),
        )

    source_docs = texts.join(store(slices_by_doc, "wanted"), "key").dropDuplicates(
        ["key"]
    )
    variants = store(
        source_docs.select(inline(bind_once(col("data"), extract_slices))).drop(
            "start"
        ),
        "variants",
    )

    anchor_sizes = variants.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    hot_anchors, num_hot = store_with_count(
        anchor_sizes.filter(col("bytes") > hot_anchor_bytes), "crowded-anchors"
    )
    spans = (
        (variants.join(hot_anchors, "anchor", "anti") if num_hot else variants)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_by_shard, min_bytes=min_bytes), _VARIANT_SPANS_SCHEMA
        )
    )
    if num_hot:
        spans = spans.union(
            _find_hot_anchor_spans(
                variants.join(hot_anchors, "anchor", "semi"), min_bytes
            )
        )
    return store(spans, "variant-spans")


def _find_hot_anchor_spans(variants: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated spans for hot anchors by grouping suffixes on their first ``min_bytes`` bytes.

    This replaces the suffix sort with a count, which Spark can pre-aggregate before the shuffle.
    """
    starts = sequence(lit(1), col("length") - min_bytes + 1)
    prefix_hashes = transform(
        starts, lambda start: xxhash64(substring("data", start, min_bytes))
    )
    suffixes = store(
        variants.select(
            *_VARIANT_KEY, "copies", posexplode(prefix_hashes).alias("start", "head")
        ),
        "suffixes",
    )
    repeated_prefixes = (
        suffixes.groupBy("anchor", "head")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    matches = suffixes.join(
        store(repeated_prefixes, "heads"), ["anchor", "head"], "semi"
    )
    # Merge consecutive suffixes into one span, since each span fans out to every copy of its variant.
    run_id = col("start") - row_number().over(
        Window.partitionBy(*_VARIANT_KEY).orderBy("start")
    )
    spans = (
        matches.withColumn("run", run_id)
        .groupBy(*_VARIANT_KEY, "run")
        .agg(F.min("start"), F.max("start") + min_bytes)
    )
    return spans.drop("run")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        release_memory()
        for rows, chunk_starts, chunks in _iter_overlapping_chunks(
            arrays.as_bytes(batch["data"]), min_bytes
        ):
            corpus, offsets = b"".join(chunks), arrays.lengths_to_offsets(
                [len(chunk) for chunk in chunks]
            )
            starts, lengths, anchors, anchor_counts = _compute_segments(
                corpus, offsets, min_bytes
            )
            chunk_idx = np.searchsorted(offsets, starts, side="right") - 1
            content_hashes = [
                xxh3_64_intdigest(corpus[i : i + n])
                for i, n in zip(starts.tolist(), lengths.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(np.take(rows, chunk_idx)),
                    "start": (
                        starts - offsets[chunk_idx] + np.take(chunk_starts, chunk_idx)
                    ).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "content": np.array(content_hashes, np.uint64).view(np.int64),
                    "hits": anchor_counts.astype(np.int32),
                }
            )


def _iter_overlapping_chunks(
    texts: list[bytes], min_bytes: int
) -> Iterator[tuple[tuple, ...]]:
    """Yield the row indices, start offsets and bytes of text chunks, in batches of about ``SHARD_BYTES``.

    Chunks overlap so that no substring of ``min_bytes`` bytes is missed at a chunk boundary.
    """
    pending, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - min_bytes + 1, SHARD_BYTES):
            pending.append(
                (row, start, chunk := text[start : start + SHARD_BYTES + min_bytes - 1])
            )
            if (size := size + len(chunk)) >= SHARD_BYTES:
                yield tuple(zip(*pending))
                pending, size = [], 0
    if pending:
        yield tuple(zip(*pending))


def _compute_segments(
    corpus: bytes, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length and anchor, and the number of times the anchor occurs in it."""
    anchor_bytes = (min_bytes + 1) // 2
    num_candidates = min_bytes - anchor_bytes + 1
    hashes = arrays.rolling_hashes(np.frombuffer(corpus, np.uint8), anchor_bytes)
    min_hashes, window_size = hashes, 1
    while window_size < num_candidates:
        step = min(window_size, num_candidates - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step

    is_run_start = arrays.changes(min_hashes)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    last_starts = (
        offsets[np.searchsorted(offsets, run_starts, side="right")] - min_bytes
    )
    run_ends = np.minimum(np.append(run_starts[1:], len(min_hashes)), last_starts + 1)
    num_segments = np.maximum(-((run_starts - run_ends) // SEGMENT_SUFFIXES), 0)
    starts = (
        np.repeat(run_starts, num_segments)
        + arrays.concat_ranges(np.zeros_like(num_segments), num_segments)
        * SEGMENT_SUFFIXES
    )
    num_suffixes = np.minimum(
        np.repeat(run_ends, num_segments) - starts, SEGMENT_SUFFIXES
    )

    anchors = min_hashes[starts]
    num_hashes = num_suffixes + num_candidates - 1
    is_anchor = hashes[arrays.concat_ranges(starts, num_hashes)] == np.repeat(
        anchors, num_hashes
    )
    return (
        starts,
        num_suffixes + min_bytes - 1,
        anchors,
        np.add.reduceat(
            is_anchor, arrays.lengths_to_offsets(num_hashes)[:-1], dtype=int
        ),
    )


def _find_repeats_by_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted variants into shards at anchor boundaries and find the repeats in each shard."""
    pending = None
    for batch in batches:
        release_memory()
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchor_starts = np.flatnonzero(arrays.changes(pending["anchor"].to_numpy()))
        bounds = anchor_starts[
            arrays.changes(
                arrays.lengths_to_offsets(pending["length"].to_numpy())[anchor_starts]
                // SHARD_BYTES
            )
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield _find_shard_repeats(pending[start:end], min_bytes)
        pending = pending[bounds[-1] :]
    if pending is not None:
        yield _find_shard_repeats(pending, min_bytes)


def _find_shard_repeats(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    # Include variants with multiple copies twice so they match themselves. This does not grow the parsing dictionary.
    texts = arrays.as_bytes(shard["data"])
    texts += [
        texts[row] for row in np.flatnonzero(shard["copies"].to_numpy() > 1).tolist()
    ]
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    suffix_array = suffix_order(
        texts, arrays.concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    )

    prefixes = sliding_window_view(
        np.frombuffer(b"".join(texts), np.uint8), min_bytes
    ).view(f"V{min_bytes}")[:, 0]
    is_repeated = np.zeros(offsets[-1], bool)
    block_size = max(1, COMPARED_BYTES // min_bytes)
    for block_start in range(0, len(suffix_array), block_size):
        block = suffix_array[block_start : block_start + block_size + 1]
        block_prefixes = prefixes[block]
        match_idx = np.flatnonzero(block_prefixes[1:] == block_prefixes[:-1])
        is_repeated[block[match_idx]] = is_repeated[block[match_idx + 1]] = True

    # Leave a one-byte gap between variants so that spans from adjacent variants are not merged.
    positions = np.flatnonzero(is_repeated[: offsets[len(shard)]])
    positions += np.searchsorted(offsets, positions, side="right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_spans(positions, positions + min_bytes)
    rows = np.searchsorted(padded_offsets, starts, side="right") - 1
    columns = [
        *shard.select(_VARIANT_KEY).take(rows).columns,
        starts - padded_offsets[rows],
        ends - padded_offsets[rows],
    ]
    return pa.record_batch(columns, [*_VARIANT_KEY, "span_start", "span_end"])


def _remove_repeated_spans(
    texts: pa.Array, repeated_spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    deduped = arrays.as_bytes(texts)
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    for row in pc.indices_nonzero(repeated_spans.is_valid()).to_pylist():
        starts, ends = (
            bounds.to_numpy() for bounds in repeated_spans[row].values.flatten()
        )
        if whole_characters:
            char_bounds = np.flatnonzero(
                np.frombuffer(deduped[row] + b" ", np.uint8) & 0xC0 != 0x80
            )
            starts = char_bounds[np.searchsorted(char_bounds, starts, side="right") - 1]
            ends = char_bounds[np.searchsorted(char_bounds, ends)]
        starts, ends = arrays.merge_spans(starts, ends)
        deduped[row] = arrays.remove_spans(deduped[row], starts, ends)
        n_removed[row], spans[row] = (ends - starts).sum(), list(
            zip(starts.tolist(), ends.tolist())
        )
    columns = [pa.array(deduped, pa.binary()), n_removed, pa.array(spans, _SPANS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "spans"])
