"""Substring deduplication: remove word windows (n-grams) that also occur in an earlier document.

Each window gets two Rabin-Karp hashes: one selects its bucket and the other identifies it within the bucket. The bucket
count scales with the corpus while bucket size stays fixed, so the collision probability stays near 2**-46 at any scale.

Each batch emits one row of arrays per bucket, which halves the shuffle size. A window is sent to its bucket once per
batch, with its lowest document id. Occurrences in the batch's other documents are known duplicates and are bucketed by
document id instead, so a passage shared by most documents does not cause skew.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    flatten,
    inline,
    octet_length,
)

from waypost.llm import arrays
from waypost.llm.documents import unwrap_rows, wrap_rows
from waypost.llm.steps import limit_arrow_batch_size, store

WINDOW_WORDS = 13
BUCKET_TEXT_BYTES = 1 << 20
MIN_BUCKETS = 1024

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, sweeps: int = 2
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``spans``, the maximal removed intervals as half-open word positions. Words are
    split on ASCII whitespace and compared without normalization. Each word is removed with its trailing whitespace.

    Null texts and texts shorter than a window are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are neither modified nor matched against. Empty input returns an empty result.

    Buckets are processed in ``sweeps`` passes. Each pass rereads the texts and needs its share of the shuffle space.
    """
    if window < 1 or sweeps < 1:
        raise ValueError("window and sweeps must be positive")
    texts = (
        limit_arrow_batch_size(docs).select(col("doc_id").cast("long"), "text").dropna()
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, math.ceil(text_bytes / BUCKET_TEXT_BYTES))
    sweep_results = [
        store(
            _find_repeated_windows(texts, window, range(sweep, num_buckets, sweeps)),
            "repeats",
        )
        for sweep in range(sweeps)
    ]
    repeats = (
        reduce(DataFrame.union, sweep_results)
        .groupBy("key")
        .agg(flatten(collect_list("hashes")).alias("hashes"))
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return _remove_windows(texts, hashes, window)

    rows = wrap_rows(docs, key=col("doc_id").cast("long")).join(repeats, "key", "left")
    rows = rows.withColumn("cut", remove_windows_udf("doc.text", "hashes"))
    return unwrap_rows(
        rows, **{name: col("cut")[name] for name in rows.schema["cut"].dataType.names}
    )


def _find_repeated_windows(texts: DataFrame, window: int, buckets: range) -> DataFrame:
    """Return, per document id (``key``), the window ``hashes`` in ``buckets`` that also occur under a lower id."""
    schema = "bucket long, hash array<long>, doc_id array<long>, settled array<boolean>"
    return (
        texts.mapInArrow(
            partial(_bucket_windows, window=window, buckets=buckets), schema
        )
        .repartition("bucket")
        .select("bucket", inline(arrays_zip("hash", "doc_id", "settled")))
        .withColumn(
            "first_id", F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
        )
        .filter(col("settled") | (col("doc_id") > col("first_id")))
        .groupBy(col("doc_id").alias("key"))
        .agg(collect_list("hash").alias("hashes"))
    )


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = arrays.hash_words(batch["text"])
        counts = np.maximum(np.diff(offsets) - window + 1, 0)
        starts, doc_ids = arrays.concat_ranges(offsets[:-1], counts), np.repeat(
            batch["doc_id"].to_numpy(), counts
        )
        bucket_hashes = arrays.mix64(
            arrays.rolling_hashes(words, window, arrays.MIX_SECOND)[starts]
        )
        sweep_idx = np.flatnonzero(
            bucket_hashes % buckets.stop % buckets.step == buckets.start
        )
        sweep_idx = sweep_idx[
            np.lexsort((doc_ids[sweep_idx], bucket_hashes[sweep_idx]))
        ]
        hashes, bucket_hashes, doc_ids = (
            arrays.rolling_hashes(words, window)[starts[sweep_idx]],
            bucket_hashes[sweep_idx],
            doc_ids[sweep_idx],
        )

        is_duplicate = ~(arrays.changes(hashes) | arrays.changes(bucket_hashes))
        bucket_hashes[is_duplicate] = arrays.mix64(
            doc_ids[is_duplicate].view(np.uint64)
        )
        bucket_ids = (bucket_hashes % buckets.stop).astype(np.int64)
        output_idx = np.flatnonzero(~is_duplicate | arrays.changes(doc_ids))
        output_idx = output_idx[
            np.lexsort((doc_ids[output_idx], bucket_ids[output_idx]))
        ]
        bucket_starts = np.flatnonzero(arrays.changes(bucket_ids[output_idx]))
        bounds = np.append(bucket_starts, len(output_idx))
        list_columns = [
            arrays.list_array(values[output_idx], bounds)
            for values in (hashes.view(np.int64), doc_ids, is_duplicate)
        ]
        yield pa.record_batch(
            [bucket_ids[output_idx[bucket_starts]], *list_columns],
            ["bucket", "hash", "doc_id", "settled"],
        )


def _remove_windows(
    texts: pa.Array, repeated_hashes: pa.Array, window: int
) -> pa.StructArray:
    words, offsets = arrays.hash_words(texts)
    deduped = arrays.as_bytes(texts)
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    for row in pc.indices_nonzero(repeated_hashes.is_valid()).to_pylist():
        hashes = arrays.rolling_hashes(
            words[offsets[row] : offsets[row + 1]], window
        ).view(np.int64)
        match_idx = np.flatnonzero(
            np.isin(hashes, repeated_hashes[row].values.to_numpy())
        )
        starts, ends = arrays.merge_spans(match_idx, match_idx + window)
        byte_offsets = _word_offsets(deduped[row])
        deduped[row] = arrays.remove_spans(
            deduped[row], byte_offsets[starts], byte_offsets[ends]
        )
        n_removed[row], spans[row] = (ends - starts).sum(), list(
            zip(starts.tolist(), ends.tolist())
        )
    deduped = pc.if_else(
        texts.is_valid(), pa.array(deduped, pa.binary()).view(pa.string()), None
    )
    columns = [deduped, np.diff(offsets), n_removed, pa.array(spans, _SPANS_TYPE)]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "spans"]
    )


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
