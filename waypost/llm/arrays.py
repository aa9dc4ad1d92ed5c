"""NumPy helpers for processing batches on executors. A batch of lists is stored as a flat array plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_SECOND)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from ``data``. Spans must be sorted and non-overlapping."""
    return b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the Rabin-Karp hash (a polynomial in ``base``, modulo 2**64) of each window of ``width`` symbols.

    Each window's hash combines the hashes of its two halves, so only O(log width) array passes are needed.
    """
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    if width == 1:
        return symbols.astype(np.uint64)
    if width % 2:
        return (
            rolling_hashes(symbols[:-1], width - 1, base) * np.uint64(base)
            + symbols[width - 1 :]
        )
    half_width = width // 2
    half_hashes = rolling_hashes(symbols, half_width, base)
    return (
        half_hashes[:-half_width] * np.uint64(pow(base, half_width, 1 << 64))
        + half_hashes[half_width:]
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, each word's dictionary index, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        as_bytes(encoded.dictionary),
        indices[non_empty],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, along with per-text offsets."""
    unique_words, indices, offsets = split_words(texts)
    return (
        np.fromiter(map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words))[
            indices
        ],
        offsets,
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
