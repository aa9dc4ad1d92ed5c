"""Batch computation of shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017).

Each shingle generates a random permutation of the signature's slots, and a candidate value in ``[j, j + 1)`` for the
slot drawn at step ``j``. Each slot keeps its minimum. Since a shingle produces one candidate per step, the slots are
negatively correlated, which lowers the variance of the estimate. A set can stop early once every slot has a value,
because later candidates are always larger.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waypost.llm import arrays


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Texts are ASCII-lowercased first. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words, offsets = arrays.hash_words(pc.ascii_lower(texts))
    shingles = arrays.rolling_hashes(words, width)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_hashes[arrays.changes(sorted_hashes)])
        else:
            sets.append(arrays.rolling_hashes(words[start:end], max(end - start, 1)))
    return np.concatenate([words[:0], *sets]), arrays.lengths_to_offsets(
        [len(members) for members in sets]
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    """
    signatures = np.full((len(offsets) - 1, num_slots), np.inf)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    swaps = np.zeros((0, len(elements)), np.int16)
    for step in range(num_slots):
        if not len(elements):
            break
        fractions, swap_idx = random_draws(elements, step, num_slots)
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + _slots_at(swap_idx, swaps),
            step + fractions,
        )
        active_sets = set_ids[arrays.changes(set_ids)]
        has_empty_slot = np.zeros(len(signatures), bool)
        has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == np.inf
        active = np.flatnonzero(has_empty_slot[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        swaps = np.vstack([swaps, swap_idx]).take(active, axis=1)
    return signatures


def random_draws(
    elements: np.ndarray, step: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom fraction and Fisher-Yates swap index in ``[step, num_slots)`` for a step."""
    bits = arrays.mix64(
        elements + np.uint64((step + 1) * arrays.GOLDEN_GAMMA % (1 << 64))
    )
    swap_idx = (
        (bits >> np.uint64(32)) * np.uint64(num_slots - step) >> np.uint64(32)
    ).astype(np.int16) + np.int16(step)
    return bits.astype(np.uint32) / 2.0**32, swap_idx


def _slots_at(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the slot at the given position of each element's permutation by undoing its few earlier swaps."""
    slots = positions.copy()
    steps = np.arange(len(swaps))[:, None]
    swapped = np.flatnonzero((swaps == positions).any(axis=0))
    while len(swapped):
        last_swap_step = np.where(
            (swaps[:, swapped] == slots[swapped]) & (steps < slots[swapped]), steps, -1
        ).max(axis=0)
        swapped = swapped[last_swap_step >= 0]
        slots[swapped] = last_swap_step[last_swap_step >= 0]
    return slots


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band for each signature, hashed from the band's index and values."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = arrays.mix64(keys + row)
    return keys
