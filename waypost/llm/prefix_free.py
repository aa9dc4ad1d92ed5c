"""Suffix sorting for repetitive texts using prefix-free parsing (Boucher, Gagie, Kuhnle and Manzini, 2018).

A trigger is a short window whose rolling hash is a multiple of ``SPACING``. A phrase runs from one trigger to the end
of the next, so no phrase suffix longer than a trigger is a proper prefix of another. Corpus suffixes can therefore be
sorted by their first phrase suffix, ranked by the dictionary's suffix array, with ties broken by the following phrases,
ranked by the parse's suffix array. Repeated text is sorted only once.
"""

from collections.abc import Sequence

import numpy as np

from waypost.llm import arrays

TRIGGER_BYTES = 4
SPACING = 32


def suffix_order(
    texts: Sequence[bytes], positions: np.ndarray, spacing: int = SPACING
) -> np.ndarray:
    """Sort ``positions`` in the concatenated texts by the suffix starting at each. Suffixes end at text boundaries."""
    if not len(positions):
        return positions
    corpus = b"".join(texts)
    starts, ends, is_last = _parse_phrases(
        corpus,
        arrays.lengths_to_offsets([len(text) for text in texts if text]),
        spacing,
    )
    dictionary: dict[bytes, int] = {}
    phrases = (corpus[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    parse = np.array(
        [dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases]
    )
    entry_offsets = arrays.lengths_to_offsets([len(phrase) for phrase in dictionary])

    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), entry_offsets
    )
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_offsets[parse]],
        np.append(0, np.flatnonzero(is_last) + 1),
    )
    next_ranks = np.where(is_last, 0, np.roll(parse_ranks, -1) + 1)

    phrase_indices = np.searchsorted(starts, positions, side="right") - 1
    leading_ranks = dictionary_ranks[
        entry_offsets[parse[phrase_indices]] + positions - starts[phrase_indices]
    ]
    return positions[
        np.argsort(leading_ranks * (len(parse) + 1) + next_ranks[phrase_indices])
    ]


def _parse_phrases(
    corpus: bytes, offsets: np.ndarray, spacing: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's start and end offsets, and whether it is the last phrase in its text."""
    hashes = arrays.rolling_hashes(
        np.frombuffer(corpus, np.uint8), TRIGGER_BYTES
    ) * np.uint64(arrays.GOLDEN_GAMMA)
    triggers = np.flatnonzero(
        (hashes >> np.uint64(32)).astype(np.uint32) % spacing == 0
    )
    triggers = triggers[
        triggers + TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    ]
    starts = np.union1d(offsets[:-1], triggers)
    next_starts = np.append(starts[1:], len(corpus))
    is_last = np.isin(next_starts, offsets)
    return starts, np.where(is_last, next_starts, next_starts + TRIGGER_BYTES), is_last


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the inverse suffix array of multiple strings by prefix doubling. Equal suffixes share their lowest rank."""
    num_symbols = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(num_symbols)
    keys, prefix_len = _pack_leading_symbols(symbols, suffix_lengths)
    ranks = np.empty(num_symbols, np.int64)
    tied = sorted_positions = np.arange(num_symbols)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = np.flatnonzero(arrays.changes(keys[order]))
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(sorted_positions[group_starts], group_sizes)
        is_unresolved = np.repeat(
            (group_sizes > 1) & (suffix_lengths[tied[group_starts]] >= prefix_len),
            group_sizes,
        )
        tied = tied[is_unresolved]
        sorted_positions = sorted_positions[is_unresolved]
        next_ranks = np.where(
            suffix_lengths[tied] > prefix_len,
            ranks.take(tied + prefix_len, mode="clip") + 1,
            0,
        )
        keys = ranks[tied] * (num_symbols + 1) + next_ranks
        prefix_len = 2 * prefix_len
    return ranks


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Bit-pack each suffix's leading symbols into an int64 sort key. Return the keys and the symbol count per key."""
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_len = 63 // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for i in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[i : i + len(symbols)]
    excess_bits = symbol_bits * np.maximum(prefix_len - suffix_lengths, 0)
    return keys >> excess_bits << excess_bits, prefix_len
