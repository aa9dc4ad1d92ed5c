"""A deterministic automaton over tokens that accepts exactly the sequences that byte-pair encoding can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from one state with a self-loop for every base symbol. Each merge ``left right -> merged`` then makes two changes:

* a ``merged`` transition is added alongside every ``left right`` path;
* the ``left`` transitions are redirected to a copy of their target state that has no ``right`` transition.

All transitions with the same label lead to the same state, so two tables suffice: the target of each label, and the
labels that each state disallows. A state that disallows a token also disallows every token later built on it, and
:func:`_number_labels` maps each such subtree to a contiguous column range. This keeps the table for a large vocabulary
to megabytes rather than gigabytes.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

START = 0
NONE = -1

# A label is a sequence of symbols, which are integers below ALPHABET.
Label = tuple[int, ...]
ALPHABET = 257


class MergeRule(NamedTuple):
    """A BPE merge rule, expressed as token ids."""

    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition tables, indexed by token id.

    ``gaps`` holds the sorted bounds of the column ranges for which a state has no transition. Each state is identified
    by the row offset added to its columns in ``gaps``. A transition exists if an even number of bounds are less than or
    equal to ``state + column``.
    """

    columns: np.ndarray
    targets: np.ndarray
    gaps: np.ndarray
    trie: LabelTrie

    @classmethod
    def compile(
        cls, symbols: Mapping[int, Label], merges: Sequence[MergeRule]
    ) -> TokenAutomaton:
        """Build the automaton by applying ``merges``, in priority order, to the base tokens in ``symbols``.

        Raises ``ValueError`` unless each merge creates a new token from existing ones, as BPE training does.
        """
        labels = dict(symbols)
        for left, right, merged in merges:
            if merged in labels or left not in labels or right not in labels:
                raise ValueError(
                    f"The merge into token {merged} does not make a new token from earlier ones"
                )
            labels[merged] = labels[left] + labels[right]
        columns, subtree_ends = _number_labels(list(symbols), merges)

        targets = dict.fromkeys(symbols, START)
        gaps = [array("I")]
        for left, right, merged in merges:
            if (
                left in targets
                and right in targets
                and not bisect_right(gaps[targets[left]], columns[right]) % 2
            ):
                targets[merged] = targets[right]
                gaps.append(
                    _with_gap(gaps[targets[left]], columns[right], subtree_ends[right])
                )
                targets[left] = len(gaps) - 1
            subtree_ends[left] = columns[merged]

        row_offsets = {
            state: i * len(columns)
            for i, state in enumerate(sorted({START, *targets.values()}))
        }
        tokens = range(max(labels) + 1)
        return cls(
            np.array([columns.get(token, 0) for token in tokens]),
            np.array([row_offsets[targets.get(token, START)] for token in tokens]),
            np.concatenate(
                [
                    np.array(gaps[state], np.int64) + offset
                    for state, offset in row_offsets.items()
                ]
            ),
            LabelTrie.of({token: labels[token] for token in targets}),
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a batch of non-empty words and return the token ids and per-word offsets.

        The search is vectorized across words. Each tries the longest matching label first and backtracks when no
        candidates remain. Only one path matches each prefix, so no position is entered twice and the search takes
        linear time.
        """
        pos, ends = offsets[:-1], offsets[1:]
        candidates = self.trie.longest_labels(symbols, np.repeat(ends, ends - pos))
        selected, backpointers, states = (
            np.full(len(symbols), value) for value in (NONE, NONE, START)
        )
        while len(pos):
            tokens = candidates[pos]
            candidates[pos] = self.trie.next_shorter[tokens]
            bounds_before = np.searchsorted(
                self.gaps, states[pos] + self.columns[tokens], side="right"
            )
            has_transition = (tokens != NONE) & (bounds_before & 1 == 0)
            selected[pos] = np.where(has_transition, tokens, NONE)

            next_pos = np.where(
                tokens == NONE,
                backpointers[pos],
                pos + has_transition * self.trie.lengths[tokens],
            )
            if next_pos.min() == NONE:
                raise ValueError("The vocabulary cannot spell a word")
            is_active = next_pos < ends
            advanced = np.flatnonzero(has_transition & is_active)
            backpointers[next_pos[advanced]], states[next_pos[advanced]] = (
                pos[advanced],
                self.targets[tokens[advanced]],
            )
            pos, ends = next_pos[is_active], ends[is_active]
        starts = np.flatnonzero(selected != NONE)
        return selected[starts], np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class LabelTrie:
    """Trie for prefix matching of token labels. A node's id is its index in ``edges`` plus one."""

    edges: pd.Index
    longest_within: np.ndarray
    next_shorter: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, labels: Mapping[int, Label]) -> LabelTrie:
        nodes, longest_within = {}, [NONE]
        next_shorter = np.full(max(labels) + 1, NONE)
        lengths = np.zeros(max(labels) + 1, int)
        for token, label in sorted(labels.items(), key=lambda item: len(item[1])):
            node = 0
            for symbol in label:
                parent = node
                node = nodes.setdefault(node * ALPHABET + symbol, len(nodes) + 1)
                if node == len(longest_within):
                    longest_within.append(longest_within[parent])
            next_shorter[token], longest_within[node], lengths[token] = (
                longest_within[node],
                token,
                len(label),
            )
        return cls(
            pd.Index(list(nodes)), np.array(longest_within), next_shorter, lengths
        )

    def longest_labels(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the longest matching token at each position, without extending past that position's end offset."""
        deepest_nodes = np.zeros(len(symbols), int)
        starts = np.arange(len(symbols))
        nodes = 0
        depth = 0
        while len(starts):
            nodes = (
                self.edges.get_indexer(
                    nodes * ALPHABET + symbols[starts + depth].astype(int)
                )
                + 1
            )
            match_idx = np.flatnonzero(nodes)
            depth = depth + 1
            starts = starts[match_idx]
            nodes = nodes[match_idx]
            deepest_nodes[starts] = nodes
            is_active = starts + depth < ends[starts]
            starts = starts[is_active]
            nodes = nodes[is_active]
        return self.longest_within[deepest_nodes]


def _number_labels(
    base_tokens: list[int], merges: Sequence[MergeRule]
) -> tuple[dict[int, int], dict[int, int]]:
    """Assign columns in preorder: each token is followed by the tokens that extend it to the right, latest merge first.

    Returns each token's column and the exclusive end column of its subtree.
    """
    extensions = defaultdict(list)
    for merge in merges:
        extensions[merge.left].append(merge.merged)
    columns, stack = {}, list(base_tokens)
    while stack:
        token = stack.pop()
        columns[token] = len(columns)
        stack += extensions[token]
    subtree_ends = {}
    for token in reversed(columns):
        subtree_ends[token] = (
            subtree_ends[extensions[token][0]]
            if extensions[token]
            else columns[token] + 1
        )
    return columns, subtree_ends


def _with_gap(bounds: array, start: int, end: int) -> array:
    """Return a copy of the sorted range ``bounds`` with ``[start, end)`` merged in."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, end)
    new_bounds = [bound for bound, idx in ((start, low), (end, high)) if idx % 2 == 0]
    return bounds[:low] + array("I", new_bounds) + bounds[high:]
