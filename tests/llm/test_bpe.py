"""Test the token automaton against sequential BPE merges, and text encoding against the tokenizers library."""

import itertools
import os
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
)
from waypost.llm import bpe
from waypost.llm.arrays import list_array, lengths_to_offsets
from waypost.llm.token_automaton import MergeRule, TokenAutomaton

# Synthetic cases: special tokens, contractions, case folding, combining marks, unusual whitespace and non-Latin scripts.
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>y",
    "It's THEY'LL 'tis ''s 3.14 ½ µ ß",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁ",
    "a\u00a0b\u0085c\u2003d\x1ce\x00f\u00adg\u200bh",
    "日本語のテキスト 😀👍🏽 한글",
    "ab" * 3000 + " " + "!" * 5000,
]


def apply_merges_in_order(word: list[int], merges: list[MergeRule]) -> list[int]:
    for left, right, merged in merges:
        result = []
        for token in word:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    labels = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = (rng.randrange(len(labels)) for _ in range(2))
        if (label := labels[left] + labels[right]) not in labels and len(label) <= 6:
            merges.append(MergeRule(left, right, len(labels)))
            labels.append(label)
    automaton = TokenAutomaton.compile({0: (0,), 1: (1,)}, merges)
    words = [
        list(word)
        for length in range(1, 11)
        for word in itertools.product((0, 1), repeat=length)
    ]
    actual = list_array(
        *automaton.encode(
            np.concatenate(words), lengths_to_offsets([len(word) for word in words])
        )
    )
    assert actual.to_pylist() == [apply_merges_in_order(word, merges) for word in words]


def test_rejects_invalid_merges_words_and_vocabulary_files():
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton.compile({0: (0,)}, [MergeRule(1, 0, 2), MergeRule(0, 0, 1)])
    with pytest.raises(ValueError, match="cannot spell"):
        TokenAutomaton.compile({0: (0,)}, []).encode(np.array([0, 1]), np.array([0, 2]))
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def encode_to_ids(vocabulary: bpe.Vocabulary, text: str) -> list[int]:
    packed = b"".join(vocabulary.encode_chunks(text.encode().split()))
    return [token for (token,) in struct.iter_unpack("<I", packed)]


@settings(max_examples=300, deadline=None)
@given(text=st.text())
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, tokenizer, text):
    assert (
        encode_to_ids(vocabulary, text)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_latin_characters_in_context_match_reference_tokenizer(vocabulary, tokenizer):
    text = " ".join(f"a{c}b 1{c}2 !{c}? '{c} {c}{c}" for c in map(chr, range(0x250)))
    assert (
        encode_to_ids(vocabulary, text)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encode_and_decode_match_reference_tokenizer(spark, rng, vocabulary, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(rng, 80) for _ in range(20))]),
        *edge_case_rows(rng),
    ]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                struct.pack(f"<{len(ids)}I", *ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    result = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_and_check(result, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )


def test_decode_handles_nulls_unknown_ids_and_empty_input(spark, vocabulary):
    tokens_df = spark.createDataFrame(
        [(None,), (struct.pack("<3I", 0, 4_000_000_000, 1),)], "token_ids binary"
    )
    assert [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        "",
        '! "',
    ]
    assert (
        collect_and_check(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary),
            "decoded",
        )
        == []
    )
