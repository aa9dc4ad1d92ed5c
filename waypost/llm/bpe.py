"""Byte-pair encoding (BPE) and decoding of full texts using a compiled :class:`TokenAutomaton`.

Token ids are packed into one binary value per text as little-endian uint32. Training data loaders memory-map this
format, and Spark can slice and hash it without unpacking. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import Split

from waypost.llm.arrays import as_bytes, list_array, lengths_to_offsets, split_words
from waypost.llm.memory import release_memory
from waypost.llm.steps import limit_arrow_batch_size
from waypost.llm.token_automaton import MergeRule, TokenAutomaton

ID_BYTES = 4

# Each task caches token ids for the first short chunks it sees, which tend to include the most frequent ones.
MAX_CACHED_CHUNKS = 340_000
MAX_CACHED_CHUNK_LENGTH = 24

# End-of-word marker. It is outside the byte range, so it cannot collide with input text.
WORD_END = 256

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Normalizers and pre-tokenizers that a vocabulary file must specify. With these, whitespace only delimits words.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 is stable across Unicode versions, so it is split directly. Other text falls back to the tokenizers library.
_LATIN_1 = "".join(map(chr, range(256)))
_CHAR_CLASS_PATTERN = re.compile(r"\\p\{.\}|\\s")
_SPLIT_LATIN_1 = re.compile(
    _CHAR_CLASS_PATTERN.sub(
        lambda match: "".join(regex.findall(match[0], _LATIN_1)), SPLIT_PATTERN
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """A compiled vocabulary. Its size depends on the vocabulary file, not the data, so it ships in the task closure.

    Special tokens are passed to the automaton with a leading space, which distinguishes them from regular words.
    """

    automaton: TokenAutomaton
    labels: pa.Array
    special: re.Pattern
    special_or_foreign: re.Pattern
    normalizer: Normalizer
    splitter: Split

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Compile a ``tokenizers`` JSON file. Only lowercase byte-level BPE with an end-of-word suffix is accepted."""
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        symbols = {
            token_id: (*f" {content}".encode(), WORD_END)
            for content, token_id in special_ids.items()
        }
        for byte, symbol in enumerate(BYTE_SYMBOLS):
            symbols |= {ids[symbol]: (byte,), ids[symbol + suffix]: (byte, WORD_END)}
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )

        special_pattern = (
            "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            TokenAutomaton.compile(
                symbols, [MergeRule(ids[a], ids[b], ids[a + b]) for a, b in merge_pairs]
            ),
            pa.array(
                map(
                    tokenizer.id_to_token, range(max((ids | special_ids).values()) + 1)
                ),
                pa.string(),
            ),
            re.compile(f"({special_pattern})"),
            re.compile(rf"{special_pattern}|[^\x00-\xff]"),
            tokenizer.normalizer,
            Split(Regex(SPLIT_PATTERN), "removed", invert=True),
        )

    def encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each whitespace-delimited chunk."""
        words = pa.array(list(map(self._words, chunks)), pa.list_(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        offsets = lengths_to_offsets(
            pc.binary_length(dict_encoded.dictionary).to_numpy()
        )
        data = np.frombuffer(
            b"".join(as_bytes(dict_encoded.dictionary)), np.uint8
        ).astype(np.int16)
        ids, offsets = self.automaton.encode(
            np.insert(data, offsets[1:], WORD_END), offsets + np.arange(len(offsets))
        )

        ids_per_word = list_array(ids, offsets).take(dict_encoded.indices)
        packed_ids = ids_per_word.flatten().to_numpy().astype("<u4").tobytes()
        byte_offsets = (
            ids_per_word.offsets.to_numpy()[words.offsets.to_numpy()].astype(int)
            * ID_BYTES
        )
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _words(self, chunk: bytes) -> list[str]:
        text = chunk.decode(errors="replace")
        if not self.special_or_foreign.search(text):
            return _SPLIT_LATIN_1.findall(text.lower())
        words = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                words.append(f" {part}")
            else:
                words += [
                    word
                    for word, _ in self.splitter.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                ]
        return words


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` and add the packed ids as ``token_ids``.

    Null, empty or blank text produces no ids. Special tokens in the text map to their own ids; none are inserted.
    Rows are encoded independently, so duplicates are preserved and empty input produces an empty result.
    """

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[bytes, bytes] = {}
        for texts in batches:
            release_memory()
            chunks, indices, offsets = split_words(texts)
            encoded = pa.array(
                _encode_with_cache(vocabulary, chunks, cache), pa.binary()
            )
            yield pc.binary_join(list_array(encoded.take(indices), offsets), b"")

    return limit_arrow_batch_size(docs).withColumn("token_ids", encode_batches("text"))


def decode(tokenized_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the space-separated token strings for ``token_ids``, including end-of-word suffixes.

    Out-of-vocabulary ids are skipped. Null or empty ``token_ids`` decode to an empty string.
    """
    labels = vocabulary.labels
    vocab_mask = np.append(labels.is_valid().to_numpy(zero_copy_only=False), False)

    @arrow_udf("string")
    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        rows = as_bytes(packed_ids)
        ids = np.frombuffer(b"".join(rows), "<u4")
        in_vocab = vocab_mask.take(ids, mode="clip")
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets([len(row) // ID_BYTES for row in rows])
        ]
        return pc.binary_join(list_array(labels.take(ids[in_vocab]), offsets), " ")

    return limit_arrow_batch_size(tokenized_docs).withColumn(
        "decoded", decode_batch("token_ids")
    )


def _encode_with_cache(
    vocabulary: Vocabulary, chunks: list[bytes], cache: dict[bytes, bytes]
) -> list[bytes]:
    encoded = list(map(cache.get, chunks))
    miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
    for i, ids in zip(
        miss_indices, vocabulary.encode_chunks([chunks[i] for i in miss_indices])
    ):
        encoded[i] = ids
        if len(cache) < MAX_CACHED_CHUNKS and len(chunks[i]) <= MAX_CACHED_CHUNK_LENGTH:
            cache[chunks[i]] = ids
    return encoded


def _check_supported(spec: dict) -> None:
    model, added = spec["model"], spec["added_tokens"]
    requirements = {
        "BPE with word ends": model["type"] == "BPE"
        and model.get("end_of_word_suffix"),
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "NFC and lower case": (spec["normalizer"] or {}).get("normalizers")
        == NORMALIZERS,
        "byte-level words without white space": (spec["pre_tokenizer"] or {}).get(
            "pretokenizers"
        )
        == PRE_TOKENIZERS,
        "no decoder": spec["decoder"] is None,
        "literal special tokens": not any(
            token["single_word"]
            or token["normalized"]
            or regex.search(r"\s", token["content"])
            for token in added
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The vocabulary must use {', '.join(unmet)}")
