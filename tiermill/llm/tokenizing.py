"""Encode batches of texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from tiermill.llm.batches import iter_chunk_slices

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_BYTES = 1 << 20
_WORDS_PER_CALL = 200
_END_OF_WORD_SUFFIX = "</w>"
# A tokenizer pipeline that ignores case and whitespace, and encodes each run of letters separately.
_PER_WORD_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin, Greek and Cyrillic letters that this pipeline keeps in one run. U+0130 is excluded because
# its lowercase form ends in a combining mark.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded only
    once, which is several times faster. Otherwise the texts are passed to the tokenizer unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._word_ends = None
        if _supports_per_word_encoding(spec):
            vocabulary = spec["model"]["vocab"].items()
            self._word_ends = [
                token_id
                for token, token_id in vocabulary
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
            # Lowercased plain words need neither the normalizer nor the split regex.
            self._word_tokenizer = Tokenizer(self._tokenizer.model)
            self._word_tokenizer.pre_tokenizer = Sequence(
                [
                    CharDelimiterSplit(" "),
                    ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._word_ends is None:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        words = words.values.dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids = self._encode_parts(parts.dictionary).take(parts.indices)
        ids = _concat_lists_by_bounds(ids, np.arange(0, len(ids) + 1, 2))
        return _concat_lists_by_bounds(ids.take(words.indices), bounds)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_chunk_slices(texts, _ENCODED_BYTES):
            encoded.append(
                pa.array(
                    _encode_texts(self._tokenizer, texts[chunk].to_pylist()),
                    _TOKEN_IDS_TYPE,
                )
            )
        return pa.concat_arrays(encoded)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode each part, batching plain words and splitting their ids at end-of-word tokens."""
        is_plain = pc.match_substring_regex(parts, _PLAIN_WORD)
        words = pc.utf8_lower(parts.filter(is_plain))
        ids = [np.zeros(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_text = " ".join(words[start : start + _WORDS_PER_CALL].to_pylist())
            ids.append(
                np.array(_encode_texts(self._word_tokenizer, [batch_text])[0], np.int32)
            )
        ids = np.concatenate(ids)
        bounds = np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        fallback_ids = self._encode_each(parts.filter(pc.invert(is_plain)))
        combined_ids = pa.concat_arrays(
            [fallback_ids, pa.ListArray.from_arrays(bounds, ids)]
        )
        return combined_ids.take(pc.rank(is_plain, tiebreaker="first").to_numpy() - 1)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _supports_per_word_encoding(spec: dict) -> bool:
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    return (
        all(spec[step] == expected for step, expected in _PER_WORD_PIPELINE.items())
        and spec["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _split_trailing_punctuation(items: pa.Array) -> pa.Array:
    """Split each item into two parts: an ASCII-lowercased plain word and its trailing punctuation.

    An item that is not of this form yields an empty string followed by the unchanged item.
    """
    trimmed = pc.ascii_rtrim(items, string.punctuation)
    is_plain = pc.match_substring_regex(trimmed, _PLAIN_WORD)
    items = pc.if_else(is_plain, pc.ascii_lower(items), items)
    word_bytes = pc.if_else(is_plain, pc.binary_length(trimmed), 0).to_numpy()
    _, item_offsets, data = items.buffers()
    part_offsets = np.repeat(np.frombuffer(item_offsets, np.int32, len(items) + 1), 2)[
        :-1
    ]
    part_offsets[1::2] += word_bytes
    return pa.StringArray.from_buffers(2 * len(items), pa.py_buffer(part_offsets), data)


def _concat_lists_by_bounds(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
