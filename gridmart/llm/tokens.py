"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from gridmart.llm.batches import lengths_to_offsets, concat_ranges, flatten_bytes

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Batch encoder that produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses a path that is several times faster than that call. Tokens never cross the boundary before
    a word's leading space, so each distinct word in a batch is encoded once, by ``tiktoken`` with the same vocabulary.
    Other tokenizer types, and texts that contain an added token, fall back to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._library = None
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._merger = None
        if ranks := _byte_level_ranks(config):
            self._merger = tiktoken.Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token IDs as a uint32 array. Null is treated as an empty string."""
        data, offsets = flatten_bytes(texts)
        raw_texts = [
            data[start:end].tobytes() for start, end in pairwise(offsets.tolist())
        ]
        if not self._merger or not len(data):
            return [self._by_library(text) for text in raw_texts]
        texts_with_ids = zip(raw_texts, self._by_word(data, offsets))
        return [
            (
                self._by_library(text)
                if any(token in text for token in self._added)
                else ids
            )
            for text, ids in texts_with_ids
        ]

    def _by_library(self, text: bytes) -> np.ndarray:
        self._library = self._library or Tokenizer.from_str(self._definition)
        return np.array(
            self._library.encode(text.decode(), add_special_tokens=False).ids, np.uint32
        )

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        is_non_space = np.arange(256) > 0x20
        is_non_space[_WHITESPACE_LEAD_BYTES] = False
        space_idx = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx[is_non_space[data[space_idx + 1]]]] = is_boundary[
            offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()

        # Encode the distinct words as one string, splitting only before words not starting with a space + non-space.
        dict_bytes, dict_offsets = flatten_bytes(words.dictionary)
        second_bytes = dict_bytes.take(dict_offsets[:-1] + 1, mode="clip")
        can_concat = (
            (dict_bytes[dict_offsets[:-1]] == 0x20)
            & (np.diff(dict_offsets) > 1)
            & is_non_space[second_bytes]
        )
        runs = pairwise([0, *dict_offsets[:-1][~can_concat].tolist(), len(dict_bytes)])
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(dict_bytes[start:end].tobytes().decode())
                for start, end in runs
            ]
        )

        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), dict_offsets
        )
        codes = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[codes]
        return np.split(
            ids[concat_ranges(token_offsets[codes], token_counts)],
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, offsets[1:-1])
            ],
        )


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless the tokenizer is plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    unsupported_options = "normalizer truncation padding add_prefix_space dropout continuing_subword_prefix end_of_word_suffix"
    if any(
        section.get(name)
        for section in (config, pre_tokenizer, model)
        for name in unsupported_options.split()
    ):
        return None

    # In the vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }
