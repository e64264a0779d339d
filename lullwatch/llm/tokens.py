"""Encode texts to token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lullwatch.llm.arrays import (
    byte_lookup_table,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WHITE_SPACE_END_BYTES = byte_lookup_table(
    bytes(chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace())
)
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31 - 1
# tiktoken is quadratic in the length of a single word, so longer words fall back to the original tokenizer.
_MAX_FAST_PATH_WORD_LENGTH = 1000


class Encoder:
    """Batch encoder that matches the tokenizer with ``add_special_tokens=False`` and no truncation or padding.

    In a plain byte-level BPE, a token never spans a word and the following space. The fast path splits
    texts at those boundaries and encodes each distinct word once per batch, using tiktoken with the
    file's vocabulary. This is several times faster. All other tokenizers encode the full texts.
    """

    def __init__(self, path: str | None = None) -> None:
        """Load the tokenizer from ``path``, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.by_word = _is_plain_byte_level(json.loads(self.definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets for ``texts``, which must be valid UTF-8."""
        if not self.by_word:
            ids, lengths = self._encode_whole(texts)
            return ids, lengths_to_offsets(lengths)
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_WHITE_SPACE_END_BYTES[data[:-1]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, starts, lengths = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        return (
            ids[concat_ranges(starts[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices])[np.searchsorted(bounds, offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, and each word's start offset and length within it."""
        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(words), _MAX_FAST_PATH_WORD_LENGTH),
            pc.match_substring(words, _SEPARATOR),
        )
        joined = _SEPARATOR.join(
            [*pc.if_else(needs_fallback, "", words).to_numpy(zero_copy_only=False), ""]
        )
        ids = self._ranks.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths
        fallback_mask = needs_fallback.to_numpy(zero_copy_only=False)
        fallback_ids, lengths[fallback_mask] = self._encode_whole(
            words.filter(needs_fallback)
        )
        starts[fallback_mask] = (
            len(ids) + lengths_to_offsets(lengths[fallback_mask])[:-1]
        )
        return np.concatenate([ids, fallback_ids]), starts, lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.array([token for ids in encoded for token in ids], ID_TYPE), [
            len(ids) for ids in encoded
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> tiktoken.Encoding:
        config = json.loads(self.definition)
        non_printable_bytes = [
            value for value in range(256) if value not in _PRINTABLE_BYTES
        ]
        to_latin1 = {
            256 + index: value for index, value in enumerate(non_printable_bytes)
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = [
            (token, rank)
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        ]
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                token.translate(to_latin1).encode("latin-1"): rank
                for token, rank in regular_tokens
            },
            special_tokens=special_tokens | {_SEPARATOR: _SEPARATOR_ID},
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE with unmodified input and token IDs in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    unsupported += [" " in token["content"] for token in config["added_tokens"]]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or any(unsupported)
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))
