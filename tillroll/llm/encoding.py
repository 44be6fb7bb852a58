"""Encode text as token ids using a `tokenizers` file."""

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenisation pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

# `tiktoken` is slow on very long words and fails on very long whitespace runs. Checking at this interval detects
# every run at least twice this long.
_LONG_RUN_CHARS = 1024
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_LONG_RUN_CHARS}}}|\s{{{_LONG_RUN_CHARS}}}")
_EMPTY_IDS = np.empty(0, np.uint32)


@cache
def load_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a text as token ids.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. Plain byte-level BPE
    tokenizers run on `tiktoken`, which produces the same ids from the same vocabulary five times faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ranks = _byte_level_ranks(json.loads(tokenizer.to_str()))
    fast_encoder = ranks and tiktoken.Encoding(
        "bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> np.ndarray:
        if not text:
            return _EMPTY_IDS
        if fast_encoder and not any(
            _LONG_RUN_PATTERN.match(text, offset)
            for offset in range(0, len(text), _LONG_RUN_CHARS)
        ):
            return np.array(fast_encoder.encode_ordinary(text), np.uint32)
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and [
            pre_tokenizer.get(option)
            for option in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if merged_tokens != sorted(set(merged_tokens), key=model["vocab"].get):
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(i): byte for i, byte in enumerate(non_printable, 256)
    }
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }
