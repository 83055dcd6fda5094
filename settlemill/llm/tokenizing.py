"""Batch tokenization using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from settlemill.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
)
from settlemill.llm.words import iter_text_chunks

# Lookup table of UTF-8 bytes that can only start a non-whitespace Unicode character.
_STARTS_VISIBLE_CHAR = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

_PIECES_PER_CALL = 256
_BYTES_PER_CALL = 1 << 18


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Batch encoder that matches ``tokenizers`` output, without added special tokens, padding or truncation.

    A byte-level tokenizer with the standard split regex always has a token boundary before a space that precedes a
    non-whitespace character. Texts are split at those boundaries and each distinct piece is encoded once, which is
    several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = None
        if _splits_at_spaces(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _word_start_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        token_ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those that start a word and splitting the result by token byte length."""
        data, offsets = to_bytes_and_offsets(pieces)
        is_run_start = ~_word_start_mask(data, offsets)[offsets]
        is_run_start[::_PIECES_PER_CALL] = True
        token_ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_run_start]).cast(pa.string())
        )
        return to_list_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [np.zeros(0, np.uint32)]
        token_counts = []
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            token_ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            token_counts += map(len, encodings)
        return np.concatenate(token_ids), sizes_to_offsets(
            np.array(token_counts, np.int64)
        )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag spaces followed by a visible character in the same text, with one entry per byte plus the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _STARTS_VISIBLE_CHAR[data[1:]]
    is_word_start[offsets - 1] = False
    return is_word_start


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
