"""Batched byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boothlog.llm.arrays import from_byte_buffers, offsets_from_lengths, to_byte_buffers

_WORDS_PER_RUN = 128
_RUNS_PER_CALL = 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def read_byte_level_definition(path: str | Path) -> str:
    """Read a tokenizer's JSON and validate that ``ByteLevelEncoder`` can reproduce it exactly."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ByteLevelEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE pre-tokenizes text into words before merging bytes, so text can be split at any
    guaranteed word boundary, and identical words get identical ids. Deduplicating the words makes
    encoding several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as an int32 array. Null texts are treated as empty."""
        # Splitting could break an added token, so the rare texts containing one are encoded whole.
        skip_split = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            skip_split |= np.array(
                pc.match_substring(texts, token.content).fill_null(False)
            )
        data, offsets = to_byte_buffers(
            pc.if_else(skip_split, "", texts) if skip_split.any() else texts
        )
        split_points = _find_safe_split_points(data, offsets)
        words = from_byte_buffers(data, split_points).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary)
        word_indices = words.indices
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(split_points, offsets).tolist())
        ):
            if skip_split[row]:
                encoding = self._tokenizer.encode(
                    texts[row].as_py(), add_special_tokens=False
                )
                yield np.array(encoding.ids, np.int32)
            else:
                yield ids_by_word.take(word_indices[start:end]).flatten().to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then regroup the token ids by word using byte offsets."""
        data, offsets = to_byte_buffers(words)
        is_run_boundary = ~_leading_space_mask(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        is_run_boundary[1:-1] |= np.diff(offsets)[1:] == 1
        runs = from_byte_buffers(data, offsets[is_run_boundary]).view(pa.large_string())
        id_batches = [np.zeros(0, np.int32)]
        for start in range(0, len(runs), _RUNS_PER_CALL):
            batch = runs[start : start + _RUNS_PER_CALL].to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        id_offsets = np.searchsorted(
            offsets_from_lengths(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets, ids)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which splitting does not change the tokenization.

    These fall between texts, before a word's leading space, and between an ASCII letter and a
    following ASCII non-letter.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = _leading_space_mask(data)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _leading_space_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that cannot start a whitespace character.

    The mask has one extra entry for the end offset.
    """
    byte_values = np.arange(256)
    is_non_whitespace = (byte_values > 0x20) & ~np.isin(
        byte_values, _WHITESPACE_LEAD_BYTES
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == 0x20) & is_non_whitespace[data[1:]]
    return mask
