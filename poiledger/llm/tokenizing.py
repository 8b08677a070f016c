"""Encode texts with a ``tokenizers`` file, caching results so each distinct word is tokenized only once.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the splits. A text can
therefore be split at any guaranteed regex boundary, and the concatenated ids of its pieces equal those of the text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from poiledger.llm.arrays import list_array, counts_to_offsets, raw_bytes

# Per-task cache size limit. The most recently added pieces are evicted first, as they tend to be the rarest.
KNOWN_PIECES_BYTES = 16 * 2**20
PIECES_PER_CALL = 512

_BLANKS, _STOPS = b" \n", b".,"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\xc2\x80\x81\x9a\xa0"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder`` (default: ``TOKENIZER_DIR``). Only the submitting machine reads it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerSpec:
    #: Contents of a ``tokenizers`` JSON file.
    definition: str
    #: End-of-document token id, appended to each document.
    end_id: int
    #: Whether special tokens that appear literally in the input are encoded as ordinary text.
    special_tokens_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, special_tokens_as_text: bool = False
    ) -> TokenizerSpec:
        return cls(
            Path(path).read_text(encoding="utf-8"), end_id, special_tokens_as_text
        )

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Encoder:
    """Caching encoder whose ids match ``tokenizers`` exactly. Texts are encoded whole if splitting is unsafe."""

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, special_tokens_as_text: bool = False
    ):
        self._tokenizer, self._end_id = tokenizer, end_id
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._may_cut = _supports_splitting(self._tokenizer)
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids followed by the end-of-document id. Nulls are treated as empty."""
        data, text_starts = raw_bytes(texts)
        is_split = (
            _safe_split_mask(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        ids = self._look_up(pieces)
        offsets = counts_to_offsets(ids.value_lengths().to_numpy())[
            np.searchsorted(splits, text_starts)
        ]
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id)
        return list_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        cached = pa.concat_arrays([self._pieces, misses])
        cached_ids = pa.concat_arrays(
            [self._ids, self._ask_library(misses.to_pylist())]
        )
        n_retained = (
            len(cached)
            * KNOWN_PIECES_BYTES
            // max(cached.nbytes + cached_ids.nbytes, KNOWN_PIECES_BYTES)
        )
        self._pieces, self._ids = cached[:n_retained], cached_ids[:n_retained]
        return cached_ids.take(cache_indices).take(dict_encoded.indices)

    def _ask_library(self, pieces: list[str]) -> pa.ListArray:
        ids, counts = [], [np.zeros(0, int)]
        for batch in batched(pieces, PIECES_PER_CALL if self._may_cut else 1):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            counts_to_offsets(np.concatenate(counts)),
        )


def _supports_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            map(_crosses_split_points, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _crosses_split_points(token: AddedToken) -> bool:
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return is_context_sensitive or not set(token.content.encode()).isdisjoint(
        _BLANKS + _STOPS
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points, with one entry per byte plus one for the end.

    A split is safe at a space or newline after non-whitespace, or at a period or comma after a lowercase letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(_matches_any_byte(data[2:], _BLANKS)) + 2
    previous = data[spaces - 1]
    is_split[spaces] = (previous > ord(" ")) & (
        (previous < 0x80) | ~_matches_any_byte(data[spaces - 2], _MULTIBYTE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero(_matches_any_byte(data[1:], _STOPS)) + 1
    is_split[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return is_split


def _matches_any_byte(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])
