"""Byte-level BPE tokenization with a word cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewtrail.llm.batches import counts_to_offsets
from viewtrail.llm.words import SPACE, slice_hashes, concat_text_bytes

# Token ids are serialised as packed little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256


def vocabulary_path(path: str | None = None) -> str:
    """Return `path` if given, otherwise the path of the default vocabulary in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of `data` split at `offsets`."""
    buffers = [None, pa.py_buffer(np.int32(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Cache of token ids by word, capped at `max_bytes` regardless of word length.

    Words are looked up by hash and verified by text. Entries are never evicted, as frequent words appear early.
    """

    def __init__(self, max_bytes: int) -> None:
        self._limit = max_bytes
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        # Sorted hash-to-row index. The empty word is a sentinel with the maximum hash, keeping searches in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (self._words, self._ids, self._hashes, self._rows)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct `words`, calling `encode` on the cache misses."""
        data, offsets = concat_text_bytes(words, after="")
        hashes = slice_hashes(data, offsets[:-1], offsets[1:])
        rows = self._find(hashes)
        is_miss = pc.not_equal(self._words.take(rows), words)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(rows), is_miss, new_ids)
        self._add(hashes[np.asarray(is_miss)], new_words, new_ids)
        return ids

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or 0 if it is missing. Lookups are sorted for memory locality."""
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = np.where(
            self._hashes[positions] == hashes[order], self._rows[positions], 0
        )
        return rows

    def _add(self, hashes: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        order = np.argsort(hashes).astype(np.int32)
        if (
            len(words)
            and self.nbytes + sum(array.nbytes for array in (words, ids, hashes, order))
            <= self._limit
        ):
            positions = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, positions, hashes[order])
            self._rows = np.insert(self._rows, positions, len(self._words) + order)
            self._words, self._ids = pa.concat_arrays(
                [self._words, words]
            ), pa.concat_arrays([self._ids, ids])


class Encoder:
    """Encode texts using a `tokenizers` JSON file, without adding special tokens.

    The file is read on construction and sent to tasks as a string.

    Byte-level BPE never merges across the whitespace before a word, or between a letter and following punctuation.
    The text between two such boundaries can therefore be encoded independently and cached, using up to `cache_bytes`
    per process. Other tokenizer types fall back to encoding each text in full.
    """

    def __init__(
        self, path: str | None = None, cache_bytes: int = _CACHE_BYTES
    ) -> None:
        self._definition = Path(vocabulary_path(path)).read_text("utf-8")
        self._cache = WordCache(cache_bytes)
        config = json.loads(self._definition)
        self._special_leads = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        pre_tokenizer = [
            (config["pre_tokenizer"] or {}).get(name)
            for name in ("type", "add_prefix_space", "use_regex")
        ]
        is_byte_level = config["normalizer"] is None and pre_tokenizer == [
            "ByteLevel",
            False,
            True,
        ]
        self._by_word = is_byte_level and all(
            map(self._lies_in_one_word, config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each full text as binary. Null text is treated as empty."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text or ""), TOKEN_DTYPE).tobytes()
                for text in texts.to_pylist()
            ]
            return pa.array(encoded, pa.binary())
        data, text_starts = concat_text_bytes(texts, after="")
        is_boundary = self._word_bounds(data)
        # Reset the flag on each text's last byte, as it was computed from the first byte of the next text.
        is_boundary[text_starts - 1] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(binary_slices(data, boundaries).view(pa.string()))
        ids = self._cache.ids_of(words.dictionary, self._encode_words)
        ids_by_text = pa.ListArray.from_arrays(
            np.int32(np.searchsorted(boundaries, text_starts)), ids.take(words.indices)
        )
        # Growing the cache frees ever larger arrays, whose memory Arrow's allocator would otherwise retain.
        pa.default_memory_pool().release_unused()
        return pc.binary_join(ids_by_text, b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _word_bounds(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to `len(data)`, true where the text can be split without changing its ids."""
        current_byte, next_byte = data[:-1], data[1:]
        # Bytes that cannot start whitespace: ASCII above the space, and lead bytes other than C2, E1, E2 and E3.
        can_start_word = (
            (next_byte > SPACE)
            & (next_byte != 0xC2)
            & ((next_byte < 0xE1) | (next_byte > 0xE3))
        )
        # Whitespace before a special token is tokenized like trailing whitespace.
        for lead_byte in self._special_leads:
            can_start_word &= next_byte != lead_byte
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(current_byte)] = (
            (current_byte == SPACE) | (current_byte == ord("\n"))
        ) & can_start_word
        is_boundary[1:-1] |= (
            (current_byte >= ord("a"))
            & (current_byte <= ord("z"))
            & (next_byte >= ord("!"))
            & (next_byte <= ord("?"))
        )
        return is_boundary

    def _lies_in_one_word(self, token: dict) -> bool:
        """Return whether a special token is never split and matches regardless of the surrounding text."""
        content = token["content"]
        is_boundary = self._word_bounds(
            np.frombuffer(f"{content}a".encode(), np.uint8)
        )[1 : len(content)]
        return content.isascii() and not (
            is_boundary.any()
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )

    def _ids(self, text: str) -> list[int]:
        """Encode one text. `encode_batch_fast` skips offsets, and a batch of one uses only the task's own core."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word using token byte lengths."""
        data, offsets = concat_text_bytes(words, after="")
        # Start a new chunk at any word that could merge with the previous one.
        is_chunk_start = ~self._word_bounds(data)[offsets[:-1]] | (
            np.diff(offsets) == 1
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunk_ranges = pairwise([*offsets[:-1][is_chunk_start].tolist(), len(data)])
        encoded = (
            self._ids(data[start:end].tobytes().decode()) for start, end in chunk_ranges
        )
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE)
        return binary_slices(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * TOKEN_DTYPE.itemsize,
        )
