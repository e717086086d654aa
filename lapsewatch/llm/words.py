"""Vectorised word tokenisation and shingling for batches of texts, using flat arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash


def _build_byte_mask(predicate) -> bytes:
    return bytes(predicate(bytes([value])) for value in range(256))


# Lookup tables for the two tokenisation modes: 1 marks a byte that is part of a word.
NOT_SPACE = _build_byte_mask(lambda byte: not byte.isspace())
ALPHANUMERIC = _build_byte_mask(lambda byte: byte.isalnum() or not byte.isascii())

# SplitMix64 constants: the increment and the two multipliers of the finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class Words:
    """A tokenised batch of UTF-8 texts, with words indexed consecutively across the batch.

    ``owner`` holds each word's text index, ``counts`` each text's word count and ``first`` each text's first word
    index. ``starts`` and ``ends`` (per word) and ``origins`` (per text) are byte offsets into ``data``.
    """

    def __init__(
        self, texts: Sequence[bytes], byte_mask: bytes = NOT_SPACE, lower: bool = False
    ):
        """Tokenise ``texts``. If ``lower`` is set, only ASCII letters are lowercased."""
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self.data.translate(byte_mask), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * indices)

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorised over 8-byte chunks. Long words fall back to xxHash."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        for offset in range(0, _LONG_WORD, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTES[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for index in np.flatnonzero(lengths > _LONG_WORD):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def shingle_hashes(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and a 64-bit hash of each shingle.

        A shingle is ``shingle_size`` consecutive words. A shorter text yields one shingle, unless it has no words.
        """
        start_indices, (hashes, *remaining_columns) = self._shingle_columns(
            self.hashes(), shingle_size
        )
        for column in remaining_columns:
            hashes = hashes * GOLDEN_GAMMA + column
        return start_indices, mix64(hashes)

    def shingle_ids(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's first word index and a collision-free id, shared only by identical shingles."""
        word_ids = dense_ids(self.take(np.arange(len(self.owner)))) + 1
        start_indices, (ids, *remaining_columns) = self._shingle_columns(
            word_ids, shingle_size
        )
        for column in remaining_columns:
            ids = dense_ids(ids * (len(word_ids) + 1) + column)
        return start_indices, ids

    def _shingle_columns(
        self, values: np.ndarray, shingle_size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return shingle start indices and one array of word values per position, zero-padded past a text's end."""
        word_indices = np.arange(len(self.owner))
        last_start = self.first[:-1] + np.maximum(self.counts - shingle_size, 0)
        start_indices = np.flatnonzero(word_indices <= last_start[self.owner])
        padded_indices = word_indices + self.owner * shingle_size
        padded = np.zeros(
            len(word_indices) + len(self.counts) * shingle_size, values.dtype
        )
        padded[padded_indices] = values
        padded_starts = padded_indices[start_indices]
        return start_indices, [
            padded[offset:][padded_starts] for offset in range(shingle_size)
        ]
