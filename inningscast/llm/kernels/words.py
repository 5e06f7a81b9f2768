"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from inningscast.llm.kernels.arrays import mix_hash, concat_ranges, slices_by_weight

CHUNK_BYTES = 2**20
_ROW_BYTES = 256
_VECTOR_WORD_BYTES = 32


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices of whole rows to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slices_by_weight(sizes + _ROW_BYTES, CHUNK_BYTES)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class TokenizedTexts:
    """A batch of texts concatenated into one buffer and tokenized on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``offsets[t]``, is followed by
    one newline, and has ``counts[t]`` words starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b"\n".join([*texts, b" " * 8])
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 0x20) | (byte_values - np.uint8(0x09) <= 0x0D - 0x09)
        word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Typical-length words are read eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash(lengths.astype(np.uint64))
        for offset in range(0, _VECTOR_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            excess_bits = (8 * np.maximum(offset + 8 - lengths[active], 0)).astype(
                np.uint64
            )
            chunk = uint64_view[self.starts[active] + offset] << excess_bits
            hashes[active] = mix_hash(hashes[active] + chunk)
        for i in np.flatnonzero(lengths > _VECTOR_WORD_BYTES):
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset in that text and hash per ``width``-word n-gram."""
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix_hash(hashes[:-step]) + hashes[step:]
            current_width += step
        counts = np.maximum(self.counts - width + 1, 0)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        ngram_starts = concat_ranges(self.firsts, counts)
        return (
            text_ids,
            ngram_starts - self.firsts[text_ids],
            mix_hash(hashes[ngram_starts]),
        )
