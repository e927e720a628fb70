"""Vectorised word splitting and hashing for batches of text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlake.llm.arrays import combine_hashes, mix, sliding_uint64, unpack_binary

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = combine_hashes(
            sizes.view(np.uint64),
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def pad_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the UTF-8 bytes and per-text offsets."""
    return unpack_binary(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), "", " ")
    )


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = pad_with_spaces(texts)
    whitespace_mask = is_whitespace(data)
    boundaries = np.flatnonzero(whitespace_mask[1:] != whitespace_mask[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
