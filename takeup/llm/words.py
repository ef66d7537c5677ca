"""Split a batch of texts into lowercase words without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from takeup.llm.arrays import LOW_BYTE_MASKS, lengths_to_offsets, splitmix64
from takeup.llm.documents import WHITE_SPACE

_SPACE = ord(" ")
_WORD_BYTES = 8
_LONG_WORD_BYTES = 64


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to a-z."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
ASCII_PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, stored as byte ranges in a single buffer with a newline before each text."""

    raw: bytes
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes = WHITE_SPACE_TRANSLATION
    ) -> Words:
        """Split UTF-8 texts into words. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""
        raw = b"\n".join([b"", *texts, b" " * _WORD_BYTES])
        folded = np.frombuffer(raw.translate(translation_table), np.uint8)
        is_word_byte = folded != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            + 1
        )
        return cls(
            raw, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            self.folded.tobytes().translate(None, b" "),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.folded) - _WORD_BYTES + 1, "<u8", self.folded, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > _WORD_BYTES)
        for offset in range(_WORD_BYTES, _LONG_WORD_BYTES, _WORD_BYTES):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > _WORD_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.folded[self.starts[index] : self.ends[index]]
            )
        return hashes
