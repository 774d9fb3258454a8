"""Vectorized word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.hashing import PrefixHashes

# Lookup tables indexed by byte value.
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Words as ordered byte ranges of ``data``, each with the index of its source text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return PrefixHashes(self.data).of(self.starts, self.stops)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them. Null texts produce no tokens."""
    content, offsets = _concatenate_texts(texts)
    return _find_word_spans(
        np.frombuffer(content, np.uint8),
        np.frombuffer(content.translate(_NON_SPACE_TABLE), bool),
        offsets,
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation. Null texts produce no tokens."""
    content, offsets = _concatenate_texts(pc.utf8_lower(texts))
    data = np.frombuffer(content, np.uint8)
    word_mask = np.frombuffer(content.translate(_WORD_BYTE_TABLE), bool).copy()
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data | 1) == 0xE3)
    word_mask[symbol_starts[:, None] + np.arange(2)] = False
    word_mask[punct_starts[data[punct_starts + 1] == 0x80, None] + np.arange(3)] = False
    return _find_word_spans(data, word_mask, offsets)


def _concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each. Return the bytes and the start offsets plus the final end offset."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets_buffer, content = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(padded) + 1)
    return content[: offsets[-1]].to_pybytes(), offsets


def _find_word_spans(
    data: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
) -> Words:
    starts, stops = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, starts, stops, np.repeat(np.arange(len(counts)), counts), counts)
