"""Hashed n-gram features of whole texts, in a vector of fixed size."""

from __future__ import annotations

import numpy as np

SLOTS = 1 << 12


def ngram_counts(text: bytes, slots: int = SLOTS) -> np.ndarray:
    """How often each slot is hit by the text's three-byte sequences, case kept.

    ``slots`` is a power of two.  A text of fewer than three bytes has none.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(slots, np.int64)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - (slots.bit_length() - 1))
    return np.bincount(code.astype(np.int64), minlength=slots)
