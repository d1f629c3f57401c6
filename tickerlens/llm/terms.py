"""Terms of texts: runs of ASCII letters, digits and all other Unicode characters, A to Z in lower case."""

from __future__ import annotations

import numpy as np

from tickerlens.llm.shingles import word_hashes


TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _term_bytes() -> np.ndarray:
    """What each UTF-8 byte counts as: itself, its lower case, or the blank between terms."""
    kept = np.full(256, 0x20, np.uint8)
    for first, last, shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
        kept[first : last + 1] = np.arange(first, last + 1) + shift
    return kept


TERM_BYTES = _term_bytes()


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of all texts, and the texts' offsets in terms."""
    hashes, bounds, _ = word_hashes(TERM_BYTES[data], offsets)
    return hashes, bounds


class Vocabulary:
    """A set of term hashes, numbered in ascending order, that looks up whole batches."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.possible = np.zeros(1 << 16, bool)
        self.possible[self.hashes >> np.uint64(48)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1 where the vocabulary lacks it."""
        found = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.possible[hashes >> np.uint64(48)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self) - 1)
            found[maybe] = np.where(self.hashes[place] == hashes[maybe], place, -1)
        return found
