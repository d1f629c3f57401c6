"""Organisation-to-security name similarity.

The score is the character-block similarity of two names: M is the total size
of the matching blocks found by taking the longest common substring (earliest
in the first name, then earliest in the second), then recursing on the parts
to its left and to its right.  With T the sum of both lengths in code points
the score is 200*M/T rounded half up, computed in integers as
(400*M + T) // (2*T), and 0 when either name is empty.  Comparison is
case-sensitive and the argument order matters.

``difflib.SequenceMatcher`` with no junk function computes exactly these
blocks for names shorter than 200 characters; longer names fall back to an
exact dynamic-programming search so the popularity heuristic never applies.

Pruning bounds used by the fuzzy join (threshold t >= 1, c = 2t - 1):
a pair can reach t only when (400 - c) * shorter >= c * longer, and its
edit distance is at most (200 - c) * T // 200.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np

WORD = 64  # characters of a name that one machine word holds
LETTERS = 128  # characters are told apart by their code modulo this number


def matched_chars(a: str, b: str) -> int:
    """Total size of the matching blocks of a against b."""
    return sum(block.size for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())


def name_score(a: str | None, b: str | None) -> int | None:
    """Similarity of a to b from 0 to 100; None when either is None."""
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if not a or not b:
        return 0
    m = matched_chars(a, b)
    return (400 * m + total) // (2 * total)


def length_feasible(threshold: int, shorter: int, longer: int) -> bool:
    """Whether names of these lengths can still reach ``threshold``."""
    c = 2 * threshold - 1
    return (400 - c) * shorter >= c * longer


def edit_bound(threshold: int, total_length: int) -> int:
    """Largest edit distance a pair of total length ``total_length`` can have and still reach ``threshold``."""
    c = 2 * threshold - 1
    return (200 - c) * total_length // 200


class NameBlock:
    """Names, each with a symbol, prepared for finding the best match of another name without scoring them all.

    The matched blocks of two names form a common subsequence.  The length of
    the longest one is found for all names of the block together, one bit a
    character, and bounds their scores from above.  Names are then scored from
    the highest bound down until no bound reaches the best score.  Characters
    that fall together, and long names cut into words, can only raise a bound.
    """

    def __init__(self, names: list[str], symbols: list[str]):
        self.names, self.symbols = names, symbols
        self.lengths = np.array([len(name) for name in names], np.int64)
        words = np.maximum(-(-self.lengths // WORD), 1)
        self.starts = np.cumsum(words) - words
        letters = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32) % LETTERS
        places = np.arange(len(letters)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.where = np.zeros((LETTERS, int(words.sum())), np.uint64)
        bits = np.left_shift(np.uint64(1), (places % WORD).astype(np.uint64))
        np.bitwise_or.at(self.where, (letters, np.repeat(self.starts, self.lengths) + places // WORD), bits)

    def bounds(self, name: str) -> np.ndarray:
        """For each name of the block, a score that ``name`` cannot exceed with it."""
        unmatched = np.full(self.where.shape[1], np.iinfo(np.uint64).max, np.uint64)
        for letter in name:
            met = unmatched & self.where[ord(letter) % LETTERS]
            unmatched = (unmatched + met) | (unmatched - met)
        common = np.add.reduceat(np.bitwise_count(~unmatched).astype(np.int64), self.starts)
        total = self.lengths + len(name)
        return (400 * common + total) // np.maximum(2 * total, 1) * (common > 0)

    def best(self, name: str) -> tuple[int, str]:
        """The highest score that ``name`` has with a name of the block, and the greatest symbol that has it."""
        bounds = self.bounds(name)
        best = (0, "")
        for i in np.argsort(-bounds, kind="stable"):
            if bounds[i] < max(best[0], 1):
                break
            best = max(best, (name_score(name, self.names[i]), self.symbols[i]))
        return best if best[0] else (0, max(self.symbols))
