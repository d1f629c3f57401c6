"""Dictionary entity tagging of article text.

The scan is leftmost-longest on word boundaries: at each position the longest
dictionary entry equal to the text there, whose neighbouring characters are
not Unicode letters or decimal digits, is taken and the scan continues after
it; otherwise it moves one character on.  Matching is case-sensitive on exact
code points.

The dictionary is compiled once per Python worker into an Aho-Corasick
automaton (pyahocorasick) when available, else into a per-length hash lookup.
"""

from __future__ import annotations

try:
    import ahocorasick
except ImportError:
    ahocorasick = None


def is_word_char(ch: str) -> bool:
    """A Unicode letter or decimal digit."""
    return ch.isalpha() or ch.isdecimal()


class Dictionary:
    """Compiled entity dictionary: entity -> sorted tuple of its types."""

    def __init__(self, entries):
        # Few combinations of types and lengths occur, so entries share their tuples: a large dictionary stays small.
        shared: dict[tuple, tuple] = {}
        types: dict[str, tuple] = {}
        for entity, entity_type in entries:
            if entity and entity_type not in types.get(entity, ()):
                kinds = tuple(sorted((*types.get(entity, ()), entity_type)))
                types[entity] = shared.setdefault(kinds, kinds)
        self.types = None
        self._automaton = None
        self._by_length = None
        if ahocorasick is not None and types:
            auto = ahocorasick.Automaton()
            while types:
                entity, kinds = types.popitem()
                value = len(entity), kinds
                auto.add_word(entity, shared.setdefault(value, value))
            auto.make_automaton()
            self._automaton = auto
        else:
            by_len: dict[int, set] = {}
            for entity in types:
                by_len.setdefault(len(entity), set()).add(entity)
            self.types = types
            self._by_length = sorted(by_len.items(), reverse=True)

    def occurrences(self, text: str):
        """Every boundary-valid occurrence as (start, length, types), overlaps included."""
        n = len(text)
        if self._automaton is not None:
            for end, (length, kinds) in self._automaton.iter(text):
                start = end - length + 1
                if start > 0 and is_word_char(text[start - 1]):
                    continue
                if end + 1 < n and is_word_char(text[end + 1]):
                    continue
                yield start, length, kinds
        elif self._by_length:
            for start in range(n):
                if start > 0 and is_word_char(text[start - 1]):
                    continue
                for length, names in self._by_length:
                    stop = start + length
                    if stop > n:
                        continue
                    if stop < n and is_word_char(text[stop]):
                        continue
                    if text[start:stop] in names:
                        yield start, length, self.types[text[start:stop]]

    def tag(self, text: str | None):
        """Leftmost-longest matches as a list of (entity, entity_type, mentions)."""
        return leftmost_longest(text, self.occurrences(text)) if text else []


def leftmost_longest(text: str, occurrences):
    """The occurrences that a scan from left to right takes, counted: a list of (entity, entity_type, mentions)."""
    longest: dict[int, tuple] = {}
    for start, length, kinds in occurrences:
        if length > longest.get(start, (0,))[0]:
            longest[start] = length, kinds
    counts: dict[str, int] = {}
    types: dict[str, tuple] = {}
    cursor = 0
    for start in sorted(longest):
        if start < cursor:
            continue
        length, kinds = longest[start]
        entity = text[start : start + length]
        counts[entity] = counts.get(entity, 0) + 1
        types[entity] = kinds
        cursor = start + length
    return [(entity, entity_type, n) for entity, n in counts.items() for entity_type in types[entity]]
