"""Passages of test items in documents, found with a suffix automaton.

All items are read into one generalised suffix automaton over their words.  A
document's words are streamed through it, which gives, at every word, the
longest run ending there that some item has too.  A run of WINDOW words or more
is a hit, and so is a whole item that is shorter than that.

Words that no item has, and neighbours that no item has next to each other, end
every run.  These are looked up for a whole batch at once, so that only the
stretches between them, where long enough, go through the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.staging import read_table, staged
from tickerlens.llm.terms import TERM, Vocabulary, term_hashes

_TERM = re.compile(TERM)
WINDOW = 10
# Bytes of item text in one automaton, about; more items take more passes over the documents.
PASS_BYTES = 2_000_000
# A document goes if more than this share of its words is hit; else only its hits go.
MOST_COVERED = 0.5


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, names: list[str | None], texts: pa.Array, window: int = WINDOW):
        hashes, bounds = term_hashes(*flat_utf8(texts))
        self.names, self.window = names, window
        self.vocabulary = Vocabulary(hashes)
        codes = self.vocabulary.numbers(hashes)
        self.length, self.link, self.following = [0], [-1], [{}]
        items = [codes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ends = []
        for item in items:
            state = 0
            for code in item:
                state = self._extended(state, code)
            ends.append(state)
        # Shortest run that can be a hit, and all neighbours that items have.
        self.least = min([window, *(len(i) for i in items if i)])
        inside = np.ones(len(codes), bool)
        inside[bounds[1:][np.diff(bounds) > 0] - 1] = False
        first = np.flatnonzero(inside)
        self.neighbours = np.unique(codes[first] * len(self.vocabulary) + codes[first + 1]) if len(first) else np.zeros(0, np.int64)
        self._name_states(items, ends)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.following.append(following)
        return len(self.length) - 1

    def _extended(self, state: int, code: int) -> int:
        """The state for an item's words so far, which led to ``state``, and ``code``."""
        known = self.following[state].get(code)
        if known is not None:
            return self._exact(state, code, known)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and code not in self.following[state]:
            self.following[state][code] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, code, self.following[state][code])
        return new

    def _exact(self, state: int, code: int, target: int) -> int:
        """``target``, or the part of it whose longest run is that of ``state`` and ``code``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.following[target]))
        self.link[target] = part
        while state >= 0 and self.following[state].get(code) == target:
            self.following[state][code] = part
            state = self.link[state]
        return part

    def _name_states(self, items: list[list[int]], ends: list[int]) -> None:
        """Which items a state stands for: those with its window, and whole short ones that end in it."""
        self.window_state = [-1] * len(self.length)
        self.short_state = [-1] * len(self.length)
        self.having: dict[int, set[int]] = {}
        self.whole: dict[int, set[int]] = {}
        for number, (item, end) in enumerate(zip(items, ends, strict=True)):
            if 0 < len(item) < self.window:
                self.whole.setdefault(end, set()).add(number)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[state] >= self.window:
                self.window_state[state] = state if self.length[above] < self.window else self.window_state[above]
            self.short_state[state] = state if state in self.whole else self.short_state[above] if above > 0 else -1
        for number, item in enumerate(items):
            state = 0
            for code in item:
                state = self.following[state][code]
                if self.window_state[state] >= 0 and self.length[state] >= self.window:
                    self.having.setdefault(self.window_state[state], set()).add(number)

    def _hits(self, codes: list[int], items: set[int]) -> Iterator[tuple[int, int]]:
        """(end, length) of the longest hit ending at each word of ``codes`` that ends one; adds what is hit to ``items``."""
        state = length = 0
        for place, code in enumerate(codes):
            while state and code not in self.following[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.following[state]:
                state = self.following[state][code]
                length += 1
            hit = 0
            if length >= self.window:
                hit = length
                items |= self.having[self.window_state[state]]
            short = self.short_state[state if length == self.length[state] else self.link[state]] if state else -1
            while short > 0:
                hit = max(hit, self.length[short])
                items |= self.whole[short]
                short = self.short_state[self.link[short]]
            if hit:
                yield place + 1, hit

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, set[int]], dict[int, list[tuple[int, int]]]]:
        """Words of each text and, by text, the items found and the (begin, end) of each hit in words."""
        hashes, bounds = term_hashes(data, offsets)
        codes = self.vocabulary.numbers(hashes)
        known = codes >= 0
        joined = np.zeros(len(codes), bool)  # whether an item has this word and the next side by side
        pairs = np.flatnonzero(known[:-1] & known[1:])
        if len(pairs) and len(self.neighbours):
            keys = codes[pairs] * len(self.vocabulary) + codes[pairs + 1]
            place = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
            joined[pairs] = self.neighbours[place] == keys
        joined[bounds[1:][np.diff(bounds) > 0] - 1] = False
        before = np.concatenate([[False], joined[:-1]]) if len(joined) else joined
        begins, ends = np.flatnonzero(known & ~before), np.flatnonzero(known & ~joined) + 1
        long = ends - begins >= self.least
        items: dict[int, set[int]] = {}
        spans: dict[int, list[tuple[int, int]]] = {}
        for begin, end in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
            row = int(np.searchsorted(bounds, begin, "right")) - 1
            found: set[int] = set()
            for last, size in self._hits(codes[begin:end].tolist(), found):
                end_word = begin + last - int(bounds[row])
                spans.setdefault(row, []).append((end_word - size, end_word))
            if found:
                items.setdefault(row, set()).update(found)
        return np.diff(bounds), items, spans


def item_automaton(items: DataFrame, window: int, number: int, passes: int) -> ItemAutomaton:
    """The automaton of one of ``passes`` parts of ``items`` (item_id, text); the driver gathers that part alone."""
    part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
    rows = part.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().toArrow()
    return ItemAutomaton(rows["item_id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), window)


FOUND = "struct<words:bigint,items:array<string>,hits:array<struct<begin:int,end:int>>>"
ARROW_FOUND = pa.struct([("words", pa.int64()), ("items", pa.list_(pa.string())), ("hits", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])


def find_items(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The columns ``keep`` of ``docs`` (text), and a column ``found`` with what each whole text holds of ``items``.

    ``found`` has ``words``, the words of the text; ``items``, the ids found, as
    strings; and ``hits``, the stretches of hit words (begin, end), sorted and
    apart.  A null text has no words.  Items without words are never
    found, one with a null id gives hits but no id, and repeated items count
    once.  An empty table of documents gives no rows, one of items no hits.  A
    column of ``docs`` that is called ``found`` must not be among ``keep``.
    """
    passes = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    docs = docs.select(*keep, F.col("text").alias("searched"), F.lit(None).cast(FOUND).alias("found"))
    for number in range(passes):
        if number:
            docs = staged(docs, "searched-documents")
        shared = docs.sparkSession.sparkContext.broadcast(item_automaton(items, window, number, passes))
        names = docs.columns if number < passes - 1 else [*keep, "found"]

        def run(batches, shared=shared, names=names):
            automaton = shared.value
            for batch in text_slices(batches, "searched"):
                words, items, spans = automaton.search(*flat_utf8(batch.column("searched")))
                earlier = batch.column("found").to_pylist()
                found = [
                    {
                        "words": size,
                        "items": sorted({automaton.names[i] for i in items.get(row, ())} - {None} | set(old["items"] if old else ())),
                        "hits": [{"begin": a, "end": b} for a, b in united([*spans.get(row, ()), *((h["begin"], h["end"]) for h in (old["hits"] if old else ()))])],
                    }
                    for row, (size, old) in enumerate(zip(words.tolist(), earlier, strict=True))
                ]
                columns = {"found": pa.array(found, ARROW_FOUND)}
                yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(c)) for c in names], names=names)

        docs = docs.mapInArrow(run, StructType([docs.schema[c] for c in names]))
    return docs


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` sorted, those that overlap or touch as one."""
    whole: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if whole and whole[-1][1] >= begin:
            whole[-1] = (whole[-1][0], max(whole[-1][1], end))
        else:
            whole.append((begin, end))
    return whole


def hit_words() -> Column:
    """How many words the hits in ``found`` cover."""
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["begin"])


def without_items(docs: DataFrame, items: DataFrame, longest: int = WINDOW - 1, most: float = MOST_COVERED, **options) -> DataFrame:
    """``docs`` without passages of ``items``.

    Stretches of more than ``longest`` hit words are cut out of the text;
    documents of which more than the share ``most`` is hit go altogether.  Other
    texts stay as they are, null ones too.  ``n_chars``, where there is one,
    follows the text.
    """
    names, schema = docs.columns, docs.schema
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), "text")
    found = find_items(packed, items, ["row"], **options).filter(hit_words() <= F.col("found.words") * most)

    def run(batches):
        for batch in batches:
            row = dict(zip(names, batch.column("row").flatten(), strict=True))
            hits = batch.column("found").field("hits")
            hit = np.flatnonzero(pc.list_value_length(hits).to_numpy(zero_copy_only=False))
            long = {i: [(h["begin"], h["end"]) for h in hits[i].as_py() if h["end"] - h["begin"] > longest] for i in hit}
            if cut := {i: spans for i, spans in long.items() if spans}:
                texts = row["text"].to_pylist()
                for i, spans in cut.items():
                    texts[i] = cut_words(texts[i], spans)
                row["text"] = pa.array(texts, pa.string())
                if "n_chars" in row:
                    sizes = row["n_chars"].to_pylist()
                    row["n_chars"] = pa.array([len(texts[i]) if i in cut else n for i, n in enumerate(sizes)], row["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(row.values()), names=names)

    return found.select("row", "found").mapInArrow(run, schema)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    words = list(_TERM.finditer(text))
    for begin, end in reversed(spans):
        text = text[: words[begin].start()] + text[words[end - 1].end() :]
    return text


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, those inside passages of benchmark items, and the items found."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    hit = hit_words()
    return found.select(
        "doc_id", F.col("found.words").alias("n_words"), hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
