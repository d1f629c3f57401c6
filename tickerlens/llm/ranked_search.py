"""Ranked search for words, exact, over posting lists in blocks of similar documents.

Every word has a posting list, and each list is cut into blocks of documents
that resemble each other (Bruch et al., 2024).  A block's summary holds, for
every word, the most that it adds to the score of any document in the block.  A
query's product with the summary therefore bounds all scores in the block, and
a block is skipped only if that bound is below the query's kth best score so
far.  The others are scored in full.

The documents are indexed where they are read, some at a time, and each part of
the index answers all queries; the best of the parts' answers are the result.
Only words of the queries are indexed, as no other counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerlens.llm.buffers import flat_utf8, ranges, text_slices
from tickerlens.llm.staging import read_table
from tickerlens.llm.terms import Vocabulary, term_hashes

# Documents of a list for each of its blocks, about, and the most blocks of a list.
BLOCK_ROWS = 64
MOST_BLOCKS = 16
# Postings in one part of the index, about, or one document's.
PART_POSTINGS = 1 << 20
# Bytes of query text that one search answers, about; more queries take more searches.
PASS_BYTES = 2_000_000
# Stands for a null id, which comes after all others.
NO_ID = np.iinfo(np.int64).max


class Queries:
    """Queries as counts of their words, which ``vocabulary`` numbers."""

    def __init__(self, texts: pa.Array):
        hashes, bounds = term_hashes(*flat_utf8(texts))
        self.vocabulary = Vocabulary(hashes)
        numbers = self.vocabulary.numbers(hashes)
        self.words = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def postings(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text its length in words; and for each word of the vocabulary in it: the text, the word's number, how often."""
    hashes, bounds = term_hashes(*flat_utf8(texts))
    numbers = vocabulary.numbers(hashes)
    known = np.flatnonzero(numbers >= 0)
    row = np.searchsorted(bounds, known, "right") - 1
    cells, times = np.unique(row * max(len(vocabulary), 1) + numbers[known], return_counts=True)
    return np.diff(bounds), *np.divmod(cells, max(len(vocabulary), 1)), times


@dataclass(frozen=True)
class Weights:
    """Corpus statistics: documents with words, all their words, and the weight of each query word."""

    documents: int
    words: int
    weight: np.ndarray

    def impacts(self, lengths: np.ndarray, row: np.ndarray, word: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each posting adds to the score of its document."""
        damping = 75 + 25 * lengths.astype(np.int64) * self.documents // self.words
        return self.weight[word] * (1_000_000_000 * times // (1000 * times + 12 * damping[row]))


def corpus_weights(docs: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Statistics over all documents; the driver gathers a row for each query word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        vocabulary = shared.value
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in text_slices(batches, "text"):
            lengths, _, word, _ = postings(vocabulary, batch.column("text"))
            totals[:-2] += np.bincount(word, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "n"])

    counted = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[counted["place"].to_numpy()] = counted["n"].to_numpy()
    *holding, documents, words = totals.tolist()
    return Weights(documents, words, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64))


@dataclass(frozen=True)
class BlockedList:
    """One word's documents, block by block, and the blocks' summaries."""

    rows: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    most: np.ndarray
    summary_starts: np.ndarray

    def blocks_reaching(self, wanted: np.ndarray, least: int) -> np.ndarray:
        """The documents of all blocks where some score could be ``least``."""
        bounds = np.add.reduceat(self.most * wanted[self.words], self.summary_starts)
        return self.rows[np.repeat(bounds >= least, np.diff(self.starts))]


class IndexPart:
    """Posting lists over some documents; a list's blocks are made when a query first needs them."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, word: np.ndarray, impact: np.ndarray, width: int):
        self.ids, self.row, self.word, self.impact, self.width = ids, row, word, impact, width
        self.starts = np.searchsorted(row, np.arange(len(ids) + 1))
        self.by_word = np.argsort(word, kind="stable")
        self.list_starts = np.searchsorted(word[self.by_word], np.arange(width + 1))
        self.most = np.zeros(width, np.int64)
        held = np.flatnonzero(np.diff(self.list_starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(impact[self.by_word], self.list_starts[held])
        self.lists: dict[int, BlockedList] = {}

    def _postings_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of ``rows``, and where each row's begin among them."""
        counts = self.starts[rows + 1] - self.starts[rows]
        return ranges(self.starts[rows], counts), np.cumsum(counts) - counts

    def blocked_list(self, word: int) -> BlockedList:
        """The documents of ``word``, each in the block of the most similar of some documents spread over the list."""
        if word not in self.lists:
            rows = self.row[self.by_word[self.list_starts[word] : self.list_starts[word + 1]]]
            blocks = min(MOST_BLOCKS, -(-len(rows) // BLOCK_ROWS))
            at, begins = self._postings_of(rows)
            centres = np.zeros((self.width, blocks), np.float32)
            for i, row in enumerate(rows[np.arange(blocks) * len(rows) // blocks]):
                own = slice(self.starts[row], self.starts[row + 1])
                centres[self.word[own], i] = self.impact[own] / np.linalg.norm(self.impact[own].astype(float))
            alike = np.add.reduceat(centres[self.word[at]] * self.impact[at, None].astype(np.float32), begins) if blocks > 1 else np.zeros((len(rows), 1))
            block = alike.argmax(axis=1)
            order = np.argsort(block, kind="stable")
            rows, block = rows[order], block[order]
            at, _ = self._postings_of(rows)
            cells = np.repeat(block, self.starts[rows + 1] - self.starts[rows]) * self.width + self.word[at]
            sorting = np.argsort(cells, kind="stable")
            kept, first = np.unique(cells[sorting], return_index=True)
            used = np.unique(block)
            self.lists[word] = BlockedList(
                rows, np.append(np.searchsorted(block, used), len(rows)), kept % self.width,
                np.maximum.reduceat(self.impact[at][sorting], first), np.searchsorted(kept // self.width, used),
            )
        return self.lists[word]

    def search(self, words: np.ndarray, counts: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best``, a query's (scores, ids) so far, with what this part has to offer."""
        caps = self.most[words] * counts
        order = np.argsort(-caps, kind="stable")
        rest = np.cumsum(caps[order][::-1])[::-1]  # no document without the words before can score more
        wanted = np.zeros(self.width, np.int64)
        wanted[words] = counts
        scored = np.zeros(len(self.ids), bool)
        for word, most in zip(words[order].tolist(), rest.tolist(), strict=True):
            least = int(best[0][-1]) if len(best[0]) == k else 1
            if most < least:
                break
            rows = self.blocked_list(word).blocks_reaching(wanted, least)
            rows = rows[~scored[rows]]
            if not len(rows):
                continue
            scored[rows] = True
            at, begins = self._postings_of(rows)
            scores = np.add.reduceat(self.impact[at] * wanted[self.word[at]], begins)
            good = scores >= least
            scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[rows[good]]])
            top = np.lexsort((ids, -scores))[:k]
            best = scores[top], ids[top]
        return best


def index_parts(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: Weights) -> Iterator[IndexPart]:
    """Indexes over the documents of ``batches`` (doc_id, text), each of about PART_POSTINGS."""
    held, documents, size = [], 0, 0
    for batch in text_slices(batches, "text"):
        lengths, row, word, times = postings(vocabulary, batch.column("text"))
        held.append((batch.column("doc_id").fill_null(NO_ID).to_numpy(), row + documents, word, weights.impacts(lengths, row, word, times)))
        documents, size = documents + batch.num_rows, size + len(word)
        if size >= PART_POSTINGS:
            yield IndexPart(*map(np.concatenate, zip(*held, strict=True)), len(vocabulary))
            held, documents, size = [], 0, 0
    if size:
        yield IndexPart(*map(np.concatenate, zip(*held, strict=True)), len(vocabulary))


def answers_of(batches: Iterator[pa.RecordBatch], queries: Queries, weights: Weights, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and ids of each query's ``k`` best documents in ``batches``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.words)
    for index in index_parts(batches, queries.vocabulary, weights):
        best = [index.search(*words, of, k) for words, of in zip(queries.words, best, strict=True)]
    return best


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text.  Only scores above
    0 count, and equal ones go to the smaller id, null ids last.  A null text
    has no words, and items without words give no rows.  Repeated documents each
    take a rank; repeated items count once.  Empty tables give no rows; other
    columns are ignored.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    schema = StructType([StructField("item_id", kind), StructField("doc_id", LongType()), StructField("score", LongType())])
    passes = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).select("item_id", "text").distinct().toArrow().combine_chunks()
        queries = Queries(pa.array(part["text"].to_pylist(), pa.string()))
        shared = spark.sparkContext.broadcast((part["item_id"].to_pylist(), queries, corpus_weights(docs, queries.vocabulary)))

        def run(batches, shared=shared, kind=part["item_id"].type):
            names, queries, weights = shared.value
            best = answers_of(batches, queries, weights, k)
            sizes = [len(scores) for scores, _ in best]
            item = pa.array(names, kind).take(pa.array(np.repeat(np.arange(len(names)), sizes)))
            scores, ids = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([item, pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item_id", "doc_id", "score"])

        answers = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = answers if found is None else found.unionByName(answers)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
