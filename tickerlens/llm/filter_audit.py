"""How five quality filters interact, whatever order they are applied in.

Texts are turned into a sparse document-term matrix, shard by shard: a word is
coded by its 64-bit hash, the same in every shard, so the shards need no words
exchanged between them.  A row's sum is the length of its text in words and its
number of entries the distinct words, which decides filters A and B.  The other
filters' flags are attached, documents are counted by source and by the set of
filters they fail, and all orders are then worked out from these few counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.shingles import word_hashes
from tickerlens.llm.staging import read_table

# A: too short; B: too few distinct words; C: too many capitals; D: holds a symbol of markup; E: copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"


@dataclass(frozen=True)
class TermMatrix:
    """A shard of the document-term matrix in compressed sparse rows; ``codes`` names its columns."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> TermMatrix:
        """The matrix of texts given as UTF-8 bytes end to end."""
        words, bounds, _ = word_hashes(data, offsets)
        codes, column = np.unique(words, return_inverse=True)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        width = max(len(codes), 1)
        cells, counts = np.unique(row * width + column, return_counts=True)
        return cls(np.searchsorted(cells, np.arange(len(offsets)) * width), cells % width, counts, codes)

    def row_sums(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.starts])

    def row_entries(self) -> np.ndarray:
        """Distinct words of each text."""
        return np.diff(self.starts)


def byte_counts(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are ``marked``."""
    return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[offsets])


def text_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the sum of 1, 2, 4 and 8 for filters A to D that it fails."""
    matrix = TermMatrix.of(data, offsets)
    words, distinct = matrix.row_sums(), matrix.row_entries()
    capitals = byte_counts((data >= 0x41) & (data <= 0x5A), offsets)
    characters = byte_counts((data & 0xC0) != 0x80, offsets)
    symbols = byte_counts(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
    failed = [
        words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
        100 * capitals > MOST_CAPITALS_PERCENT * characters, symbols > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def failure_flags(docs: DataFrame) -> DataFrame:
    """(part, doc_id, digest, failed) for ``docs``: source, id, text digest, and failures of A to D."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            failed = pa.array(text_failures(*flat_utf8(batch.column("text"))), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "doc_id", "digest")), failed], names=["part", "doc_id", "digest", "failed"])

    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.coalesce("source", F.lit("")).alias("part"), "doc_id", F.md5(text).alias("digest"), "text")
    return named.mapInArrow(run, "part string, doc_id long, digest string, failed int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by part and set of failed filters, with those labelled good and toxic.

    A text fails E if a smaller id has it too.  Copies are counted together by
    id, then by text, so that no task gets all copies of a text.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failure_flags(docs).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    ids = marked.groupBy(*alike, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    texts = ids.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(first.alias("id"), "n")).alias("first"))
    earliest = F.min("first.id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.id").eqNullSafe(earliest), F.col("first.n")).otherwise(0)
    split = texts.withColumn("passing", passing).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("failed"), F.col("passing").alias("n")),
            F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("passing")).alias("n")),
        )).alias("set"),
    )
    good, toxic = (F.sum(F.when(F.col(label), F.col("set.n")).otherwise(0)).alias(label) for label in ("good", "toxic"))
    return split.groupBy("part", F.col("set.failed").alias("failed")).agg(F.sum("set.n").alias("n"), good, toxic)


COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, from ``failure_counts``: 600 rows for each part."""
    orders = ["".join(o) for o in permutations(FILTERS)]
    sets = np.arange(1 << len(FILTERS))
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    names, fails, before = [], [], []
    for order in orders:
        for step, name in enumerate(order):
            names.append(name)
            fails.append(sets & bit[name] > 0)
            before.append(sets & sum(bit[f] for f in order[:step]) > 0)
    fails, before = np.array(fails), np.array(before)
    removed, kept, redundant = (m.astype(np.int64) for m in (fails & ~before, ~fails & ~before, fails & before))
    alone = np.array([sets == bit[n] for n in names]).astype(np.int64)
    order_column = pa.array(np.repeat(orders, len(FILTERS)).tolist())
    step_column = pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32())
    number = np.array([FILTERS.index(n) for n in names])

    def run(batches):
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                n, good, toxic = np.zeros((3, len(sets)), np.int64)
                for cell in cells:
                    n[cell["failed"]], good[cell["failed"]], toxic[cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                gone = removed @ n
                total = np.bincount(number, gone, len(FILTERS)).astype(np.int64)
                columns = (kept @ n, gone, redundant @ n, alone @ n, removed @ good, removed @ toxic, total[number])
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(names)), order_column, step_column, *map(pa.array, columns)], names=COLUMNS)

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COLUMNS[3:]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source and each order of the filters, what every step keeps, removes and loses.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    Columns: ``kept`` and ``removed`` by the step; ``redundant``, failing its
    filter but removed before; ``unique_fails``, failing no other filter;
    ``good_lost`` and ``toxic_lost``, removed here with that label; ``shapley``,
    the filter's removals summed over all orders.

    A null text counts as empty and a null source as the empty string.  A null
    id counts as larger than all others; rows that repeat an id and its text do
    not fail E for each other; an id with several labels has all of them.
    Documents without a label are neither good nor toxic.  An empty table gives
    no rows; other columns are ignored.
    """
    return audit_orders(failure_counts(docs, labels))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of the folder."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
