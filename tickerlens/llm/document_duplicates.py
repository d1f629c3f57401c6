"""Near duplicates among documents: order min-hash, then banded alignment.

Exact copies are one text first.  For each text several order min-hash
sketches are taken (Marçais et al., 2019): a sketch is made of the runs of five
words with the smallest hashes, repeats labelled by occurrence, in the order in
which the text has them.  Unlike plain min-hash it tells reordered texts apart.
Texts that share a sketch are candidates.  Short texts have too few runs for
that to be likely and get further keys.  Candidates are aligned, word by word,
inside a band that a sufficient similarity cannot leave; what counts is the share
of the longer text's words that both have in the same order.

What is wanted is which documents belong together, not every pair.  Pairs
already known to be connected are therefore never aligned, which keeps groups of
near copies cheap: each text is first compared with the one that shares most
sketches with it, then with some texts of each bucket that are in other groups.
Where a large bucket still holds several groups after that, an exact join on the
rarest runs of its texts finds every pair that shares at least 0.8 of its runs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import binary_rows, flat_utf8, ranges, text_slices
from tickerlens.llm.shingles import mix, shingle_hashes, word_hashes
from tickerlens.llm.staging import keyed_rows, read_table, row_key, staged
from tickerlens.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# An edit spoils the five runs it lies in, so similar texts can have far fewer
# runs in common than words.  Texts are found that share this much of the larger one's runs.
RUN_SHARE = 0.6
# 32 sketches of 3 runs: two texts that share 0.6 of their runs have a sketch
# in common with a chance of 0.94, two that share 0.75 with one of 0.999, two that share 0.2 with one of 0.04.
SKETCHES = 32
SKETCH_RUNS = 3
# Hashes of a text's runs that are held at once, if it has fewer runs than that.
SKETCH_HASHES = 1 << 17
# Up to so many runs, a text also has its first runs by hash as keys: short texts that share RUN_SHARE then meet for certain.
SHORT_RUNS = 50
# Two texts that share 0.8 of their runs share at least so many keys, but for a chance below 0.0001.  A text with fewer
# keys in large buckets has therefore met every such partner in a small one.
SHARED_KEYS = 6
# Words that an alignment looks up at once.
STRETCH = 1_024
# Cells in which runs are counted, to tell rare ones from common ones.
CELLS = 1 << 20
# Cells whose counts travel in one row.
BLOCK_CELLS = 1 << 13
# In a bucket of more texts than this, they are compared with so many of it, in a smaller one each with each.
HUBS = 8

_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def occurrence_labels(runs: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How often each run occurred in its text before."""
    keyed = mix(runs + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order]
    starts = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]])) if len(same) else np.zeros(0, np.int64)
    labels = np.empty(len(runs), np.uint64)
    labels[order] = ranges(np.zeros(len(starts), np.int64), np.diff(np.append(starts, len(same))))
    return labels


def smallest_runs(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each of ``factors`` a column with the places of the SKETCH_RUNS runs whose hashes with it are smallest, in text order."""
    kept = min(SKETCH_RUNS, len(runs))
    if len(runs) <= kept:
        return np.tile(np.arange(kept)[:, None], len(factors))
    hashed = runs[:, None] * factors[None, :]
    hashed ^= hashed >> np.uint64(32)
    return np.sort(np.argpartition(hashed, kept - 1, axis=0)[:kept], axis=0)


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """The SKETCHES order min-hashes of one text from its labelled runs; of a long text, a few at a time."""
    step = max(SKETCH_HASHES // max(len(runs), 1), 1)
    places = np.hstack([smallest_runs(runs, _FACTORS[i : i + step]) for i in range(0, SKETCHES, step)])
    total = np.arange(SKETCHES, dtype=np.uint64)
    for place in places:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + runs[place])
    return total


def labelled_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, told apart by occurrence, and the texts' offsets in runs."""
    runs, bounds = shingle_hashes(words, offsets, SHINGLE_WORDS)
    return mix(runs + occurrence_labels(runs, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)))), bounds


def prefix_length(runs: int, share: float) -> int:
    """How many of a text's runs, first in any order that all texts keep, must hold one of each text that has ``share`` of them."""
    return runs - math.ceil(share * runs - 1e-9) + 1


def document_keys(runs: np.ndarray) -> np.ndarray:
    """The keys of one text from its labelled runs: its sketches and, if it is short, its first runs by hash."""
    keys = order_sketches(runs)
    if len(runs) <= SHORT_RUNS:
        keys = np.unique(np.concatenate([keys, np.sort(runs)[: prefix_length(len(runs), RUN_SHARE)]]))
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, key: str | None = None) -> DataFrame:
    """(row, doc_id, digest, sketches, words) of every whole text; null texts are left out, texts without words have no sketches.

    ``words`` holds a 32-bit hash of each word, which is what alignments read.
    """

    def run(batches):
        for batch in text_slices(batches, "text"):
            copies = batch.column("digest").dictionary_encode()
            distinct = np.unique(copies.indices.to_numpy(), return_index=True)[1]
            words, offsets, _ = word_hashes(*flat_utf8(batch.column("text").take(pa.array(distinct))))
            labelled, bounds = labelled_runs(words, offsets)
            sketches = [document_keys(labelled[a:b]) if b > a else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            again = copies.indices
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("digest"),
                    pa.array(sketches, pa.list_(pa.int64())).take(again),
                    binary_rows((words >> np.uint64(32)).astype("<u4"), offsets).take(again),
                ],
                names=["row", "doc_id", "digest", "sketches", "words"],
            )

    texts = docs.filter(F.col("text").isNotNull()).select(row_key(key).alias("row"), "doc_id", "text", F.md5("text").alias("digest"))
    return texts.mapInArrow(run, "row long, doc_id long, digest string, sketches array<long>, words binary")


def banded_matches(x: list[int], y: list[int], band: int) -> int:
    """Most words that ``x`` and ``y`` have in the same order, counting only pairs at most ``band`` places apart.

    A longest common subsequence with one bit for each word of y (Hyyrö, 2004),
    of which only those inside the band are held.
    """
    top, every = 1 << 2 * band, (1 << 2 * band + 1) - 1
    free, matches = every, 0
    for begin in range(0, len(x), STRETCH):
        where: dict[int, int] = {}
        for place in range(max(begin - band, 0), min(begin + STRETCH + band, len(y))):
            where[y[place]] = where.get(y[place], 0) | 1 << place - begin + band
        for step, word in enumerate(x[begin : begin + STRETCH]):
            if used := where.get(word, 0) >> step & free:
                free = (free + used | free - used) & every
            matches += ~free & 1
            free = free >> 1 | top
    return matches + 2 * band + 1 - free.bit_count()


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two texts (word hashes) align in at least the share ``least`` of the longer one's words.

    The band starts narrow, as near copies hardly drift apart, and grows up to
    what the words that need not match allow; the answer is exact.
    """
    longer = max(len(a), len(b))
    needed = max(math.ceil(least * longer - 1e-9), 1)
    if min(len(a), len(b)) < needed:
        return False
    # The words that both have in any order bound what an alignment can match.
    kinds, times = np.unique(a, return_counts=True)
    ranked = np.sort(b)
    there = np.searchsorted(ranked, kinds, "right") - np.searchsorted(ranked, kinds, "left")
    if np.minimum(times, there).sum() < needed:
        return False
    x, y, band, widest = a.tolist(), b.tolist(), 16, longer - needed
    while band < widest:
        if banded_matches(x, y, band) >= needed:
            return True
        band *= 8
    return banded_matches(x, y, widest) >= needed


def similar_pairs(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts align to at least ``least``."""

    def run(batches):
        for batch in text_slices(batches, "words_b"):
            texts = zip(batch.column("words_a"), batch.column("words_b"), strict=True)
            near = [similar(*(np.frombuffer(t.as_buffer() or b"", "<u4") for t in two), least) for two in texts]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near, pa.bool_())) for c in ("a", "b")], names=["a", "b"])

    words = sketched.select("doc_id", "words")
    joined = pairs.join(words.withColumnsRenamed({"doc_id": "a", "words": "words_a"}), "a").join(
        words.withColumnsRenamed({"doc_id": "b", "words": "words_b"}), "b"
    )
    return joined.select("a", "b", "words_a", "words_b").mapInArrow(run, "a long, b long")


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that share a sketch, with ``shared``, how many they were found to share.

    ``entries`` is (sketch, doc_id, count, met, component), ``count`` being the size of the bucket.  Every text meets
    all others of small buckets, and of each larger one up to HUBS texts: those that share most sketches with others.
    """
    slot = F.when(F.col("count") > HUBS, F.pmod(F.xxhash64("doc_id", "sketch"), F.lit(HUBS))).otherwise(F.col("doc_id"))
    hubs = entries.groupBy("sketch", slot.alias("slot")).agg(F.max(F.struct("met", "doc_id", "component")).alias("hub"))
    met = entries.join(hubs, "sketch").filter(F.col("component") != F.col("hub.component"))
    a, b = F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")
    return met.groupBy(a, b).agg(F.count(F.lit(1)).alias("shared"))


def text_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Labelled runs of the texts whose word hashes ``batch`` has, and the texts' offsets in runs."""
    texts = [np.frombuffer(t.as_buffer() or b"", "<u4") for t in batch.column("words")]
    return labelled_runs(np.concatenate(texts).astype(np.uint64), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def run_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` (doc_id, words) fall into each cell.

    Counts travel in blocks of BLOCK_CELLS, and the driver gathers one row per
    block, however many texts there are.
    """

    def run(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in text_slices(batches, "words"):
            counts += np.bincount((text_runs(batch)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        blocks = counts.reshape(-1, BLOCK_CELLS)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[b].tobytes() for b in used], pa.binary())], names=["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK_CELLS, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"block": parts["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, counts binary"
    found = texts.select("words").mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    counts = np.zeros((CELLS // BLOCK_CELLS, BLOCK_CELLS), np.int64)
    for block, part in zip(found["block"].to_pylist(), found["counts"].to_pylist(), strict=True):
        counts[block] = np.frombuffer(part, np.int64)
    return counts.reshape(-1)


def connecting_pairs(texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """All pairs (a, b) of ``texts`` (doc_id, component, words) of different components that share at least ``least`` of their runs.

    Runs are put in one order for all texts, rarest first.  Of two such texts
    the smaller has, among its first runs, one that is among the first of the
    larger, and what follows in both must suffice for the rest (Xiao et al.,
    2011).  Texts that share a template but too little of it meet
    only where they share something rare as well.
    """
    both = 2 * least / (1 + least)  # the share of its runs that a text has in common with such a text of its size or more
    counts = texts.sparkSession.sparkContext.broadcast(run_counts(texts))

    def run(batches):
        for batch in text_slices(batches, "words"):
            runs, bounds = text_runs(batch)
            often = counts.value[(runs % np.uint64(CELLS)).astype(np.int64)]
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            order = np.lexsort((runs, often, row))
            size = np.diff(bounds)
            kept = np.array([prefix_length(n, least) if n else 0 for n in size.tolist()], np.int64)
            at = ranges(bounds[:-1], kept)
            row = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs[order[at]].view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                    batch.column("component").take(pa.array(row)), pa.array(size[row]), pa.array(at - bounds[:-1][row]),
                ],
                names=["run", "doc_id", "component", "size", "place"],
            )

    firsts = staged(texts.select("doc_id", "component", "words").mapInArrow(run, "run long, doc_id long, component long, size long, place long"), "rare-runs")
    shared = firsts.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("run")
    firsts = firsts.join(shared, "run")
    x = firsts.filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * both - 1e-9)).alias("x")
    y = firsts.alias("y")
    size, other = F.col("x.size"), F.col("y.size")
    met = x.join(y, "run").filter(
        (F.col("x.component") != F.col("y.component"))
        & ((size < other) | ((size == other) & (F.col("x.doc_id") != F.col("y.doc_id"))))
        & (size >= other * least - 1e-9)
        & (F.least(size - F.col("x.place"), other - F.col("y.place")) >= (size + other) * (both / 2) - 1e-9)
    )
    a, b = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    return met.select(a, b).distinct()


def with_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` with the component of each ``doc_id``, which is itself where ``groups`` (node, component) lacks it."""
    return entries.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after adding ``links`` (a, b)."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(links), "a", "b")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, key: str | None = None) -> DataFrame:
    """(row, doc_id, class_id, kept) for ``docs`` (doc_id, text): documents linked by near copies share a class.

    A class is named by its smallest ``doc_id``, and one row of it is ``kept``, also
    if that id is repeated or null.  ``row`` is the column ``key`` from
    ``keyed_rows``, if one is named.  Documents are linked when their texts are
    equal or align in at least ``least`` of the longer one's words, and classes are
    transitive.  A null text stands alone; empty texts are copies of each
    other; a text of fewer than five words is one run, so it is only like equal
    words; an empty table gives no rows; other columns are ignored.
    """
    stored = staged(sketch_documents(docs, key), "document-sketches")
    # Ids can repeat or be null, so texts go by their rows until classes are named.
    sketched = stored.select(F.col("row").alias("doc_id"), "digest", "sketches", "words")
    copies = sketched.groupBy("digest").agg(F.min("doc_id").alias("first"))
    texts = sketched.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = texts.select("doc_id", F.explode("sketches").alias("sketch"))
    buckets = entries.groupBy("sketch").count().filter("count > 1")
    shared = entries.join(buckets, "sketch")
    met = shared.groupBy("doc_id").agg(F.sum("count").alias("met"))
    entries = staged(shared.join(met, "doc_id"), "sketch-buckets")

    # Each text's likeliest partner settles most groups.
    pairs = candidate_pairs(entries.withColumn("component", F.col("doc_id")))
    partners = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), "a", "b", "shared").groupBy("doc_id")
    tested = staged(partners.agg(F.max(F.struct("shared", "a", "b")).alias("p")).select("p.a", "p.b").distinct(), "candidate-pairs")
    groups = connected_components(staged(similar_pairs(tested, sketched, least), "similar-pairs"), "a", "b")

    # Then some texts of other groups, by bucket.
    grouped = with_groups(entries, groups)
    pairs = staged(candidate_pairs(grouped).select("a", "b").join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
    groups = joined_groups(groups, staged(similar_pairs(pairs, sketched, least), "similar-pairs"))

    # Then all that is left in large buckets with several groups.
    grouped = with_groups(entries.filter(F.col("count") > HUBS), groups)
    several = grouped.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    held = grouped.join(several.select("sketch"), "sketch").groupBy("doc_id", "component").agg(F.count(F.lit(1)).alias("keys"))
    unsettled = held.filter(F.col("keys") >= SHARED_KEYS).drop("keys")
    unsettled = staged(unsettled.join(sketched.select("doc_id", "words"), "doc_id"), "unsettled-texts")
    pairs = staged(connecting_pairs(unsettled).join(tested.unionByName(pairs), ["a", "b"], "left_anti"), "candidate-pairs")
    groups = joined_groups(groups, staged(similar_pairs(pairs, sketched, least), "similar-pairs"))

    classes = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    placed = staged(stored.select("row", "doc_id", "digest").join(classes, "digest").drop("digest"), "classed-rows")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    named = placed.join(placed.groupBy("component").agg(best), "component").select(
        "row", "doc_id", F.col("best.doc_id").alias("class_id"), (F.col("row") == F.col("best.row")).alias("kept")
    )
    alone = docs.filter(F.col("text").isNull())
    return named.unionByName(alone.select(row_key(key).alias("row"), "doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class one row with the smallest id stays."""
    keyed, key = keyed_rows(docs, "keyed-documents")
    gone = near_duplicates(keyed, key=key).filter(~F.col("kept")).select(F.col("row").alias(key))
    return keyed.join(gone, key, "left_anti").select(*docs.columns)
