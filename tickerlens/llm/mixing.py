"""Mix sources of documents to target weights.

Each source's words are laid end to end and cut into blocks of one length.  The
mix is a row of output shards, each with the same number of slots for blocks;
how many slots of a shard go to each source is drawn at random around the
weights, with the sources' totals held.  A source's slots take its blocks in a
pseudorandom order, each once before any is taken again, so the mix is joined
to the documents by block number alone and any shard can be made by itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.staging import free_name, keyed_rows, read_table, row_key, staged, with_running_start

WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD)
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 256
SHARDS = 256
# Slots of a source in a shard that are listed at once; more are listed in parts.
MOST_SLOTS = 1 << 20
MOST_REPEATS = 3
SEED = 20_260_101


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight until no
    source is above its bound.
    """
    total, fixed = float(sum(sizes.values())), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        rest, share = total - sum(fixed.values()), sum(free.values())
        over = [s for s, w in free.items() if rest * w / share > most * sizes[s]]
        if not over:
            return fixed | {s: rest * w / share for s, w in free.items()}
        fixed |= {s: most * float(sizes[s]) for s in over}


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """The weights of ``cycle`` in turn, for the sources by code point and the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def shard_draws(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each output shard (rows) that each source (columns) gets.

    Every shard is a multinomial draw over the slots that the sources have
    left, so that the columns sum to ``slots``.
    """
    rng = np.random.default_rng(seed)
    left, rows = slots.astype(np.int64), []
    for shard in range(shards):
        row = np.zeros_like(left)
        short = -(-int(left.sum()) // (shards - shard))
        while short:
            room = left - row
            row += np.minimum(rng.multinomial(short, room / room.sum()), room)
            short = -(-int(left.sum()) // (shards - shard)) - int(row.sum())
        rows.append(row)
        left = left - row
    return np.array(rows)


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 .. count - 1 for each key, at ``index``.

    Four Feistel rounds over the next even power of two; a value beyond the
    count is sent through again until it falls inside.
    """
    half = np.array([max(1, (int(c - 1).bit_length() + 1) // 2) for c in np.unique(count)], np.uint64)
    half = half[np.searchsorted(np.unique(count), count)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = todo[value[todo] >= count[todo]]
    return value.astype(np.int64)


def source_table(sized: DataFrame, cycle: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: its number, size, target, blocks and slots.  The driver gathers as many rows."""
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    weights = cyclic_weights(list(sizes), cycle)
    goal = targets(sizes, weights, most) if sizes else {}
    rows = [(i, s, sizes[s], goal[s]) for i, s in enumerate(weights)]
    return sized.sparkSession.createDataFrame(rows, "number int, source string, source_size long, target double")


def mixed_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """Every slot of the mix: (shard, number, pass, block, words).

    ``pass`` counts how often the source was gone through before; ``words``
    is how much of the block is taken: all of it but for a source's last slot,
    which stops at the target.  In each pass the full blocks come in
    pseudorandom order and the short last block after them.
    """
    spark = sources.sparkSession
    rows = sources.orderBy("number").collect()
    size = np.array([r["source_size"] for r in rows], np.int64)
    goal = np.array([round(r["target"]) for r in rows], np.int64)
    passes, rest = np.divmod(goal, np.maximum(size, 1))
    slots = passes * -(-size // block_words) + -(-rest // block_words)
    draws = shard_draws(slots, shards, seed)
    first = np.cumsum(draws, axis=0) - draws
    runs = [
        (int(i), int(j), begin, min(int(first[i, j] + draws[i, j]) - begin, MOST_SLOTS))
        for i, j in zip(*np.nonzero(draws), strict=True)
        for begin in range(int(first[i, j]), int(first[i, j] + draws[i, j]), MOST_SLOTS)
    ]
    shared = spark.sparkContext.broadcast((size, goal))

    def run(batches):
        size, goal = shared.value
        for batch in batches:
            number, ordinal = batch.column("number").to_numpy(), batch.column("ordinal").to_numpy()
            full, blocks = size[number] // block_words, -(-size[number] // block_words)
            turn, place = np.divmod(ordinal, blocks)
            block = place.copy()
            inner = np.flatnonzero(place < full)
            key = (number[inner].astype(np.uint64) << np.uint64(32)) + turn[inner].astype(np.uint64) + np.uint64(seed)
            block[inner] = permuted(place[inner], full[inner], key)
            words = np.minimum(block_words, goal[number] - turn * size[number] - place * block_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("number"), pa.array(turn), pa.array(block), pa.array(words)],
                names=["shard", "number", "pass", "block", "words"],
            )

    drawn = spark.createDataFrame(runs, "shard int, number int, first long, n long").repartition("shard", "number", "first")
    each = drawn.select("shard", "number", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("ordinal"))
    return each.mapInArrow(run, "shard int, number int, pass long, block long, words long")


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = WEIGHTS,
    most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) to the sources' weights.

    Returns (sized, spans).  ``sized`` has a row per document: row, doc_id, size in
    words, source_size and target.  ``spans`` has a row for each stretch of a
    document that a slot of the mix takes: shard, row, pass and the words
    ``begin`` to ``end`` (exclusive).  ``row`` tells documents apart
    whose ids are equal or null; it is the column ``key``, if one is named.  Documents without words, null texts
    included, are never taken; a null source is a source like others; an empty
    table gives no rows.  Equal inputs give equal mixes, however they are
    partitioned.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(
        docs.select(row_key(key).alias("row"), "doc_id", F.xxhash64("text").alias("content"), "source", words.alias("size")), "document-sizes"
    )
    sources = source_table(sized, cycle, most)
    numbered = sized.join(
        F.broadcast(sources.withColumnRenamed("source", "_source")), sized["source"].eqNullSafe(F.col("_source"))
    ).select("row", "doc_id", "content", "number", "size", "source_size", "target")
    placed = with_running_start(numbered, ["number"], ["doc_id", "content"], F.col("size"), "start", ("row",)).filter("size > 0")
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    held = placed.select("row", "number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    at = F.col("block") * block_words
    spans = (
        held.join(mixed_slots(sources, block_words, shards, seed), ["number", "block"])
        .withColumn("begin", F.greatest(F.col("start"), at) - F.col("start"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), at + F.col("words")) - F.col("start"))
        .filter("begin < end")
        .select("shard", "row", "pass", "begin", "end")
    )
    return numbered.drop("number", "content"), spans


def mix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words of it that the mix takes."""
    sized, spans = mix_sources(read_table(spark, folder, "documents"))
    taken = spans.groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: for each pass over a source, what it takes of each document.

    Keeps the columns of ``docs``.  A document taken whole keeps its text as it
    is; of others the taken words remain, stretches that do not touch joined by
    a line break.  ``n_chars``, where there is one, follows the text.
    """
    keyed, key = keyed_rows(docs, "keyed-documents")
    _, spans = mix_sources(keyed, key=key, **options)
    taken = free_name(keyed, "taken_spans")
    takes = spans.groupBy(F.col("row").alias(key), "pass").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias(taken))
    names = docs.columns

    def run(batches):
        for batch in text_slices(batches, "text"):
            texts = [_cut(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column(taken).to_pylist(), strict=True)]
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in names:
                new["n_chars"] = pa.array(map(len, texts), batch.column("n_chars").type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names=names)

    return keyed.join(takes.select(key, taken), key).select(*names, taken).mapInArrow(run, docs.schema)


def _cut(text: str, spans: list[dict]) -> str:
    """The words that the sorted ``spans`` cover, with the space between them as it was."""
    merged: list[list[int]] = []
    for span in spans:
        if merged and merged[-1][1] == span["begin"]:
            merged[-1][1] = span["end"]
        else:
            merged.append([span["begin"], span["end"]])
    words = list(_WORD.finditer(text))
    if merged == [[0, len(words)]]:
        return text
    return "\n".join(text[words[a].start() : words[b - 1].end()] for a, b in merged)
