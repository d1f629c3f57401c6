"""Pack documents into as few fixed-length token sequences as possible.

Which documents go together depends on their lengths alone, so the packing is
planned over the histogram of lengths, whose size does not grow with the
corpus.  A configuration is a set of lengths that fit one sequence together;
the plan says how often to use each.  It comes from the configuration linear
program, solved by multiplicative weights: each step prices the lengths,
dearer the further they lag behind, and a knapsack dynamic program finds the
configuration worth most.  The fractional counts are rounded down, and a
best-fit pass places what the rounding leaves.  Each piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import flat_utf8, ranges, text_slices
from tickerlens.llm.staging import read_table, staged, with_running_start
from tickerlens.llm.tokens import default_tokenizer, share_tokenizer, worker_encoder

# How strongly a length that lags behind the others gains in price.
RATE = 0.1
# Share of a length's pieces that one step places at most.
STEP = 0.2
# Lengths around which one run of the dynamic program builds configurations.
BATCH = 16
# Share of a sequence that configurations fill at least; what is left then goes to the best-fit pass.
FULL = 0.998

# The plan is made anew with other weights until it is this close to the sum of
# all lengths, a bound that no packing beats, or has been made so often.
GOOD = 1.001
PASSES = 8

Plan = list[tuple[tuple[int, ...], int]]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, ``end_id`` after them, into pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32) and a number that tells
    every row apart, ``row``.  Only longer documents
    are cut; their first piece takes what full pieces leave.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def run(batches):
        encoder, number = worker_encoder(shared.value), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text"):
            ids, offsets = encoder.encode(*flat_utf8(batch.column("text")))
            raw = memoryview(np.insert(ids, offsets[1:], end_id).astype("<u4")).cast("B")
            sizes = np.diff(offsets) + 1
            begins = np.cumsum(sizes) - sizes
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = ranges(np.zeros(len(sizes), np.int64), counts)
            ends = sizes[row] - (counts[row] - 1 - piece) * capacity
            starts = np.maximum(ends - capacity, 0)
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins[row] + starts, begins[row] + ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64()), pa.array(number + np.arange(len(row)))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "row"],
            )
            number += len(row)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, row long")


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """The most that lengths, repeats allowed, are worth in each room up to the capacity; ``prices[l]`` is 0 for lengths not on offer."""
    capacity = len(prices) - 1
    back = np.zeros(capacity + 1)  # from the largest room to none, so that both slices run forwards
    sums = np.empty(capacity)
    for room in range(1, capacity + 1):
        back[capacity - room] = np.add(prices[1 : room + 1], back[capacity - room + 1 :], out=sums[:room]).max()
    return back[::-1]


def dearest_filling(prices: np.ndarray, best: np.ndarray, room: int) -> list[int]:
    """The lengths that are worth ``best[room]`` together."""
    chosen = []
    while best[room] > 0:
        length = 1 + int(np.argmax(prices[1 : room + 1] + best[:room][::-1]))
        if prices[length]:
            chosen.append(length)
        room -= length
    return chosen


def fractional_configurations(counts: np.ndarray, weights: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use each configuration, fractions allowed, as long as pieces are left that fill a sequence.

    One run of the dynamic program prices a batch of configurations: the
    dearest around each of the lengths that lag most, as long as it fills the
    sequence as well as the dearest of all.
    """
    capacity = len(counts) - 1
    sizes = np.arange(len(counts)) * weights
    left = counts.astype(float)
    plan: dict[tuple[int, ...], float] = defaultdict(float)
    while (left > 0).any():
        behind = np.divide(left, counts, out=np.zeros_like(left), where=left > 0)
        prices = np.where(left > 0, sizes * np.exp(RATE * behind), 0)
        best = knapsack_values(prices)
        fullest = sum(dearest_filling(prices, best, capacity))
        if fullest < FULL * capacity:
            break
        worth = np.where(left > 0, prices + best[::-1], 0)
        lagging = np.argsort(-behind, kind="stable")[: int((left > 0).sum())][:BATCH]
        for length in [int(np.argmax(worth)), *lagging.tolist()]:
            if left[length] <= 0:
                continue
            chosen = sorted([length, *dearest_filling(prices, best, capacity - length)], reverse=True)
            used, times_in = np.unique(chosen, return_counts=True)
            if (left[used] <= 0).any() or (sum(chosen) < fullest and length != int(np.argmax(worth))):
                continue
            times = float((np.minimum(left[used], STEP * counts[used]) / times_in).min())
            left[used] -= times * times_in
            left[used] = np.where(left[used] < 1e-6 * counts[used], 0, left[used])
            plan[tuple(chosen)] += times
    return plan


def best_fit(counts: np.ndarray) -> Plan:
    """Place pieces, longest first, each where the least room is left; like sequences are handled as one."""
    capacity = len(counts) - 1
    by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        room = length
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            held, copies = by_room[room].pop() if by_room[room] else ((), left)
            fit = min(room // length, left)
            used = min(copies, left // fit)
            if held and copies > used:
                by_room[room].append((held, copies - used))
            by_room[room - fit * length].append((held + (length,) * fit, used))
            left -= fit * used
    return [group for groups in by_room for group in groups if group[0]]


def plan_packing(counts: np.ndarray) -> Plan:
    """Configurations and how many sequences use each, for ``counts[l]`` pieces of each length l.

    The array's last index is the capacity.  Every piece gets exactly one place.
    """
    counts = np.asarray(counts, np.int64).copy()
    capacity = len(counts) - 1
    full: Plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    bound, weights, best = float((counts * np.arange(capacity + 1)).sum()) / capacity, np.ones(capacity + 1), None
    for _ in range(PASSES):
        left, plan = counts.copy(), []
        for configuration, times in fractional_configurations(counts, weights).items():
            if whole := int(times + 1e-6):
                plan.append((configuration, whole))
                np.subtract.at(left, list(configuration), whole)
        plan += best_fit(left)
        if best is None or sum(n for _, n in plan) < sum(n for _, n in best):
            best = plan
        if sum(n for _, n in best) <= GOOD * bound + 1:
            break
        # What found no good place gains weight, to be placed earlier the next time.
        weights *= np.exp(np.divide(left, counts, out=np.zeros(capacity + 1), where=counts > 0))
        weights /= weights.max()
    return full + best


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (length, row and any other columns).

    ``pieces`` is read several times.  The driver gathers one row per length.
    """
    spark, names = pieces.sparkSession, pieces.columns
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    # One row for each piece of each configuration: the ranks it covers and where they go.
    rows, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for configuration, copies in plan_packing(counts):
        offset = 0
        for length in configuration:
            rows.append((length, int(taken[length]), sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(((table[:, 0] << 44) + table[:, 1], table))

    def run(batches):
        keys, places = shared.value
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            found = places[at]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 2] + rank - found[:, 1]), pa.array(np.ascontiguousarray(found[:, 3]))],
                names=[*names, "sequence_id", "offset"],
            )

    ranked = with_running_start(pieces, ["length"], ["row"], F.lit(1), "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A null or empty text is a piece of ``end_id``
    alone; equal texts are packed each for itself; an empty table gives no
    rows; other columns are ignored.
    """
    pieces = staged(document_pieces(docs, tokenizer or default_tokenizer(), end_id, capacity), "pieces")
    return pack_pieces(pieces, capacity).drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
