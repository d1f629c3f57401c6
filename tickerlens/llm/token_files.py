"""Binary token files: frequency-ranked ids in byte-aligned variable-length coding.

Each token is written as its frequency rank in the corpus, so that the common
ones take one byte.  The lengths stand apart from the bytes: a control byte
holds the lengths of four tokens.  A reader looks up a control byte in a table
of 256 rows and so knows where the next four tokens lie, without a branch for
each token; numpy does so for a whole batch at once.

A set of token files is a folder with two Parquet tables:

* ``tokens``: one row per document, in ascending ``doc_id`` order over the
  shards and within each: ``shard``, ``doc_id``, ``n_tokens``, ``shard_start``
  (tokens of the shard's documents before it), ``control`` and ``data``;
* ``ranks``: ``token`` and its ``rank``, the most frequent token first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.buffers import SLICE_BYTES, binary_rows, flat_utf8, ranges, text_slices
from tickerlens.llm.staging import fresh_folder, read_table, staged
from tickerlens.llm.tokens import default_tokenizer, share_tokenizer, vocabulary_size, worker_encoder

# Byte lengths (1 to 4) of the four tokens that each control byte describes.
CONTROL_LENGTHS = np.array([[1 + (c >> shift & 3) for shift in (0, 2, 4, 6)] for c in range(256)], np.int64)


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def encode_ranks(ranks: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
    """Control bytes and data bytes, each with the offsets that part the documents."""
    extra = (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    ends = np.concatenate([[0], np.cumsum(extra + 1)])
    data = np.zeros(ends[-1], np.uint8)
    for byte in range(4):
        has = np.flatnonzero(extra >= byte)
        data[ends[has] + byte] = ranks[has] >> (8 * byte) & 0xFF
    counts = np.diff(offsets)
    groups = np.concatenate([[0], np.cumsum((counts + 3) // 4)])
    place = ranges(4 * groups[:-1], counts)
    codes = np.zeros(4 * groups[-1], np.uint8)
    codes[place] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return (control, groups), (data, ends[offsets])


def decode_ranks(control: np.ndarray, groups: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Ranks of all documents end to end, from the control table."""
    lengths = CONTROL_LENGTHS[control].ravel()[ranges(4 * groups[:-1], counts)]
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32)
    for byte in range(1, 4):
        has = np.flatnonzero(lengths > byte)
        ranks[has] |= data[starts[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, ids) with the ids of each whole text and ``end_id`` after them, little-endian."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    kind = id_type(max(vocabulary_size(shared.value), end_id + 1))

    def run(batches):
        encoder = worker_encoder(shared.value)
        for batch in text_slices(batches, "text"):
            ids, offsets = encoder.encode(*flat_utf8(batch.column("text")))
            ids = np.insert(ids, offsets[1:], end_id).astype(kind)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), binary_rows(ids, offsets)],
                names=["doc_id", "n_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_type(ids: int) -> str:
    """Little-endian unsigned integers wide enough for that many ids."""
    return "<u2" if ids <= 1 << 16 else "<u4"


def token_frequencies(encoded: DataFrame, kind: str) -> DataFrame:
    """(token, occurrences) over all documents; each task sends one row per token it saw."""

    def run(batches):
        seen = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_binary(batch.column("ids"))[0].view(kind))
            wide, narrow = (found, seen) if len(found) > len(seen) else (seen, found)
            seen = wide.astype(np.int64)
            seen[: len(narrow)] += narrow
        tokens = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(seen[tokens])], names=["token", "n"])

    counts = encoded.select("ids").mapInArrow(run, "token long, n long")
    return counts.groupBy("token").agg(F.sum("n").alias("occurrences"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into token files at ``path``.

    A null or empty text holds the end id alone; an empty table gives empty
    files; other columns are ignored.  The rank table has at most one row per
    token of the vocabulary, which bounds what the driver gathers and sends.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        kind = id_type(max(vocabulary_size(f.read()), end_id + 1))
    encoded = staged(token_ids(docs, tokenizer, end_id), "token-ids")
    frequencies = token_frequencies(encoded, kind).collect()
    order = [r["token"] for r in sorted(frequencies, key=lambda r: (-r["occurrences"], r["token"]))]
    rank_of = np.zeros(max(order, default=0) + 1, np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    spark.createDataFrame([(t, i) for i, t in enumerate(order)], "token long, rank long").coalesce(1).write.parquet(f"{path}/ranks")
    shared = spark.sparkContext.broadcast(rank_of)

    def run(batches):
        start = 0
        for batch in text_slices(batches, "ids", SLICE_BYTES):
            ids, bounds = _binary(batch.column("ids"))
            offsets = bounds // np.dtype(kind).itemsize
            (control, groups), (data, ends) = encode_ranks(shared.value[ids.view(kind)], offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("shard"), batch.column("doc_id"), batch.column("n_tokens"),
                    pa.array(start + offsets[:-1]), binary_rows(control, groups), binary_rows(data, ends),
                ],
                names=["shard", "doc_id", "n_tokens", "shard_start", "control", "data"],
            )
            start += int(offsets[-1])

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(
        run, "shard int, doc_id long, n_tokens long, shard_start long, control binary, data binary"
    ).write.option("compression", "zstd").parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str, fn, schema: str) -> DataFrame:
    """Decode the token files at ``path`` and give each batch to ``fn``.

    ``fn(batch, ids, offsets)`` gets the stored rows, the token ids of all of
    them end to end and the offsets that part them; it returns a record batch
    of ``schema``.
    """
    ranks = spark.read.parquet(f"{path}/ranks").collect()
    token_of = np.zeros(len(ranks), np.uint32)
    token_of[[r["rank"] for r in ranks]] = [r["token"] for r in ranks]
    shared = spark.sparkContext.broadcast(token_of)

    def run(batches):
        for batch in text_slices(batches, "data", SLICE_BYTES):
            control, groups = _binary(batch.column("control"))
            data, _ = _binary(batch.column("data"))
            counts = batch.column("n_tokens").to_numpy()
            ids = shared.value[decode_ranks(control, groups, data, counts)]
            yield fn(batch, ids, np.concatenate([[0], np.cumsum(counts)]))

    return spark.read.parquet(f"{path}/tokens").mapInArrow(run, schema)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: where its ids start in the corpus, how many there are, and their CRC-32.

    The CRC is taken over the decoded ids as little-endian unsigned 32-bit integers.
    """

    def digest(batch, ids, offsets):
        raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        kept = [batch.column(c) for c in ("shard", "doc_id", "shard_start", "n_tokens")]
        return pa.RecordBatch.from_arrays([*kept, pa.array(crc, pa.int64())], names=["shard", "doc_id", "shard_start", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path, digest, "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long")
    # One row per shard: as many as there are files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents to the shared folder and return what reading them back gives."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or default_tokenizer(), end_id)
    return token_digests(spark, path)
