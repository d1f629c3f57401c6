"""Near duplicates among embeddings: binary codes by iterative quantisation, then exact cosines.

A rotation is learned under which the signs of the components make balanced
binary codes (Gong and Lazebnik, 2011).  Near duplicates differ in few bits, so
codes are cut into substrings and kept in one hash table for each (multi-index
hashing, Norouzi et al., 2012): two codes that differ little agree in some
substring.  Vectors that meet in a table are compared by their cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import ranges
from tickerlens.llm.language import sampled
from tickerlens.llm.staging import read_table, staged
from tickerlens.llm.vectors import finite, matrix
from tickerlens.operators.components import connected_components

# Vectors that the rotations are learned from, about.
TRAINING_ROWS = 20_000
ROTATIONS = 4
SUBSTRING_BITS = 16
# Members of one bucket that a task compares at a time; a fuller bucket is
# compared in pairs of such parts, each by itself.
PART_ROWS = 1_024
PAIRS_AT_ONCE = 1 << 18


def learn_rotations(rows: np.ndarray, count: int = ROTATIONS, steps: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and ``count`` rotations side by side that bring centred rows close to the corners of a cube."""
    rng, mean = np.random.default_rng(seed), rows.mean(axis=0)
    centred, found = rows - mean, []
    for _ in range(count):
        turn = np.linalg.qr(rng.standard_normal((rows.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        found.append(turn)
    return mean, np.hstack(found)


def substrings(rows: np.ndarray, mean: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The binary codes of ``rows``, cut into substrings of SUBSTRING_BITS (columns); left-over bits make a shorter one."""
    bits = (rows - mean) @ turns >= 0
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
    return bits.reshape(len(rows), -1, SUBSTRING_BITS) @ (1 << np.arange(SUBSTRING_BITS, dtype=np.int64))


def bucket_links(ids, weights, vectors, keys, table, part, group, least):
    """Links among rows that share a ``group``; rows are sorted by it.

    A pair belongs to the first table in which its keys agree, so that it
    counts once; in groups over two parts only pairs across them count.
    Returns (id, links, root): how many vectors each row links to, and the
    smallest id it is tied to by these links.
    """
    ends = np.searchsorted(group, group, side="right")
    after = ends - np.arange(len(group)) - 1
    links = np.zeros(len(ids), np.int64)
    tied: list[np.ndarray] = []
    cuts = np.searchsorted(np.cumsum(after), np.arange(0, after.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), side="right")
    for begin, end in zip(np.unique(np.append(cuts, 0)), [*np.unique(np.append(cuts, 0))[1:], len(ids)], strict=True):
        a = np.repeat(np.arange(begin, end), after[begin:end])
        b = ranges(np.arange(begin, end) + 1, after[begin:end])
        own = (keys[a] == keys[b]).argmax(axis=1) == table[a]
        own &= (part[a, 0] == part[a, 1]) | (part[a, 2] != part[b, 2])
        a, b = a[own], b[own]
        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
        a, b = a[near], b[near]
        np.add.at(links, a, weights[b])
        np.add.at(links, b, weights[a])
        tied.append(np.stack([a, b]))
    a, b = np.hstack([np.zeros((2, 0), np.int64), *tied])
    order = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    root = order.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    return links, np.sort(ids, kind="stable")[root]


def near_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between ``rows`` (vec_id, label, embedding) of one label whose cosine is at least ``least``.

    Returns (vec_id, n_links, component_id) for every row.  A null label, and a
    vector that is null, zero, not finite or not as long as most, links with
    nothing.  Equal vectors are compared once and count as often as they occur.
    """
    spark = rows.sparkSession
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = rows.filter(F.col("label").isNotNull() & finite("embedding")).filter(norm > 0)
    sizes = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not sizes:
        return alone
    usable = usable.filter(F.size("embedding") == sizes["d"])
    # Equal vectors form one class, named by its smallest id.
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"))
    unit = F.transform("embedding", lambda x: x.cast("double") / norm).alias("unit")
    classes = staged(classes.select("vec_id", "label", "n", "embedding", unit), "vector-classes")
    sample = np.array([r["unit"] for r in sampled(classes, F.col("vec_id"), TRAINING_ROWS).select("unit").collect()])
    shared = spark.sparkContext.broadcast(learn_rotations(sample if len(sample) else np.zeros((1, sizes["d"]))))

    def encode(batches):
        for batch in batches:
            keys = substrings(matrix(batch.column("unit")), *shared.value)
            flat = pa.array(keys.ravel())
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), flat)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), listed], names=["vec_id", "label", "keys"])

    coded = staged(classes.select("vec_id", "label", "unit").mapInArrow(encode, f"vec_id long, label {dict(classes.dtypes)['label']}, keys array<long>"), "vector-codes")
    entries = coded.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    shared_buckets = entries.groupBy(*bucket).count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / PART_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    met = entries.join(shared_buckets, bucket).withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumn("part", F.array(F.least("own", "other"), F.greatest("own", "other"), "own"))
    group = F.xxhash64(*bucket, F.element_at("part", 1), F.element_at("part", 2))
    met = met.select("vec_id", "table", "part", group.alias("group")).join(coded.select("vec_id", "keys"), "vec_id")
    met = met.join(classes.select("vec_id", "n", "unit"), "vec_id")
    met = met.repartition("group").sortWithinPartitions("group")

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            groups = table.column("group").to_numpy()
            full = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on
            held = table.slice(full)
            if full:
                yield links_of(table.slice(0, full))
        if held is not None and held.num_rows:
            yield links_of(held)

    def links_of(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("vec_id").to_numpy()
        links, root = bucket_links(
            ids, table.column("n").to_numpy(), matrix(table.column("unit")), matrix(table.column("keys"), np.int64),
            table.column("table").to_numpy(), matrix(table.column("part"), np.int64), table.column("group").to_numpy(), least,
        )
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])], names=["vec_id", "links", "root"])

    found = staged(met.select("vec_id", "n", "unit", "keys", "table", "part", "group").mapInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    components = connected_components(found, "vec_id", "root")
    of_class = (
        classes.select("vec_id", "label", "embedding", "n")
        .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"),
        )
    )
    same = (rows["label"] == of_class["_label"]) & (rows["embedding"] == of_class["_embedding"])
    return rows.join(of_class, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links, its group of near duplicates, and whether it is the one to keep."""
    found = near_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
