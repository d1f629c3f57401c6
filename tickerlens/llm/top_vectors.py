"""Exact top-k search by the threshold algorithm of Fagin, Lotem and Naor.

For every dimension the candidates are sorted by that component.  A search
walks all lists in step, from the end that its query favours, scores what it
meets, and knows at every depth how much an unseen candidate can still score:
the query's product with the components at that depth.  It stops as soon as
that bound cannot reach its kth best score.

Candidates are cut into blocks, each with its own lists, and every block
answers all queries; the best of the blocks' answers are the result.  Queries
of one block walk the lists together, so that a step is one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.staging import read_table
from tickerlens.llm.vectors import finite, matrix

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
FIRST_DEPTH = 16


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's k best rows; a row with the query's own id is not a candidate.

    All vectors hold integers; equal scores go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order].astype(np.float64), ids[order]
    n = len(ids)
    lists = np.argsort(rows, axis=0, kind="stable")  # ascending; read from either end
    best = np.full((len(queries), k), np.iinfo(np.int64).min)  # score and place as one number, the smaller id greater
    active, seen, depth = np.arange(len(queries)), np.zeros(n, bool), 0
    while len(active) and depth < n:
        last, depth = depth, min(max(FIRST_DEPTH, 2 * depth), n)
        met = np.unique(np.concatenate([lists[last:depth].ravel(), lists[n - depth : n - last].ravel()]))
        new = met[~seen[met]]
        seen[new] = True
        wanted = queries[active].astype(np.float64)
        keys = (wanted @ rows[new].T).astype(np.int64) * n + (n - 1 - new)
        keys[query_ids[active][:, None] == ids[new][None, :]] = np.iinfo(np.int64).min
        both = np.hstack([best[active], keys])
        best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        dims = np.arange(rows.shape[1])
        highest, lowest = rows[lists[n - depth], dims], rows[lists[depth - 1], dims]
        bound = np.maximum(wanted, 0) @ highest + np.minimum(wanted, 0) @ lowest
        kth = best[active].min(axis=1)
        active = active[(kth == np.iinfo(np.int64).min) | (kth // n <= bound)]
    query, place = np.nonzero(best != np.iinfo(np.int64).min)
    found = best[query, place]
    return query_ids[query], ids[n - 1 - found % n], found // n


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest inner products: (query_id, rank, vec_id, score).

    Both tables hold (vec_id, vector) with integer vectors of one length.  All
    queries meet all candidates, block by block; with fewer than k candidates
    all are returned, and with none no rows.
    """
    blocks, groups = (-(-df.count() // size) or 1 for df, size in ((candidates, BLOCK_ROWS), (queries, QUERY_ROWS)))
    hashed = F.xxhash64("vec_id")
    all_blocks, all_groups = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"), F.pmod(hashed, F.lit(groups)).cast("int").alias("group"), all_blocks.alias("block"))
    held = candidates.select("vec_id", "vector", F.lit(False).alias("asks"), all_groups.alias("group"), F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), matrix(table.column("vector"), np.int64)
        found = threshold_search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k) if 0 < asks.sum() < len(asks) else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    found = asked.unionByName(held).groupBy("block", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embedding: str) -> Column:
    """Each component as floor(1024 x), computed in double precision."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * 1024))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings with the highest integer inner product for every hundredth embedding."""
    rows = read_table(spark, folder, "embeddings").filter(finite("embedding")).select("vec_id", quantised("embedding").alias("vector"))
    return top_vectors(rows.filter(F.col("vec_id") % 100 == 0), rows)
