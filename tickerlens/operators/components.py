"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_dir

# Links that a task writes to the shared folder, about, so that few links don't become many small files.
LINKS_PER_FILE = 100_000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that a link names; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour instead (the
    large-star and small-star operations of Kiveris et al., 2014).  Chains
    halve with every round, so long ones need few rounds, and there is no
    limit on their number.  Each round reads and writes links, never whole
    components; the links of a node that has very many are reduced by a partial
    minimum and joined with a single row, which Spark can split.  Links are
    checkpointed in the shared folder every round.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before, count = None, links.count()
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least")
        )
        # Large star: from the smaller end of each link, hang the larger end on the smallest neighbour.
        hung = links.join(nearest, links["low"] == nearest["node"]).select("high", F.col("least").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
        # Small star: a node's smaller neighbours, and the node itself, hang on the smallest of them.
        small = hung.join(lowest, hung["high"] == lowest["node"])
        links = (
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.select(F.col("node").alias("high"), F.col("least").alias("low")))
            .filter("high != low")
            .distinct()
            .coalesce(count // LINKS_PER_FILE + 1)
            .checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(xxhash64(low, high))")).first()
        if state == before:
            break
        before, count = state, state[0]
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
