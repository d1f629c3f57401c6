"""Tables kept in the cluster's shared folder between steps, and running totals over them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``<folder>/<name>.parquet``; also makes this package importable on the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder, for one run's table."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read the finished table instead of computing it again,
    and a lost executor costs no more than the tasks it ran.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(key: str | None) -> Column:
    """The key column from ``keyed_rows``, or without one a new key, which holds only in a table stored with it."""
    return F.col(key) if key else F.monotonically_increasing_id()


def keyed_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df``, stored with a key of its own for each row, so that rows with equal or null ids stay apart; and the key's name."""
    key = free_name(df, "row_key")
    return staged(df.withColumn(key, F.monotonically_increasing_id()), name), key


# Slices that a key's rows are cut into, whatever the cluster: results that depend on the order of rows stay the same on all.
SLICES = 2_048


def with_running_start(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one that have the same keys.

    Rows are ordered by a slice, drawn from a hash of ``order``, and by
    ``order`` and ``ties``, which must tell a key's rows apart, within it; equal runs give equal results.  A key's rows are summed by
    slice first, so a key that holds most of the table is still spread over
    many tasks, and the step over all slices sees one row for each of them.
    ``df`` is read twice and should be a stored table; keys must not be null.
    """
    cut = df.withColumn("_value", value.cast("long")).withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_total"))
    bases = totals.select(*keys, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (
        placed.join(bases, [*keys, "_slice"])
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .select(*df.columns, name)
    )
