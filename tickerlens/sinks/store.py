"""Table sinks: an append-only news store, a keyed merge store and link manifests.

The keyed store is a Parquet folder partitioned by a hash bucket of its key.
A merge rewrites only the buckets its rows (or the groups it replaces) fall
in: the merged buckets are first written to a staging folder inside the store
(folders starting with '_' are invisible to readers), then swapped in with
dynamic partition overwrite, and the staging folder is removed.  Re-running a
merge with the same input gives the same store, so retries and restarts after
a stop do not duplicate rows.  A merge that stopped during the swap is finished
from its staging folder before the next one begins, so no old row is lost.  A
store takes one merge at a time.  Where a table format with transactional MERGE
(Delta Lake, Iceberg) is available, it is the better home for this store.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
STAGING = "_staging-"
WHOLE, APPLIED = "_whole", "_applied"  # marks in a staging folder: written in full; swapped in by a later run


# -- file-system helpers (driver-side metadata operations only) ----------------
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this module created during the same call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of every file in a folder and its subfolders: equal as long as the data is."""
    fs, p = _fs(spark, folder)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def _list(spark: SparkSession, path: str):
    fs, p = _fs(spark, path)
    return [(s.getPath().getName(), s.getPath().toString(), s.isDirectory()) for s in fs.listStatus(p)]


# -- append store --------------------------------------------------------------
def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows as a new batch of files (Parquet by default, or JSON lines); no key, no merge.

    Files become visible only when the job commits, so a failed write raises
    and leaves no partial batch behind.  Both formats keep a NULL array apart
    from an empty one and a map column as a map.
    """
    df.write.mode("append").format(fmt).save(path)


def read_table_at(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with its fixed schema."""
    return spark.read.schema(schema).format(fmt).load(path).select(*[f.name for f in schema.fields]).na.drop("all")


# -- keyed merge store ---------------------------------------------------------
def bucket_of(keys: list[str], buckets: int = DEFAULT_BUCKETS):
    """Hash bucket of a row's key columns in a keyed store."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, p = _fs(spark, f"{folder}/{name}")
    fs.create(p, True).close()


def _swap_in(spark: SparkSession, path: str, staging: str, schema: T.StructType) -> None:
    """Replace the buckets of the store that the staging folder holds."""
    staged = spark.read.schema(schema).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def finish_merge(spark: SparkSession, path: str) -> bool:
    """Swap in what a merge stopped during its last step left staged; whether there was such a merge.

    Its folder is marked as applied and stays.  A folder that was not written in
    full belongs to a merge that had not touched the store yet, and is left alone.
    """
    if not path_exists(spark, path):
        return False
    finished = False
    for name, staging, is_dir in _list(spark, path):
        if is_dir and name.startswith(STAGING) and path_exists(spark, f"{staging}/{WHOLE}") and not path_exists(spark, f"{staging}/{APPLIED}"):
            _swap_in(spark, path, staging, spark.read.parquet(staging).schema)
            _mark(spark, staging, APPLIED)
            finished = True
    return finished


def merge_into(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: list[str],
    bucket_keys: list[str] | None = None,
    replace: DataFrame | None = None,
    replace_on: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``incoming`` into the keyed store at ``path``.

    Rows of the store matching ``replace`` on ``replace_on`` (by default the
    incoming rows on ``keys``) are removed, then the incoming rows are added:
    an existing key's whole row is replaced and new keys are inserted.  With
    ``replace`` listing whole groups (say every crawl a micro-batch touched)
    and ``replace_on`` their columns, a group's old rows all go even when the
    new input has fewer rows for it.  ``bucket_keys`` chooses the hash bucket
    and must be among ``replace_on`` so a group lives in one bucket.

    Every bucket that is touched is rewritten, one that loses all its rows too:
    each gets a row without values, which readers leave out.  The merged
    buckets are first written in full to a staging folder.  It is removed once
    they are in place; should that last step fail, it stays, the error names it,
    and the next merge finishes it first.
    """
    finish_merge(spark, path)
    bucket_keys = bucket_keys or keys
    replace_on = replace_on or keys
    if not set(bucket_keys) <= set(replace_on) or not set(bucket_keys) <= set(keys):
        raise ValueError("bucket_keys must be among both keys and replace_on")
    # Rows are shuffled once, by bucket; copies of a key meet there.
    incoming = incoming.withColumn(BUCKET, bucket_of(bucket_keys, buckets)).repartition(BUCKET).dropDuplicates([BUCKET, *keys]).persist()
    if replace is None:
        replace_keys = incoming.select(*replace_on, BUCKET)
    else:
        replace_keys = replace.select(*replace_on).distinct().withColumn(BUCKET, bucket_of(bucket_keys, buckets))
    if path_exists(spark, path):
        # At most ``buckets`` numbers: only these folders of the store are read.
        touched = [r[0] for r in replace_keys.select(BUCKET).unionByName(incoming.select(BUCKET)).distinct().collect()]
        stored = spark.read.schema(incoming.schema).parquet(path).na.drop("all", subset=keys)
        existing = stored.filter(F.col(BUCKET).isin(touched))
        kept = existing.join(replace_keys.select(*replace_on), replace_on, "left_anti")
        emptied = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
        merged = kept.unionByName(emptied, allowMissingColumns=True).repartition(BUCKET).unionByName(incoming)
    else:
        merged = incoming
    staging = f"{path}/{STAGING}{uuid.uuid4().hex}"
    merged.write.partitionBy(BUCKET).parquet(staging)
    _mark(spark, staging, WHOLE)
    try:
        _swap_in(spark, path, staging, incoming.schema)
    except Exception as error:
        raise RuntimeError(f"buckets of {path} were not all replaced; their merged rows are in {staging}") from error
    finally:
        incoming.unpersist()
    # Without its mark first, a folder removed by half is never taken for a whole one.
    _remove_own(spark, f"{staging}/{WHOLE}")
    _remove_own(spark, staging)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a keyed store, without its bucket column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields]).na.drop("all")


# -- link manifests ------------------------------------------------------------
def _rename_options(spark, option):
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = option
    return arr


def write_manifests(files: DataFrame, lines: DataFrame, out_dir: str) -> list[str]:
    """Overwrite one text file per row of ``files`` (file) with its lines in ``line_no`` order.

    ``lines`` has (file, line_no, line); each line already ends with a newline.
    Each file's lines are written by one task, then moved to ``out_dir/<file>``.
    A file without lines is left empty.  Returns the file names written.
    """
    spark = lines.sparkSession
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    body = F.regexp_replace("line", r"\n$", "")
    (
        lines.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", body.alias("value"))
        .write.partitionBy("file")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", 0)
        .text(staging)
    )
    written = []
    try:
        jvm = spark.sparkContext._jvm
        hconf = spark.sparkContext._jsc.hadoopConfiguration()
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jvm.org.apache.hadoop.fs.Path(out_dir).toUri(), hconf)
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        for name, full, is_dir in _list(spark, staging):
            if not is_dir or not name.startswith("file="):
                continue
            target_name = unquote(name[len("file="):])
            parts = [p for n, p, d in _list(spark, full) if not d and n.startswith("part-")]
            target = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{target_name}")
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file for manifest {target_name}, found {len(parts)}")
            fc.rename(jvm.org.apache.hadoop.fs.Path(parts[0]), target, _rename_options(spark, overwrite))
            written.append(target_name)
        for row in files.select("file").distinct().toLocalIterator():
            if row.file not in written:
                fs, target = _fs(spark, f"{out_dir}/{row.file}")
                fs.create(target, True).close()
                written.append(row.file)
    finally:
        _remove_own(spark, staging)
    return written
