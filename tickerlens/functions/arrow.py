"""Arrow-batched per-row helpers: run a small Python function over record batches.

Key columns pass through untouched as Arrow arrays; only the columns the
function needs are converted to Python values, and only the computed columns
are built back.  Spark plans this as one MapInArrow node with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def to_arrow_type(dt: T.DataType) -> pa.DataType:
    """Arrow type of a Spark type, for the output batches of an Arrow map stage."""
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(to_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, to_arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.MapType):
        return pa.map_(to_arrow_type(dt.keyType), to_arrow_type(dt.valueType))
    raise TypeError(f"unsupported type for an Arrow map stage: {dt}")


# Rows turned into Python values at once hold about this many bytes of input (or are one long row).
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, inputs: list[str], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch where its ``inputs`` columns reach about ``size`` bytes; no row is cut or lost."""
    held = batch.select(inputs).nbytes
    texts = [c for c in inputs if pa.types.is_string(batch.schema.field(c).type)]
    if held <= size or not texts:
        rows = max(batch.num_rows * size // max(held, 1), 1)
        yield from (batch.slice(begin, rows) for begin in range(0, batch.num_rows, rows))
        return
    begin = total = 0
    lengths = (pc.fill_null(pc.binary_length(batch.column(c)), 0).to_pylist() for c in texts)
    for row, length in enumerate(map(sum, zip(*lengths))):
        if total and total + length > size:
            yield batch.slice(begin, row - begin)
            begin, total = row, 0
        total += length
    yield batch.slice(begin)


def arrow_map(df: DataFrame, keep: list[str], inputs: list[str], fn, outputs: T.StructType) -> DataFrame:
    """Apply ``fn`` to batches of ``inputs`` and return ``keep`` columns plus ``outputs``.

    ``fn`` receives a dict of column name -> list of Python values and returns
    a dict of output name -> list of values, one per input row.  However many
    rows Spark sends at once, ``fn`` gets few of them if they are long, so a
    worker's memory does not grow with its partition.
    """
    from tickerlens.session import ship_package

    ship_package(df.sparkSession)
    keep_fields = [df.schema[c] for c in keep]
    out_schema = T.StructType(keep_fields + list(outputs.fields))
    out_types = [(f.name, to_arrow_type(f.dataType)) for f in outputs.fields]
    selected = df.select(*dict.fromkeys(keep + inputs))

    def mapped(batch):
        result = fn({name: batch.column(name).to_pylist() for name in inputs})
        arrays = [batch.column(name) for name in keep]
        arrays += [pa.array(result[name], type=typ) for name, typ in out_types]
        return pa.RecordBatch.from_arrays(arrays, names=keep + [name for name, _ in out_types])

    def run(batches):
        for batch in batches:
            yield from map(mapped, slices(batch, inputs))
            del batch  # or it would be held while the next one is read

    return selected.mapInArrow(run, out_schema)
