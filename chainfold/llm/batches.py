"""Arrow-batched row functions over DataFrames, with bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows taken and handed on at a time, and (roughly) bytes after which made rows are handed on.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few are held as Python objects at once."""
    for batch in batches:
        yield from (batch.slice(at, BATCH_ROWS) for at in range(0, batch.num_rows, BATCH_ROWS))


def add_columns(df: DataFrame, inputs: list[str], make: Callable, ddl: str) -> DataFrame:
    """The rows of `df` with the columns of `ddl` added by `make(*inputs)`, row by row.

    Other columns pass through untouched. A column of `df` that has the name of an added
    one (in any case) is replaced.
    """
    added = T.StructType.fromDDL(ddl)
    taken = {n.lower() for n in added.names}
    keep = [i for i, n in enumerate(df.columns) if n.lower() not in taken]
    lowered = [n.lower() for n in df.columns]
    read = [lowered.index(n.lower()) for n in inputs]
    schema = T.StructType([df.schema.fields[i] for i in keep] + added.fields)
    arrow, n_kept = to_arrow_schema(schema), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = list(zip(*map(make, *(batch.column(i).to_pylist() for i in read))))
            new = [pa.array(values, arrow.field(n_kept + k).type) for k, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *new], names=schema.names)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    """What `make` yields from each partition's rows, both as plain tuples."""
    schema = T.StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in make(rows(batches)):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, bytes | str))
            if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield record_batch(held, arrow)
                held, size = [], 0
        if held:
            yield record_batch(held, arrow)

    return df.mapInArrow(run, schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
