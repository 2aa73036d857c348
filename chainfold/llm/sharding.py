"""Shards cut from a Hilbert curve over several metadata dimensions.

Each dimension is quantised into cells of about equal row counts, the cells' curve index
orders the rows, and the order is cut into runs of equal length. Neighbours on the curve are
close in every dimension, so files hold narrow ranges of all of them and readers can skip
files by any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainfold.sources.store import new_run_dir

#: Bits for each dimension's cell; all dimensions together stay below 63.
BITS = 6
#: Low bits in which Spark numbers the rows of a partition.
ROW_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of each row of cells (rows, dimensions), after J. Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def text_edges(values: DataFrame, work: str) -> list[str]:
    """The values of the one text column at which its cells of about equal row counts begin.

    Distinct values are counted, then written in order, so that running row counts need no more
    than one written part at a time; only the edges, fewer than the cells, leave the executors.
    """
    counted = values.toDF("value").dropna().groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(work)
    stored = values.sparkSession.read.parquet(work)
    parts = stored.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each written part
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.sum("n").over(before.orderBy("part")).alias("base"), F.sum("n").over(Window.partitionBy()).alias("all"))
    inside = F.sum("n").over(before.partitionBy("part").orderBy("value"))
    ranked = stored.withColumn("inside", inside).join(F.broadcast(bases), "part")
    cell = F.expr(f"(coalesce(base, 0L) + coalesce(inside, 0L)) * {1 << BITS} div all")
    return sorted(r.value for r in ranked.groupBy(cell.alias("cell")).agg(F.min("value").alias("value")).where("cell > 0").collect())


def hilbert_shards(docs: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """`docs` with `size`, `text_crc32`, `shard` and `slot` (place in the shard, without gaps).

    `size` is the text's UTF-8 bytes (null: none) plus eight. Shards hold equally many rows,
    or one more. Nulls take a dimension's lowest cell; ties follow `doc_id` and the text, and
    equal rows any order. The rows are written once, in curve order, and read back. Columns
    of the added names are replaced.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    sized = docs.drop("shard", "slot").withColumns(
        {"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text.cast("binary"))}
    )
    texts = [d for d in dimensions if isinstance(sized.schema[d].dataType, T.StringType)]
    values = {d: F.col(d) if d in texts else F.col(d).cast("double") for d in dimensions}
    numbers = sized.select(*(values[d].alias(d) for d in dimensions if d not in texts))
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = dict(zip(numbers.columns, numbers.approxQuantile(numbers.columns, steps, 0.005))) if numbers.columns else {}
    found |= {d: text_edges(sized.select(d), f"{work}/values_{i}") for i, d in enumerate(texts)}
    edges = [(np.array(sorted(set(found[d])), dtype=object if d in texts else float), "" if d in texts else 0) for d in dimensions]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(e, c.fillna(none), side="right")) for c, (e, none) in zip(columns, edges)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), BITS))

    key, row = (next(n for k in range(len(sized.columns) + 1) if (n := f"{name}_{k}") not in sized.columns) for name in ("curve", "row"))
    ordered = sized.withColumn(key, curve(*values.values()))
    order = [key, "doc_id", "text_crc32"]
    ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        row, F.monotonically_increasing_id()
    ).write.parquet(f"{work}/rows")
    stored = spark.read.parquet(f"{work}/rows")
    part = F.shiftright(row, ROW_BITS)
    counts = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # a row for each written partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("part").alias(f"{row}_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{row}_base"),
        F.sum("n").over(Window.partitionBy()).alias(f"{row}_all"),
    )
    rank = f"({row}_base + ({row} & {(1 << ROW_BITS) - 1}))"
    placed = stored.join(F.broadcast(before), part == F.col(f"{row}_part"))
    placed = placed.withColumn("shard", F.expr(f"int({rank} * {shards} div {row}_all)"))
    first = f"(shard * {row}_all + {shards - 1}) div {shards}"
    return placed.withColumn("slot", F.expr(f"{rank} - {first}")).drop(key, row, *before.columns)
