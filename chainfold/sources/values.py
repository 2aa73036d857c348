"""Small tables made of plain values: configuration, commit markers, empty tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str | T.StructType) -> DataFrame:
    """The `rows` as a table that is part of the query's plan.

    From a plain list Spark makes a table that Python workers on the executors read again
    in every query that uses it; from Arrow columns it needs none.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(list(c)) for c in columns], names=fields.names), fields)
