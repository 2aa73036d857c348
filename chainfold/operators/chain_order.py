"""Running values in chain order that no single key can slow down.

A key's rows are cut into block buckets. Windows run inside a bucket, each bucket is summed up
in one row, and a second window over those few rows carries the values from bucket to bucket.
A vault or chain with a large share of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BLOCKS = 10_000


def running(
    df: DataFrame, keys: list[str], sums: tuple[str, ...] = (), latest: tuple[str, ...] = (),
    before: bool = False, start: int | None = None, bucket_blocks: int = BUCKET_BLOCKS,
) -> DataFrame:
    """`df` with `<c>_sum` for each of `sums` and `<c>_latest` for each of `latest`, per key up to every row.

    Rows follow each other by `_seq`; with `before` a row's own values are left out. NULLs add
    nothing to a sum and are passed over by the latest value. While there was no value yet, the
    latest one is NULL and a sum is `start`. A sum that needs more than 38 digits is NULL from then on.
    """
    own = [*keys, "_bucket"]
    inside = Window.partitionBy(*own).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)

    def parts(c: str) -> dict[str, Column]:
        return {f"_s_{c}": F.try_sum(c), f"_n_{c}": F.count(c)}

    local = df.withColumn("_bucket", F.floor(F.col("block_number") / bucket_blocks)).withColumns(
        {k: v.over(inside) for c in sums for k, v in parts(c).items()}
        | {f"_l_{c}": F.last(c, ignorenulls=True).over(inside) for c in latest}
    )
    # grouped as `local` is partitioned, so that the rows are shuffled once for both
    buckets = local.groupBy(*own).agg(
        *(v.alias(f"_b{k}") for c in sums for k, v in parts(c).items()),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(f"_b_l_{c}") for c in latest),
        F.lit(1).alias("_one"),
    )

    def lost(prefix: str, c: str) -> Column:
        """Whether a sum of some values is past 38 digits."""
        return F.col(f"{prefix}_s_{c}").isNull() & (F.coalesce(f"{prefix}_n_{c}", F.lit(0)) > 0)

    carried = buckets.select(
        *own,
        *(F.try_sum(f"_b_s_{c}").over(earlier).alias(f"_p_s_{c}") for c in sums),
        *(F.sum(f"_b_n_{c}").over(earlier).alias(f"_p_n_{c}") for c in sums),
        *(F.max(lost("_b", c)).over(earlier).alias(f"_p_x_{c}") for c in sums),
        *(F.last(f"_b_l_{c}", ignorenulls=True).over(earlier).alias(f"_p_l_{c}") for c in latest),
    )
    joined = local.join(carried, own)

    def total(c: str) -> Column:
        values = F.col(f"_n_{c}") + F.coalesce(f"_p_n_{c}", F.lit(0))
        unknown = lost("", c) | lost("_p", c) | F.coalesce(f"_p_x_{c}", F.lit(False))
        both = F.try_add(F.coalesce(f"_s_{c}", F.lit(0)), F.coalesce(f"_p_s_{c}", F.lit(0)))
        return F.when(values == 0, F.lit(start)).when(~unknown, both).cast(df.schema[c].dataType)

    return joined.select(
        *df.columns, *(total(c).alias(f"{c}_sum") for c in sums),
        *(F.coalesce(f"_l_{c}", f"_p_l_{c}").alias(f"{c}_latest") for c in latest),
    )
