"""Pair consecutive values without sorting an entire group in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, shiftright


def pair_consecutive_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    shifts: Sequence[int] = (8, 26, 45),
) -> DataFrame:
    """Pair each key's consecutive values in ascending order, returning the key columns, `before` and `after`.

    Values must be non-null integers that are distinct within each key. The smallest is paired with a null `before`
    and the largest with a null `after`. Values are first paired within blocks that share all but the lowest
    `shifts[0]` bits, then block boundaries are paired within progressively larger blocks.
    """
    blocks = df.select(
        *keys, col(value_col).alias("first"), col(value_col).alias("last")
    )
    pairs = []
    for block_id in [
        *(shiftright("first", shift) for shift in shifts),
        isnull("first"),
    ]:
        blocks = blocks.withColumn("block", block_id)
        previous = lag("last").over(Window.partitionBy(*keys, "block").orderBy("first"))
        pairs.append(
            blocks.select(*keys, previous, "first")
            .toDF(*keys, "before", "after")
            .dropna(subset="before")
        )
        blocks = blocks.groupBy(*keys, "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    boundary_pairs = blocks.select(*keys, expr("stack(2, null, first, last, null)"))
    return reduce(DataFrame.union, [*pairs, boundary_pairs])
