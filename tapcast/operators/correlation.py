"""Pairwise correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, when

from tapcast.functions.stats import correlation


def pair_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the `correlation` per key and column pair, over the `n_pairs` rows where both columns are non-null.

    `n_rows` counts all rows for the key, and `n_gaps_a` those where the first column is null. Each row is exploded
    by pair and partially aggregated before the shuffle, which keeps the generated code short for any number of pairs.
    """
    col_names = sorted({name for pair in pairs for name in pair})
    a_indices, b_indices = (
        lit([col_names.index(pair[side]) for pair in pairs]) for side in (0, 1)
    )
    values = array(*[col(name).cast("double") for name in col_names])
    pairs_df = df.select(*keys, values.alias("values")).select(
        "*", posexplode(a_indices).alias("pair", "a")
    )
    pairs_df = pairs_df.withColumn("b", b_indices[col("pair")])
    x = col("values")[col("a")]
    y = col("values")[col("b")]
    pairs_df = pairs_df.withColumns(
        {"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)}
    )
    summary_df = pairs_df.groupBy(*keys, "a", "b").agg(
        count("*").alias("n_rows"),
        count_if(x.isNull()).alias("n_gaps_a"),
        count("x").alias("n_pairs"),
        correlation("x", "y").alias("correlation"),
    )
    label_cols = [
        lit(col_names)[col(side)].alias(f"column_{side}") for side in ("a", "b")
    ]
    return summary_df.select(
        *keys, *label_cols, "n_rows", "n_gaps_a", "n_pairs", "correlation"
    )
