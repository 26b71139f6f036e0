"""Aggregate expressions that are safe on constant or empty groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    try_multiply,
    var_pop,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers give a distinct count error of about 1%; small counts are exact.
_SKETCH_BITS = 14


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Unlike variance, this has no floating-point error."""
    return F.min(value) < F.max(value)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(try_multiply(lit(100.0), part), total)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def estimate_distinct_count(value: Column) -> Column:
    """Estimate the number of distinct non-null values with a mergeable, bounded-size HyperLogLog sketch."""
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute an order-independent hash of a group of distinct rows. Unlike a plain hash, null positions affect it."""
    hash_args = ", ".join(f"isnull({name}), {name}" for name in columns)
    return expr(f"bit_xor(xxhash64({hash_args}))")


def error_metrics(actual: str, predicted: str = "prediction") -> list[Column]:
    """Return the `mse`, `rmse`, `mae` and `r2` aggregates. R2 may be negative, and is null for constant actuals."""
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    return [
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    ]
