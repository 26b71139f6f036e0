"""Per-site train/test splits, cross-validation folds and sampling.

Rows are randomised by sorting on a seeded hash of their keys. Unlike `rand`, this does not depend on row order,
partitioning, other sites or task retries.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    when,
    xxhash64,
)

from tapcast.domain import FOLDS, MIN_MODEL_ROWS, SEED
from tapcast.operators.features import SITE_SERIES


def split_label(is_train: Column) -> Column:
    """Return `train` where `is_train` is true, otherwise `test`."""
    return when(is_train, "train").otherwise("test")


def is_in_first_fraction(fraction: float) -> Column:
    """Check whether a row is in the first `fraction` of its site's rows by date, using a double-precision cutoff."""
    return expr(f"{SITE_SERIES.row_no} <= floor({SITE_SERIES.length} * {fraction}D)")


def random_order_window(
    partition_keys: Sequence[str], salt: str, seed: int = SEED
) -> WindowSpec:
    """Return a window that orders each partition pseudo-randomly. Different salts give independent orderings."""
    sort_key = xxhash64(lit(seed), lit(salt), "site_id", "obs_date")
    return Window.partitionBy(*partition_keys).orderBy(sort_key, "obs_date")


def with_stratified_split(
    days: DataFrame, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add `stratum`, `n_stratum` and a random `split` that trains on `train_fraction` of each restriction level."""
    days = days.withColumn("stratum", coalesce("restriction_level", lit(0)))
    window = random_order_window(["site_id", "stratum"], "split", seed)
    stratum_size = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_train = row_number().over(window) <= floor(
        stratum_size * lit(Decimal(str(train_fraction)))
    )
    return days.withColumns({"n_stratum": stratum_size, "split": split_label(is_train)})


def with_split(
    days: DataFrame, method: str, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add a train/test `split` column using the `time` or `stratified` method."""
    if method == "time":
        return days.withColumn(
            "split", split_label(is_in_first_fraction(train_fraction))
        )
    if method == "stratified":
        return with_stratified_split(days, train_fraction, seed).drop(
            "stratum", "n_stratum"
        )
    raise ValueError(f"Unknown split method {method!r}; use 'time' or 'stratified'.")


def fold(
    partition_keys: Sequence[str], n_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Randomly assign each group's rows to 0-based folds whose sizes differ by at most one."""
    return (
        row_number().over(random_order_window(partition_keys, "fold", seed)) - 1
    ) % n_folds


def filter_sites_by_min_rows(
    days: DataFrame, min_rows: int = MIN_MODEL_ROWS
) -> DataFrame:
    """Keep only the sites with at least `min_rows` rows, the minimum needed for modelling."""
    return (
        days.withColumn("_n", expr(SITE_SERIES.length))
        .filter(col("_n") >= min_rows)
        .drop("_n")
    )
