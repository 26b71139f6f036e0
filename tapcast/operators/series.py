"""Lags, null filling and recurrences over daily time series.

Windows are row-based, not date-based, so missing days are skipped. A series has at most one row per calendar day,
so it fits in a single task, and the work scales with the number of series.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapcast.operators.columns import with_sql_columns

# Minimum weight within a block of a decayed sum, large enough that dividing by it does not overflow.
_MIN_WEIGHT = 1e-200


@dataclass(frozen=True)
class Series:
    """The partition keys and ordering column that define a time series.

    The methods return SQL expressions for `with_sql_columns`. All expressions share the same partitioning and
    ordering, so Spark computes the columns of one projection in a single pass.
    """

    keys: tuple[str, ...]
    order: str = "date"

    def over(self, frame: str = "") -> str:
        """Return the OVER clause for the series. Omit `frame` for lag and ranking functions."""
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order} {frame})"
        )

    @property
    def so_far(self) -> str:
        """The cumulative window, up to and including the current row."""
        return self.over("ROWS UNBOUNDED PRECEDING")

    @property
    def whole(self) -> str:
        """The unbounded window covering the entire series."""
        return self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    @property
    def row_no(self) -> str:
        """The 1-based row number within the series."""
        return f"row_number() {self.over()}"

    @property
    def length(self) -> str:
        """The number of rows in the series."""
        return f"count(*) {self.whole}"

    def lag(self, column: str, offset: int) -> str:
        """Return SQL that lags `column` by `offset` rows."""
        return f"lag({column}, {offset}) {self.over()}"

    def padded_lag(self, column: str, offset: int) -> str:
        """Return SQL for a `lag` whose leading nulls are padded with the first non-null value.

        Assumes the column has no nulls after its first value. The result is all null if the series ends before
        the first lagged value would appear.
        """
        padding = f"if(count({column}) {self.whole} > {offset}, first({column}, true) {self.whole}, NULL)"
        return f"coalesce({self.lag(column, offset)}, {padding})"

    def latest(self, column: str) -> str:
        """Return SQL that forward-fills nulls in `column`."""
        return f"last({column}, true) {self.so_far}"

    def prior_sum(self, column: str, window_size: int) -> str:
        """Return SQL summing the previous `window_size - 1` values; null if any of them or the current one is null."""
        return f"if({column} IS NULL, NULL, {' + '.join(self.lag(column, offset) for offset in range(1, window_size))})"

    def trailing_mean(self, column: str, window_size: int) -> str:
        """Return SQL averaging the current and previous `window_size - 1` values; null if any of them is null."""
        return f"({column} + {self.prior_sum(column, window_size)}) / {window_size}"

    def mean_filled(self, *columns: str) -> dict[str, str]:
        """Return SQL per column that imputes nulls with the series mean. An all-null column stays null."""
        return {name: f"coalesce({name}, avg({name}) {self.whole})" for name in columns}

    def carried(self, *columns: str) -> dict[str, str]:
        """Return SQL per column that forward-fills nulls, then backward-fills any leading nulls."""
        return {
            name: f"coalesce({self.latest(name)}, first({name}, true) {self.whole})"
            for name in columns
        }


def with_padded_lags(
    df: DataFrame,
    series: Series,
    lags: Mapping[str, tuple[str, int]],
    extra_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a `padded_lag` for each `name: (column, offset)`, plus the window columns `extra_exprs` in the same pass.

    Lags of the same column share its count and first value, which Spark would otherwise recompute for each lag.
    """
    temp_exprs, lag_exprs, padded_exprs = {}, {}, {}
    for name, (column, offset) in lags.items():
        count_col = f"_count_{column}"
        first_col = f"_first_{column}"
        temp_exprs |= {
            count_col: f"count({column}) {series.whole}",
            first_col: f"first({column}, true) {series.whole}",
        }
        lag_exprs[name] = series.lag(column, offset)
        padded_exprs[name] = (
            f"coalesce({name}, if({count_col} > {offset}, {first_col}, NULL))"
        )
    return with_sql_columns(
        with_sql_columns(df, {**extra_exprs, **temp_exprs, **lag_exprs}), padded_exprs
    ).drop(*temp_exprs)


def with_decayed_sums(
    df: DataFrame, series: Series, sums: Mapping[str, tuple[float, str]]
) -> DataFrame:
    """Add a column `y = decay * previous y + inflow`, starting at 0, for each `name: (decay, inflow SQL)`.

    A window cannot read its own output, but `y[j] = decay**j * sum(inflow[i] / decay**i)` is a running sum.
    The powers would overflow in a long series, so it is split into blocks, and each block adds the decayed
    carry-over from the previous one. Older blocks are ignored, as their contribution is scaled by less than 1e-100.
    """
    preceding_window = series.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    temp_exprs = {}
    block_sum_exprs = {}
    total_exprs = {}
    for name, (decay, inflow) in sums.items():
        block_size = _block_size(decay)
        block_col = f"_block_{block_size}"
        weight_col = f"_weight_{name}"
        temp_exprs |= {
            block_col: f"_index div {block_size}",
            weight_col: f"pow({decay}D, _index % {block_size})",
        }
        block_window = Series((*series.keys, block_col), series.order).so_far
        block_sum_exprs[name] = (
            f"{weight_col} * sum(if(_index = 0, 0, ({inflow}) / {weight_col})) {block_window}"
        )
        carry = f"last(if(_index % {block_size} = {block_size - 1}, {name}, NULL), true) {preceding_window}"
        total_exprs[name] = f"{name} + {decay}D * {weight_col} * coalesce({carry}, 0)"
    for exprs in (
        {"_index": f"{series.row_no} - 1"},
        temp_exprs,
        block_sum_exprs,
        total_exprs,
    ):
        df = with_sql_columns(df, exprs)
    return df.drop("_index", *temp_exprs)


def _block_size(decay: float) -> int:
    """Return a power-of-two block size, so that similar decays share blocks and are summed in one pass."""
    if not 0 < decay < 1:
        raise ValueError(f"A decay must lie strictly between 0 and 1, not {decay}.")
    return 2 ** int(math.log2(max(1.0, math.log(_MIN_WEIGHT, decay))))
