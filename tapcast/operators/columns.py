"""Helpers for adding columns to a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns. They come last in the result.

    Wide tables are built from SQL strings because every `Column` operation is a round trip to the JVM.
    """
    replaced_cols = ", ".join(name for name in df.columns if name in expressions)
    passthrough_sql = f"* EXCEPT ({replaced_cols})" if replaced_cols else "*"
    return df.selectExpr(
        passthrough_sql, *[f"{sql} AS {name}" for name, sql in expressions.items()]
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into the filters and lambdas that reference it, but does
    not inline the output of a generator such as `explode`.
    """
    return df.withColumn(name, explode(array(expression)))


def with_non_null_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row, and drop the rows where it is null."""
    return with_column_evaluated_once(df, name, expression).filter(
        f"{name} IS NOT NULL"
    )
