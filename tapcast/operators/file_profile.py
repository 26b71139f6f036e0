"""Data profiling for raw text files with a header row.

Most functions take the output of `count_cell_values`, so each distinct value in a column is classified only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    when,
)

from tapcast.functions.dates import parse_date
from tapcast.functions.stats import estimate_distinct_count, percentage
from tapcast.functions.text import parse_finite_number, is_missing
from tapcast.sources.site_files import DATE_HEADER, FREE_TEXT_HEADERS

COLUMN_KEYS = ("object_key", "column_no", "column_name")

# Columns expected in a complete training file. `{}` is a placeholder for the site label.
EXPECTED_HEADERS = (
    *(
        "doy",
        "month",
        "mday",
        "wday",
        "Season",
        "is_holiday",
        "Tmax",
        "Sun",
        "PE",
        "Aquifer",
        "API",
        "storage",
    ),
    *("Restriction level", "{} fTemp", "{} fPrecp", "{} cm", "{} stat", "{}"),
)

_COLUMN_ROLE_SQL = """CASE
    WHEN n_present = 0 THEN 'empty'
    WHEN n_dates > 0.95 * n_present THEN 'datetime'
    WHEN n_distinct = 2 THEN 'binary'
    WHEN n_distinct <= 10 AND n_present >= 100 THEN 'categorical'
    WHEN n_numbers > 0.95 * n_present THEN 'numeric'
    WHEN n_distinct <= 50 THEN 'categorical'
    WHEN n_numbers > 0.5 * n_present THEN 'numeric'
    ELSE 'text' END"""


def summary(lines_df: DataFrame) -> DataFrame:
    """Return each file's dimensions and percentages of duplicate rows, missing cells and invalid numeric cells."""
    non_numeric_headers = (DATE_HEADER, *FREE_TEXT_HEADERS)
    numeric = F.filter(
        "cells", lambda _, i: ~get("header", i).isin(*non_numeric_headers)
    )
    line_counts_df = lines_df.groupBy("object_key", "header", "cells").agg(
        count("cells").alias("n")
    )

    def count_cells(cells: Column) -> Column:
        return F.sum(col("n") * array_size(cells))

    return line_counts_df.groupBy("object_key").agg(
        F.sum("n").alias("n_rows"),
        F.max(size("header")).alias("n_columns"),
        percentage(F.sum(col("n") - 1), F.sum("n")).alias("duplicate_pct"),
        percentage(
            count_cells(F.filter("cells", is_missing)), count_cells(col("cells"))
        ).alias("missing_pct"),
        percentage(
            count_cells(F.filter(numeric, _is_non_numeric)), count_cells(numeric)
        ).alias("invalid_pct"),
    )


def roles(cell_counts_df: DataFrame) -> DataFrame:
    """Count each column's non-missing, distinct, numeric and date values, and infer its `role` from the counts."""
    cell = col("cell")
    column_stats_df = cell_counts_df.groupBy(*COLUMN_KEYS).agg(
        _count_cells_where(~is_missing(cell)).alias("n_present"),
        count_if(~is_missing(cell)).alias("n_distinct"),
        _count_cells_where(parse_finite_number(cell).isNotNull()).alias("n_numbers"),
        _count_cells_where(parse_date("cell").isNotNull()).alias("n_dates"),
    )
    return column_stats_df.withColumn("role", expr(_COLUMN_ROLE_SQL))


def problem_types(roles_df: DataFrame, target: Column) -> DataFrame:
    """Infer each file's ML problem type from the role of the first column whose name matches `target`."""
    first_match = F.min(when(col("column_name") == target, struct("column_no", "role")))
    problem_type_sql = """CASE target_role
        WHEN 'numeric' THEN 'regression'
        WHEN 'binary' THEN 'binary_classification'
        WHEN 'categorical' THEN 'multiclass_classification'
        ELSE 'unknown' END"""
    targets_df = roles_df.groupBy("object_key").agg(
        first_match["role"].alias("target_role")
    )
    return targets_df.withColumn("problem_type", expr(problem_type_sql))


def gaps(cell_counts_df: DataFrame) -> DataFrame:
    """Compute each column's missing and invalid percentages, and rank the columns worst first within each file."""
    cell = col("cell")
    column_name = col("column_name")
    is_invalid = (
        when(column_name.isin(*FREE_TEXT_HEADERS), is_missing(cell))
        .when(column_name == DATE_HEADER, parse_date("cell").isNull())
        .otherwise(_is_non_numeric(cell))
    )
    percentages_df = (
        cell_counts_df.filter(col("n") > 0)
        .groupBy(*COLUMN_KEYS)
        .agg(
            percentage(_count_cells_where(is_missing(cell)), F.sum("n")).alias(
                "missing_pct"
            ),
            percentage(_count_cells_where(is_invalid), F.sum("n")).alias("invalid_pct"),
        )
    )
    rank_window = Window.partitionBy("object_key").orderBy(
        desc("missing_pct"), desc("invalid_pct"), "column_no"
    )
    return percentages_df.withColumn("worst_rank", row_number().over(rank_window))


def cardinality(cell_counts_df: DataFrame) -> DataFrame:
    """Count each column's non-missing and distinct values, and estimate its number of distinct words."""
    cleaned_df = cell_counts_df.withColumn(
        "cell", when(~is_missing(col("cell")), col("cell"))
    )
    words_df = cleaned_df.select(
        "*", posexplode_outer(split("cell", " +")).alias("word_no", "word")
    )
    return words_df.groupBy(*COLUMN_KEYS).agg(
        _count_cells_where(col("word_no") == 0).alias("n_present"),
        count_if(col("word_no") == 0).alias("distinct_entries"),
        estimate_distinct_count(col("word")).alias("distinct_words"),
    )


def check_column_availability(cell_counts_df: DataFrame) -> DataFrame:
    """Check each file for the expected columns, and count the non-missing values in the first match of each."""
    columns_df = cell_counts_df.groupBy("site_label", *COLUMN_KEYS).agg(
        _count_cells_where(~is_missing(col("cell"))).alias("n_present")
    )
    files_df = columns_df.groupBy("object_key", "site_label").agg(
        expr(
            "sort_array(collect_list(struct(column_no, column_name, n_present))) AS found"
        )
    )
    expected_df = files_df.select(
        "*", posexplode(lit(list(EXPECTED_HEADERS))).alias("at", "pattern")
    )
    expected_df = expected_df.withColumn(
        "column_name", expr("replace(pattern, '{}', site_label)")
    )
    return expected_df.selectExpr(
        "object_key",
        "at + 1 AS expected_no",
        "column_name",
        "array_contains(found.column_name, column_name) AS is_present",
        "coalesce(get(found.n_present, int(array_position(found.column_name, column_name)) - 1), 0) AS n_present",
    )


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def _is_non_numeric(cell: Column) -> Column:
    return parse_finite_number(cell).isNull()
