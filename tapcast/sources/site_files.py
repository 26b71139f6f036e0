"""Parse the small, hand-edited per-site files: training tables and response coefficients.

Column order varies and cells can contain arbitrary text, so lines are split manually and columns are resolved
by header name. Spark's CSV reader would apply one file's schema to all files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from tapcast.functions.dates import parse_date
from tapcast.functions.keys import (
    COEFFICIENT_FILE_PATTERN,
    TRAINING_FILE_PATTERN,
    key_matches,
    extract_key_part,
)
from tapcast.functions.text import (
    cells,
    split_non_blank_lines,
    parse_finite_number,
    index_of,
)
from tapcast.operators.columns import with_column_evaluated_once, with_non_null_column
from tapcast.operators.layout import repartition_by_keys
from tapcast.sources.records import keep_last_line_per_key

# Header names in training files.
DATE_HEADER = "Date"
MEASURE_HEADERS = {
    "aquifer": "Aquifer",
    "pe": "PE",
    "tmax": "Tmax",
    "sun": "Sun",
    "wvrain": "WVRain",
    "kerburnrain": "KerburnRain",
}
RESTRICTION_HEADER = "Restriction level"
FREE_TEXT_HEADERS = ("Estimated", "Remark")

# Header names of the coefficients in use: four for temperature and two for rain.
COEFFICIENT_HEADERS = {
    "c1": "x1",
    "c2": "x2",
    "c3": "x3",
    "c4": "x4",
    "cp1": "x7",
    "cp2": "x8",
}


def parse_files_with_header(objects: DataFrame) -> DataFrame:
    """Return one row per object that has a header, with its `header` cells and non-blank data `lines`.

    Files are repartitioned by key before their lines are exploded, so per-file aggregations over their cells
    need no further shuffle.
    """
    files = with_column_evaluated_once(
        repartition_by_keys(objects, ["object_key"]),
        "lines",
        split_non_blank_lines("body_text"),
    )
    return (
        files.filter(size("lines") > 0)
        .withColumns(
            {
                "header": cells(get("lines", 0)),
                "lines": F.slice("lines", 2, size("lines")),
            }
        )
        .drop("body_text")
    )


def training_files(bucket_objects: DataFrame) -> DataFrame:
    """Parse the training files with `parse_files_with_header` and add the `site_label` from each file name."""
    files = parse_files_with_header(
        bucket_objects.filter(key_matches(TRAINING_FILE_PATTERN))
    )
    return files.withColumn("site_label", extract_key_part(TRAINING_FILE_PATTERN))


def file_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data line, with `cells` padded or truncated to the header length.

    A file without data lines yields one row with null `cells`.
    """
    lines_df = files.withColumn("line", explode_outer("lines")).drop("lines")
    lines_df = lines_df.withColumn("fields", split("line", ","))
    aligned_cells = transform(
        "header", lambda _, index: coalesce(trim(get("fields", index)), lit(""))
    )
    return lines_df.withColumn(
        "cells", when(col("fields").isNotNull(), aligned_cells)
    ).drop("line", "fields")


def count_cell_values(files: DataFrame) -> DataFrame:
    """Count the occurrences (`n`) of each `cell` value per file and column.

    A file without data lines yields one row per column, with a null `cell` and `n` of 0.
    """
    cells_df = file_lines(files).select(
        "*", posexplode("header").alias("at", "column_name")
    )
    cells_df = cells_df.withColumns(
        {"column_no": col("at") + 1, "cell": get("cells", col("at"))}
    )
    group_keys = ("object_key", "site_label", "column_no", "column_name", "cell")
    return cells_df.groupBy(*group_keys).agg(count("cell").alias("n"))


def parse_training_days(files: DataFrame) -> DataFrame:
    """Parse training files into typed columns, keeping the last line per file and valid date."""
    label = col("site_label")
    headers = MEASURE_HEADERS | {
        "stat": concat(label, lit(" stat")),
        "restriction_level": RESTRICTION_HEADER,
        "demand": label,
    }
    column_positions = {
        name: index_of("header", header)
        for name, header in {"date": DATE_HEADER, **headers}.items()
    }
    lines_df = files.withColumns(column_positions).select(
        "*", posexplode("lines").alias("line_no", "line")
    )
    lines_df = lines_df.withColumn("fields", split("line", ","))
    typed_df = with_non_null_column(
        lines_df, "date", parse_date(get("fields", col("date")))
    ).withColumns(
        {name: parse_finite_number(get("fields", col(name))) for name in headers}
    )
    return keep_last_line_per_key(
        typed_df, ["object_key", "site_label", "date"], list(headers)
    ).drop("line_no")


def parse_coefficient_files(bucket_objects: DataFrame) -> DataFrame:
    """Return one row per coefficient file, with the `site_name` from its object key and its coefficients."""

    def split_fields(line_index: int) -> Column:
        return cells(translate(get("lines", line_index), '"', ""))

    files = (
        bucket_objects.filter(key_matches(COEFFICIENT_FILE_PATTERN))
        .withColumn("lines", split_non_blank_lines("body_text"))
        .withColumns({"header": split_fields(0), "values": split_fields(1)})
    )
    return files.select(
        extract_key_part(COEFFICIENT_FILE_PATTERN).alias("site_name"),
        *[
            parse_finite_number(get("values", index_of("header", header))).alias(name)
            for name, header in COEFFICIENT_HEADERS.items()
        ],
    )
