"""Read wide-format CSV sheets whose header names one column per site in an area."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_substr,
    split,
    struct,
    transform,
    trim,
    when,
)

from tapcast.domain import MEASURES, SITE_COLUMNS, STAT_COLUMNS
from tapcast.functions.keys import (
    CLIMATE_FILE_PATTERN,
    DEMAND_FILE_PATTERN,
    FACTOR_FILE_PATTERN,
    key_matches,
    site_label,
)
from tapcast.functions.text import cells, parse_finite_number, index_of, lines
from tapcast.operators.columns import with_column_evaluated_once
from tapcast.operators.layout import repartition_by_keys
from tapcast.operators.slots import (
    get_slot_value,
    map_slot_positions,
    find_unmatched_labels,
)
from tapcast.sources.records import keep_last_line_per_key
from tapcast.sources.site_files import DATE_HEADER, MEASURE_HEADERS
from tapcast.sources.tables import with_file_id
from tapcast.sources.workspace import stage


class SheetSpec(NamedTuple):
    """The object key pattern and non-site columns of one sheet type.

    `headers` maps output column names to source headers. The first is required, and `is_usable` validates each line
    by its value in that column. With `newest_only`, a sheet supersedes earlier sheets for the same area.
    """

    keys: str
    headers: Mapping[str, str]
    newest_only: bool = True
    is_usable: Callable[[Column], Column] = lambda cell: lit(True)


CLIMATE = SheetSpec(
    CLIMATE_FILE_PATTERN,
    {"date_text": DATE_HEADER, "day_of_year": "Day of Year", **MEASURE_HEADERS},
    False,
)
DEMAND = SheetSpec(DEMAND_FILE_PATTERN, {"date_text": DATE_HEADER})
FACTORS = SheetSpec(
    FACTOR_FILE_PATTERN,
    {"month_no": "month"},
    is_usable=lambda cell: cell.rlike(r"^(?:0?[1-9]|1[0-2])\z"),
)


class SheetReader:
    """Parse and validate sheets of one type from an object table.

    Blank lines are skipped but counted in `line_no`, and the first non-blank line is the header. Cells are trimmed,
    and the leftmost of any duplicate columns is used. Site columns match on site name, with or without parentheses.
    """

    def __init__(self, objects: DataFrame, sites: DataFrame, kind: SheetSpec):
        self._sites, self._kind = sites, kind
        self._required = next(iter(kind.headers.values()))
        self._texts = stage(
            self._split(
                repartition_by_keys(
                    with_file_id(objects.filter(key_matches(kind.keys))), ["file_id"]
                )
            )
        )
        self.files = stage(self._judge(self._texts.drop("lines")))
        self.accepted = self.files.filter("reason IS NULL")

    def rows(self, site_columns: Sequence[str]) -> DataFrame:
        """Return the valid lines of accepted sheets, with slots as numbers and other cells as strings (null if empty)."""
        valid_df = (
            self._lines().filter("is_usable").withColumn("fields", split("line", ","))
        )
        string_columns = {
            name: nullif(trim(get("fields", col(name))), lit(""))
            for name in self._kind.headers
        }
        numeric_columns = {
            name: parse_finite_number(get("fields", col("places")[index]))
            for index, name in enumerate(site_columns)
        }
        return valid_df.withColumns(string_columns | numeric_columns)

    def set_aside(self) -> DataFrame:
        """Report each `part` (file, column or line) excluded from `rows`, with its rejection `reason`."""
        columns = _explode_header_labels(self.accepted)
        position = col("place")
        is_first_occurrence = (
            index_of(transform("header", site_label), col("site_label")) == position
        )
        is_spec_column = col("name").isin(*self._kind.headers.values()) & (
            index_of("header", col("name")) == position
        )
        unmatched_df = find_unmatched_labels(
            columns.filter(~is_spec_column), self._sites, "place"
        )
        rejections = (
            (self.files.filter("reason IS NOT NULL"), lit("file"), col("reason")),
            (
                unmatched_df,
                format_string("column %d: %s", col("place") + 1, "name"),
                when(is_first_occurrence, col("reason")).otherwise(
                    "repeats an earlier column"
                ),
            ),
            (
                self._lines().filter("NOT is_usable"),
                format_string("line %d: %s", "line_no", "line"),
                lit(f"no valid {self._required}"),
            ),
        )
        reports = (
            df.select("file_id", "object_key", part, reason)
            for df, part, reason in rejections
        )
        return reduce(DataFrame.union, reports).toDF(
            "file_id", "object_key", "part", "reason"
        )

    def _split(self, objects: DataFrame) -> DataFrame:
        def validate_line(line: Column) -> Column:
            cell = trim(get(split(line["line"], ","), col("required_place")))
            return line.withField(
                "is_usable", coalesce(self._kind.is_usable(cell), lit(False))
            )

        numbered_lines = transform(
            lines("body_text"), lambda line, index: struct(index + 1, line)
        )
        non_blank_lines = F.filter(
            numbered_lines.cast("array<struct<line_no long, line string>>"),
            lambda row: trim(row.line) != "",
        )
        files = with_column_evaluated_once(
            objects, "lines", non_blank_lines
        ).withColumn("header", cells(get("lines", 0)["line"]))
        files = with_column_evaluated_once(
            files, "required_place", index_of("header", self._required)
        )
        files = files.withColumn(
            "lines", transform(F.slice("lines", 2, array_size("lines")), validate_line)
        )
        return files.drop("body_text").withColumn(
            "has_data", array_contains("lines.is_usable", True)
        )

    def _judge(self, files: DataFrame) -> DataFrame:
        rejection_reason = (
            when(isnull("header"), "no header")
            .when(col("required_place") < 0, f"no {self._required} column")
            .when(isnull("area_id"), "no column of a registered site")
            .when(~col("has_data"), "no usable line")
        )
        slot_positions = map_slot_positions(
            _explode_header_labels(files), self._sites, "place", "file_id"
        )
        files = files.join(slot_positions, "file_id", "left").withColumn(
            "reason", rejection_reason
        )
        if not self._kind.newest_only:
            return files
        latest_file = F.max(struct("modified_at", "file_id", "object_key")).alias(
            "latest"
        )
        files = files.join(
            files.filter("reason IS NULL").groupBy("area_id").agg(latest_file),
            "area_id",
            "left",
        )
        superseded_reason = (
            "if(file_id != latest.file_id, 'superseded by ' || latest.object_key, NULL)"
        )
        return files.withColumn(
            "reason", expr(f"coalesce(reason, {superseded_reason})")
        ).drop("latest")

    def _lines(self) -> DataFrame:
        column_positions = {
            name: index_of("header", header)
            for name, header in self._kind.headers.items()
        }
        sheets = self._texts.select("file_id", "lines").join(
            self.accepted.withColumns(column_positions), "file_id"
        )
        return sheets.select("*", inline("lines")).drop("lines")


def to_climate_days(reader: SheetReader) -> DataFrame:
    """Convert `CLIMATE` sheets to `climate_days` rows. Each file version counts as a separate upload."""
    return reader.rows(STAT_COLUMNS).select(
        col("file_id").alias("upload_id"),
        *("line_no", "area_id"),
        col("object_key").alias("file_key"),
        col("modified_at").alias("uploaded_at"),
        "date_text",
        regexp_substr("day_of_year", lit(r"^\d{1,3}\z"))
        .cast("int")
        .alias("day_of_year"),
        *[parse_finite_number(col(name)).alias(name) for name in MEASURES],
        *STAT_COLUMNS,
    )


def to_observed_demand(reader: SheetReader) -> DataFrame:
    """Convert `DEMAND` sheets to `observed_demand` rows."""
    return reader.rows(SITE_COLUMNS).select(
        "area_id", "line_no", "date_text", *SITE_COLUMNS
    )


def to_month_factors(reader: SheetReader, sites: DataFrame) -> DataFrame:
    """Convert `FACTORS` sheets to `month_factors` rows, using the last line per month for each site with a column."""
    valid_df = reader.rows(SITE_COLUMNS).withColumn(
        "month_no", col("month_no").try_cast("int")
    )
    deduplicated_df = keep_last_line_per_key(
        valid_df, ["area_id", "places", "month_no"], SITE_COLUMNS
    )
    matched_df = deduplicated_df.join(sites, "area_id").filter(
        "places[slot - 1] IS NOT NULL"
    )
    return matched_df.select(
        "site_id", "month_no", get_slot_value(SITE_COLUMNS).alias("cm")
    )


def _explode_header_labels(files: DataFrame) -> DataFrame:
    return files.select("*", posexplode("header").alias("place", "name")).withColumn(
        "site_label", site_label("name")
    )
