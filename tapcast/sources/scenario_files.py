"""Read climate scenario files, which list their column names in a preamble."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tapcast.functions.dates import date_from_day_of_year
from tapcast.functions.keys import SCENARIO_FILE_PATTERN, key_matches, extract_key_part
from tapcast.functions.text import parse_finite_number, index_of, lines, parse_integer
from tapcast.operators.columns import with_column_evaluated_once
from tapcast.operators.layout import (
    join_without_broadcast,
    join_lookup,
    repartition_by_keys,
)
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import stage

# File format: metadata lines, one line per named column, then data lines. Each data line contains the
# replicate, the day of the year and the year, followed by the named columns.
METADATA_LINES = 6
NAMED_COLUMNS = 44
KEY_FIELDS = 3
PREAMBLE_LINES = METADATA_LINES + NAMED_COLUMNS

# Source column names of the weather measures, and the prefix of each site's baseline column.
MEASURE_NAMES = {
    "aquifer": "Aquifer Recharge 12.",
    "pe": "Potential Evaporatio",
    "tmax": "Max temp",
    "sun": "SunshineHrs",
    "wvrain": "WVRain",
    "kerburnrain": "KelburnRain",
}
BASELINE_PREFIX = "PCD_"


class ScenarioFiles(NamedTuple):
    """Per-file metadata (`files`, including `scenario` and `site_labels`) and the parsed `data_lines`."""

    files: DataFrame
    data_lines: DataFrame
    in_splits: bool = False

    @classmethod
    def find(cls, tables: Tables, folder: str | None) -> "ScenarioFiles":
        """Load scenario files from `folder` if given, otherwise from the object table."""
        return (
            cls.in_folder(tables.spark, folder)
            if folder
            else cls.in_store(tables["bucket_objects"])
        )

    @classmethod
    def in_store(cls, bucket_objects: DataFrame) -> "ScenarioFiles":
        """Load scenario files from the object table. Each file is one row, so its lines can stay in one task."""
        files = repartition_by_keys(
            bucket_objects.filter(key_matches(SCENARIO_FILE_PATTERN)), ["object_key"]
        )
        files = files.select("object_key", lines("body_text").alias("lines"))
        files = _with_column_positions(
            files, F.slice("lines", METADATA_LINES + 1, NAMED_COLUMNS)
        )
        lines_df = files.select("*", posexplode("lines").alias("line_no", "line")).drop(
            "lines"
        )
        lines_df = lines_df.withColumn("line_no", col("line_no") + 1)
        return cls(
            files.drop("lines"),
            _with_keys(lines_df.filter(col("line_no") > PREAMBLE_LINES)),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ScenarioFiles":
        """Load the CSV files in a folder. They are read in input splits, so they can be of any size.

        Lines are ordered by split offset and position within the split, which avoids counting earlier splits.
        Preamble lines remain in `data_lines`, where they are flagged as malformed.
        """
        lines_df = spark.read.text(folder, pathGlobFilter="*.csv").selectExpr(
            "'scenarios/' || url_decode(replace(_metadata.file_name, '+', '%2B')) AS object_key",
            "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS place) AS line_no",
            "value AS line",
        )
        row_number = F.row_number().over(
            Window.partitionBy("object_key").orderBy("line_no")
        )
        first_split = lines_df.filter("line_no.split = 0").withColumn(
            "number", row_number
        )
        name_lines = first_split.filter(
            col("number").between(METADATA_LINES + 1, PREAMBLE_LINES)
        )
        preambles = name_lines.groupBy("object_key").agg(
            collect_list(struct("number", "line")).alias("found")
        )
        files = stage(
            _with_column_positions(preambles, sort_array("found")["line"]).drop("found")
        )
        return cls(
            files,
            _with_keys(join_lookup(lines_df, files, ["object_key"], "inner")),
            in_splits=True,
        )

    @classmethod
    def in_tables(cls, tables: Tables) -> "ScenarioFiles":
        """Load scenario files from both the object table and `scenario_lines`, which supports files of any size."""
        objects = tables["bucket_objects"].filter(key_matches(SCENARIO_FILE_PATTERN))
        exploded_df = objects.select(
            "object_key", posexplode_outer(lines("body_text")).alias("at", "line")
        )
        lines_df = exploded_df.selectExpr("object_key", "at + 1L AS line_no", "line")
        lines_df = lines_df.union(
            tables["scenario_lines"].filter(key_matches(SCENARIO_FILE_PATTERN))
        )
        preamble_lines = lines_df.filter(
            coalesce("line_no", lit(0)) <= PREAMBLE_LINES
        ).distinct()
        name_lines = collect_list(
            when(col("line_no") > METADATA_LINES, struct("line_no", "line"))
        )
        preambles = preamble_lines.groupBy("object_key").agg(name_lines.alias("found"))
        files = stage(
            _with_column_positions(preambles, sort_array("found")["line"]).drop("found")
        )
        data_lines = join_lookup(
            lines_df.filter(col("line_no") > PREAMBLE_LINES),
            files,
            ["object_key"],
            "inner",
        )
        return cls(files, _with_keys(data_lines), in_splits=True)

    def staged(self) -> "ScenarioFiles":
        """Materialize the parsed and validated files for jobs that read their lines several times."""
        staged_df = stage(self.data_lines.drop("fields", "site_labels"))
        return ScenarioFiles(
            stage(self.files),
            with_column_evaluated_once(staged_df, "fields", split("line", ",")),
            in_splits=True,
        )

    def labels(self) -> DataFrame:
        """Return one row per file and `site_label`, with its index `stat_no` into the `stats` array of `days`."""
        return self.files.select(
            "object_key", posexplode("site_labels").alias("stat_no", "site_label")
        )

    def per_label(self, days: DataFrame, labels: DataFrame) -> DataFrame:
        """Join `days` to rows derived from `labels()` and extract each label's `stat`.

        A file loaded as a single row already has all its days in one partition, and the join keeps them there.
        A larger file is a hot key that would skew the join.
        """
        if self.in_splits:
            joined_df = join_lookup(days, stage(labels), ["object_key"], "inner")
        else:
            joined_df = join_without_broadcast(days, labels, ["object_key"])
        return joined_df.withColumn("stat", expr("stats[stat_no]"))

    def unusable_lines(self) -> DataFrame:
        """Return the non-blank data lines that failed validation, with the reason in `problem`."""
        invalid_df = self.data_lines.filter("problem IS NOT NULL AND trim(line) != ''")
        return invalid_df.select("object_key", "scenario", "line_no", "line", "problem")

    def days(self) -> DataFrame:
        """Return the last valid line per file, replicate and date, with raw measures and per-site `stats`."""

        def parse_field(index: Column) -> Column:
            return when(
                index >= 0, parse_finite_number(get("fields", index + KEY_FIELDS))
            )

        typed_df = self.data_lines.filter("problem IS NULL").select(
            *("object_key", "scenario", "replicate", "date", "day_of_year", "line_no"),
            transform("measure_places", parse_field).alias("measures"),
            transform("stat_places", parse_field).alias("stats"),
        )
        latest_first = Window.partitionBy("object_key", "replicate", "date").orderBy(
            desc("line_no")
        )
        deduplicated_df = typed_df.withColumn(
            "rank", F.row_number().over(latest_first)
        ).filter("rank = 1")
        measure_exprs = [
            f"measures[{index}] AS {name}" for index, name in enumerate(MEASURE_NAMES)
        ]
        return deduplicated_df.selectExpr(
            "* EXCEPT (line_no, measures, rank)", *measure_exprs
        )


def _with_column_positions(files: DataFrame, name_lines: Column) -> DataFrame:
    """Resolve the positions of the measure and site baseline columns once per file."""

    def extract_site_label(name: Column) -> Column:
        suffix = substr(name, lit(len(BASELINE_PREFIX) + 1))
        return when(name.startswith(BASELINE_PREFIX), translate(suffix, "_", " "))

    return (
        files.withColumn("scenario", extract_key_part(SCENARIO_FILE_PATTERN))
        .withColumn(
            "names",
            transform(name_lines, lambda line: trim(substring_index(line, ",", 1))),
        )
        .withColumn("labels", transform("names", extract_site_label))
        .withColumn("site_labels", array_distinct(array_compact("labels")))
        .withColumn(
            "stat_places",
            transform("site_labels", lambda name: index_of("labels", name)),
        )
        .withColumn(
            "measure_places",
            array(*[index_of("names", name) for name in MEASURE_NAMES.values()]),
        )
        .drop("names", "labels")
    )


def _with_keys(data_lines: DataFrame) -> DataFrame:
    """Split lines into fields and add `replicate`, `day_of_year`, `date` and any validation error as `problem`."""
    parsed_df = with_column_evaluated_once(
        data_lines, "fields", split("line", ",")
    ).withColumns(
        {
            "replicate": parse_integer(get("fields", 0), "bigint"),
            "day_of_year": parse_integer(get("fields", 1)),
            "year_no": parse_integer(get("fields", 2)),
        }
    )
    rejection_reason = (
        when(size("fields") != KEY_FIELDS + NAMED_COLUMNS, "wrong number of fields")
        .when(isnull("replicate"), "no replicate")
        .when(isnull("date"), "impossible date")
    )
    return with_column_evaluated_once(
        parsed_df, "date", date_from_day_of_year("year_no", "day_of_year")
    ).withColumn("problem", rejection_reason)
