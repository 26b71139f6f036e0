"""Data profiling jobs for raw training files, per-site daily training data and scenarios."""

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from tapcast.domain import MEASURES, SCORING_FEATURES
from tapcast.functions.keys import TRAINING_FILE_PATTERN, extract_key_part
from tapcast.functions.stats import estimate_distinct_count
from tapcast.functions.text import nan_to_null
from tapcast.operators import file_profile, site_profile
from tapcast.operators.features import BUNDLE_KEYS, REPLICATE_SERIES, with_bundle
from tapcast.operators.layout import repartition_by_keys, repartition_by_size
from tapcast.operators.splits import filter_sites_by_min_rows
from tapcast.plans.feature_tables import build_training_table
from tapcast.sources.records import site_days, deduplicate
from tapcast.sources.sinks import (
    overwrite_datasets,
    overwrite_and_read_datasets,
    write_csv_report,
    write_table,
)
from tapcast.sources.site_files import count_cell_values, file_lines, training_files
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import resolve_output_folder, stage

SAMPLE_ROWS = 10

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each raw training file: its size, duplicate lines, and missing and invalid cells."""
    return file_profile.summary(file_lines(_read_training_files(spark, data_dir)))


def column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer whether each column of each raw training file is numeric, categorical, binary, text or datetime.

    Also writes the `problem_types` report, with the problem type inferred from each file's target column.
    """
    roles_df = stage(
        file_profile.roles(count_cell_values(_read_training_files(spark, data_dir)))
    )
    problem_types_df = file_profile.problem_types(
        roles_df, target=extract_key_part(TRAINING_FILE_PATTERN)
    )
    write_csv_report(
        problem_types_df,
        f"{resolve_output_folder(spark, output_dir)}/problem_types",
        ["object_key"],
    )
    return roles_df


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of each raw training file by their percentages of missing and invalid values."""
    return file_profile.gaps(count_cell_values(_read_training_files(spark, data_dir)))


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values and estimate distinct words in each column of each raw file."""
    return file_profile.cardinality(
        count_cell_values(_read_training_files(spark, data_dir))
    )


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which expected feature and target columns are present in each site's training file."""
    return file_profile.check_column_availability(
        count_cell_values(_read_training_files(spark, data_dir))
    )


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, mean, median, range and outlier percentage per site and numeric feature."""
    return site_profile.feature_statistics(_read_site_days(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's demand: missing values, mean, median, range, skewness, kurtosis and outliers."""
    return site_profile.target_statistics(_read_site_days(spark, data_dir))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List demand and weather outliers, based on their distance from the site's median."""
    return site_profile.find_outliers(_read_site_days(spark, data_dir))


def target_histogram(
    spark: SparkSession, data_dir: str, bins: int = site_profile.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of each site's demand, with separate bins for low and high outliers."""
    return site_profile.compute_target_histogram(_read_site_days(spark, data_dir), bins)


def row_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Randomly sample training rows from each site for inspection."""
    return site_profile.sample(_read_site_days(spark, data_dir), size)


def prediction_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their univariate predictive power for each site's demand."""
    return site_profile.feature_power(_read_site_days(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measured columns per site to identify redundant features."""
    return site_profile.correlations(_read_site_days(spark, data_dir))


def derived_feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, leaders: int = 10
) -> DataFrame:
    """Profile the distribution and predictive power of the 36 features used by each site's demand models.

    Also writes the correlations among each site's top `leaders` features by predictive power, to show redundancy.
    """
    output_path = resolve_output_folder(spark, output_dir)
    tables = Tables(spark, data_dir)
    training_df = build_training_table(tables).selectExpr(
        "site_id", "obs_date", *SCORING_FEATURES, "demand"
    )
    training_df = repartition_by_keys(
        stage(filter_sites_by_min_rows(training_df.dropna(subset="demand"))),
        ["site_id"],
    )
    feature_power_df = site_profile.feature_power(
        training_df, {name: name for name in SCORING_FEATURES}
    )
    profile_df = site_profile.profile_distributions(training_df, SCORING_FEATURES).join(
        feature_power_df, ["site_id", "feature"]
    )
    profile_df = overwrite_and_read_datasets(
        repartition_by_keys(profile_df, ["site_id"]),
        f"{output_path}/feature_profile",
        ["site_id"],
        tables["sites"],
    )
    correlations_df = site_profile.correlate_top_features(
        training_df, SCORING_FEATURES, profile_df.filter(f"power_rank <= {leaders:d}")
    )
    overwrite_datasets(
        correlations_df,
        f"{output_path}/leading_feature_correlations",
        ["site_id"],
        tables["sites"],
    )
    return profile_df


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every training day using a per-site isolation forest."""
    return site_profile.anomalies(
        repartition_by_keys(_read_site_days(spark, data_dir), ["site_id"])
    )


def scenario_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scenario's raw weather across all its replicates.

    Scenario size is unbounded, so percentiles and distinct counts are approximated with mergeable sketches.
    """
    days_df = repartition_by_size(
        with_bundle(Tables(spark, data_dir)["scenario_days"]), BUNDLE_KEYS
    )
    days_df = deduplicate(days_df, [*REPLICATE_SERIES.keys, "year_no", "day_of_year"])
    days_df = days_df.withColumns({name: nan_to_null(name) for name in MEASURES})
    profile_exprs = [
        expr(
            f"""struct('{name}' AS measure, count({name}) AS n_values, count(*) - count({name}) AS n_missing,
                avg({name}) AS mean, min({name}) AS min, max({name}) AS max,
                percentile_approx({name}, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY}) AS knots)"""
        ).withField("n_distinct", estimate_distinct_count(col(name)))
        for name in MEASURES
    ]
    profiles_df = days_df.groupBy("scenario").agg(
        array(*profile_exprs).alias("profiles")
    )
    return profiles_df.select("scenario", inline("profiles")).selectExpr(
        *("scenario", "measure", "n_values", "n_missing", "mean", "min", "max"),
        *("knots[0] AS p05", "knots[1] AS median", "knots[2] AS p95", "n_distinct"),
    )


def data_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile of every raw training file and every site's training data as one long-format table.

    Each row holds one `metric` for a `subject` (such as a column, bin or day), report `section` and `dataset`
    (a file's object key, or `site <id>`). The anomaly section lists each site's ten most anomalous days.
    """
    days_df = site_days(
        repartition_by_size(Tables(spark, data_dir)["training_days"], ["site_id"])
    )
    # Unlike staging, caching preserves partitioning and sort order, so no section reshuffles this data.
    days_df = days_df.sortWithinPartitions("site_id", "obs_date").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        days_df.count()
        report_df = _build_exploration_report(
            _read_training_files(spark, data_dir), days_df
        )
        return write_table(
            report_df,
            f"{resolve_output_folder(spark, output_dir)}/exploration",
            ["section"],
        )
    finally:
        days_df.unpersist()


def _build_exploration_report(files_df: DataFrame, days_df: DataFrame) -> DataFrame:
    value_counts_df = stage(count_cell_values(files_df))
    top_anomalies_df = site_profile.anomalies(days_df).filter(
        col("anomaly_rank") <= SAMPLE_ROWS
    )
    sections = (
        _build_report_section("summary", file_profile.summary(file_lines(files_df))),
        _build_report_section(
            "roles",
            file_profile.roles(value_counts_df),
            ["column_no", "column_name", "role"],
        ),
        _build_report_section(
            "gaps", file_profile.gaps(value_counts_df), ["column_no", "column_name"]
        ),
        _build_report_section(
            "cardinality",
            file_profile.cardinality(value_counts_df),
            ["column_no", "column_name"],
        ),
        _build_report_section("target", site_profile.target_statistics(days_df)),
        _build_report_section(
            "target_histogram",
            site_profile.compute_target_histogram(days_df),
            ["bin_no"],
        ),
        _build_report_section(
            "features", site_profile.feature_statistics(days_df), ["column_name"]
        ),
        _build_report_section(
            "feature_power", site_profile.feature_power(days_df), ["feature"]
        ),
        _build_report_section(
            "correlations", site_profile.correlations(days_df), ["column_a", "column_b"]
        ),
        _build_report_section("anomalies", top_anomalies_df, ["obs_date"]),
        _build_report_section(
            "sample", site_profile.sample(days_df, SAMPLE_ROWS), ["obs_date"]
        ),
    )
    return reduce(DataFrame.union, sections)


def _read_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_files(Tables(spark, data_dir)["bucket_objects"])


def _read_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_days(Tables(spark, data_dir)["training_days"])


def _build_report_section(
    section_name: str, profile_df: DataFrame, subject_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a profile to the report's long format.

    The first column identifies the file or site. All other columns not in `subject_cols` are metrics.
    """
    dataset_col = profile_df.columns[0]
    metric_entries = ", ".join(
        f"'{name}', double({name})"
        for name in profile_df.columns[1:]
        if name not in subject_cols
    )
    return profile_df.selectExpr(
        (
            "object_key AS dataset"
            if dataset_col == "object_key"
            else "concat('site ', site_id) AS dataset"
        ),
        f"'{section_name}' AS section",
        f"concat_ws(' / ', array({', '.join(f'string({name})' for name in subject_cols)})) AS subject",
        f"explode(map({metric_entries})) AS (metric, value)",
    )
