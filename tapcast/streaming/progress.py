"""Monitor the object store to detect when a scenario is ready for consolidation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from tapcast.functions import keys
from tapcast.operators.layout import repartition_by_keys
from tapcast.sources.sinks import read_partitions, read_table, write_datasets
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import resolve_output_folder, stage
from tapcast.streaming.running import run_micro_batches

FILE_KINDS = {
    "input": keys.SCORING_INPUT_PATTERN,
    "output": keys.SCORING_OUTPUT_PATTERN,
    "chunk": keys.CHUNK_OUTPUT_PATTERN,
    "result": keys.SCENARIO_RESULT_PATTERN,
}

_FILE_SCHEMA = "scenario string, kind string, object_key string"
_STATUS_SCHEMA = (
    "scenario string, n_inputs bigint, n_scored bigint, n_chunks bigint, state string"
)


def scoring_progress_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of each scenario's scoring state: `waiting`, `scoring`, `ready` or `consolidated`.

    Files may arrive out of order or more than once. The stream is stateless: each micro-batch merges its files
    into the stored file lists of the affected scenarios and recomputes only their counts. Without `poll_seconds`,
    the job processes the files that arrived since its last run and returns the table.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/scoring_progress"

    def upsert_progress(batch_df: DataFrame, _: int) -> None:
        new_files = stage(batch_df)
        existing_files = read_partitions(
            f"{folder}/files", _FILE_SCHEMA, new_files.select("scenario")
        )
        merged_files = stage(existing_files.unionByName(new_files).distinct())
        write_datasets(
            merged_files.hint("rebalance", "scenario"), f"{folder}/files", ["scenario"]
        )
        write_datasets(
            repartition_by_keys(_aggregate_status(merged_files), ["scenario"]),
            f"{folder}/status",
            ["scenario"],
        )

    objects = Tables(spark, data_dir).stream("bucket_objects", files_per_batch)
    run_micro_batches(
        _classify_scenario_files(objects).writeStream,
        upsert_progress,
        folder,
        poll_seconds,
    )
    return read_table(spark, f"{folder}/status", _STATUS_SCHEMA)


def _classify_scenario_files(objects: DataFrame) -> DataFrame:
    """Return the object keys that belong to a `scenario`, with their file `kind`."""
    matches = [
        when(
            keys.key_matches(pattern),
            struct(
                keys.extract_key_part(pattern).alias("scenario"),
                lit(kind).alias("kind"),
            ),
        )
        for kind, pattern in FILE_KINDS.items()
    ]
    files = objects.select("object_key", inline(array_compact(array(*matches))))
    return files.filter("scenario != '' AND NOT contains(scenario, '/')")


def _aggregate_status(files: DataFrame) -> DataFrame:
    count_exprs = [
        count_if(col("kind") == kind).alias(f"{kind}s") for kind in FILE_KINDS
    ]
    counts_by_key = files.groupBy(
        "scenario", regexp_replace("object_key", f"^{keys.OUTPUT_PREFIX}", "")
    ).agg(*count_exprs)
    totals = counts_by_key.groupBy("scenario").agg(
        *[F.sum(f"{kind}s").alias(f"n_{kind}s") for kind in FILE_KINDS],
        expr("sum(inputs * outputs) AS n_scored"),
    )
    state_expr = """CASE
        WHEN n_results > 0 THEN 'consolidated'
        WHEN n_inputs > 0 AND n_scored = n_inputs THEN 'ready'
        WHEN n_scored > 0 OR n_chunks > 0 THEN 'scoring'
        ELSE 'waiting' END AS state"""
    return totals.selectExpr("scenario", "n_inputs", "n_scored", "n_chunks", state_expr)
