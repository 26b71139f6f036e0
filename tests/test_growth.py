"""Scalability tests: runtime, disk and memory usage must stay proportional to input size. All data is synthetic."""

import gzip
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tapcast.jobs import discover_jobs
from tapcast.models import isolation
from tapcast.models.trees import BoostingRegressor, Sample, Trees
from tapcast.operators import layout, site_profile
from tapcast.sources import sinks
from tapcast.sources.scenario_files import MEASURE_NAMES
from tests import samples
from tests.compare import to_pandas


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def copied_days(tmp_path, monkeypatch) -> str:
    """Return a data directory with two copies of 120 scenario days and 120 training days (12 tasks per table)."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 20, raising=False)
    scenario_rows = [
        row
        for replicate_id in (1, 9, 20)
        for row in samples.replicate("Final_a", 1, replicate_id, 40)
    ]
    tables = {
        "scenario_days": 2 * scenario_rows,
        "training_days": 2 * samples.history(7, 120),
        "sites": [samples.site(7, 1, 1)],
    }
    return samples.write_tables(tmp_path / "data", **tables)


def partition_count_after_scan(plan: str) -> int | None:
    """Return the shuffle partition count of the first scanned table, or None if it is aggregated before the shuffle."""
    plan_fragment = plan[: plan.index("FileScan")].rpartition("Exchange")[2]
    return (
        None
        if "Aggregate" in plan_fragment
        else int(re.search(r", (\d+)\)", plan_fragment)[1])
    )


def test_quantile_ranks_use_bounded_partitions_and_single_sort(
    spark, copied_days, plan_of
):
    plan = plan_of(discover_jobs()["quantile_extremes"](spark, copied_days))
    assert partition_count_after_scan(plan) == 12 and plan.count("- Sort ") == 1


def test_feature_profiles_do_not_explode_rows(spark, plan_of):
    history = samples.history(1, 150, sun=None, pe=0.1)
    history[3]["stat"], history[4]["stat"] = None, 9000.0
    table = samples.table("training_days", history)
    features = ["tmax", "stat", "sun", "pe"]
    training_df = spark.createDataFrame(table)
    reference_df = table.to_pandas()
    top_features_df = spark.sql(
        "SELECT 1L AS site_id, explode(array('tmax', 'stat', 'pe')) AS feature"
    )
    profile_dfs = (
        site_profile.profile_distributions(training_df, features),
        site_profile.feature_power(training_df, {name: name for name in features}),
        site_profile.correlate_top_features(
            training_df, features, top_features_df.localCheckpoint()
        ),
    )
    assert not any("Generate" in plan_of(df) for df in profile_dfs)
    distributions, power_scores, pairs = map(to_pandas, profile_dfs)
    distributions = distributions.set_index("feature")
    power_scores = power_scores.set_index("feature").power
    assert distributions.n_values.to_dict() == {
        "tmax": 150,
        "stat": 149,
        "sun": 0,
        "pe": 150,
    }
    expected = [
        reference_df.stat.median(),
        100 / 149,
        reference_df.stat.corr(reference_df.demand),
    ]
    assert list(
        distributions.loc["stat", ["median", "outlier_pct", "correlation"]]
    ) == pytest.approx(expected)
    assert power_scores.tmax > 0.8 and power_scores.sun == power_scores.pe == 0
    assert pairs.iloc[:, 1:4].values.tolist() == [
        ["pe", "stat", 149],
        ["pe", "tmax", 150],
        ["stat", "tmax", 149],
    ]
    np.testing.assert_allclose(
        pairs.correlation, [np.nan, np.nan, reference_df.stat.corr(reference_df.tmax)]
    )


def test_scenario_profile_uses_bounded_partitions(spark, copied_days, plan_of):
    profile_df = discover_jobs()["scenario_profile_approx"](spark, copied_days)
    assert (
        partition_count_after_scan(plan_of(profile_df)) == 12
        and list(to_pandas(profile_df).n_values) == [120] * 6
    )


def test_scenario_ingest_does_not_write_one_file_per_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    body = samples.make_scenario_file(
        [*MEASURE_NAMES.values(), "PCD_Mill"], [[1, day, 2030] for day in range(1, 61)]
    )
    data_dir = samples.write_tables(
        tmp_path / "data",
        bucket_objects=[samples.make_stored_object("scenarios/a.csv", body)],
    )
    assert (
        discover_jobs()["scenario_file_ingest"](
            session, data_dir, str(tmp_path)
        ).count()
        == 60
    )
    assert len(list(tmp_path.glob("scenario_rows/*/*.parquet"))) == 1


@pytest.mark.parametrize(("row_share", "left_out"), [(1.0, 0), (0.8, 20)])
def test_boosting_fit_calls_predict_only_on_out_of_bag_rows(
    monkeypatch, row_share, left_out
):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_predict = Trees.predict
    x = rng.normal(size=(100, 3)).astype(np.float32)
    y = rng.normal(size=100)
    monkeypatch.setattr(
        Trees,
        "predict",
        lambda trees, rows: batch_sizes.append(len(rows))
        or original_predict(trees, rows),
    )
    trees = BoostingRegressor(trees=30, max_depth=6, rate=0.5, row_share=row_share).fit(
        x, Sample.of(x), y, rng
    )
    assert (
        sum(batch_sizes) == 30 * left_out
        and np.abs(original_predict(trees, x) - y).mean() < 0.05
    )


def read_table_files(table_dir, suffix: str) -> list[tuple[str, bytes]]:
    """Return the partition directory and decompressed content of each part file, sorted by path."""
    decompress = gzip.decompress if suffix.endswith(".gz") else bytes
    files = sorted(table_dir.rglob(f"part-*{suffix}"))
    return [
        (str(file.parent.relative_to(table_dir)), decompress(file.read_bytes()))
        for file in files
    ]


@pytest.mark.parametrize("ending", [".csv", ".csv.gz"])
def test_csv_output_is_identical_for_new_and_existing_tables(spark, tmp_path, ending):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    columns = (
        "if(id % 2 = 0, 'a/é %', 'b') AS name",
        "nullif(id % 3, 0) AS key",
        "id",
        """concat(id, ',"é"') AS text""",
    )
    df = session.range(100, numPartitions=2).selectExpr(*columns)
    (tmp_path / "existing").mkdir()
    for table_name in ("new", "existing"):
        sinks.write_csv_lines(
            df,
            str(tmp_path / table_name),
            ["name", "key"],
            ["id"],
            5,
            ending == ".csv.gz",
        )
    files = read_table_files(tmp_path / "new", ending)
    assert len(files) == 24 and files == read_table_files(tmp_path / "existing", ending)


def test_failed_write_to_new_table_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(8, numPartitions=4).selectExpr(
        "id", "if(id < 7, 'a', raise_error('broken line')) AS text"
    )
    with pytest.raises(Exception, match="broken line"):
        sinks.write_csv_lines(df, str(tmp_path / "table"), ["id"], ["text"])
    assert not (tmp_path / "table").exists()


def test_partition_discovery_parallelism_is_capped(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    for site_id in range(40 + 4 * sc.defaultParallelism):
        (tmp_path / f"site_id={site_id}").mkdir()
    original_conf = session.conf.getAll
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    sinks.read_table(session, str(tmp_path), "site_id bigint, demand double")
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    assert (
        tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks
        == 4 * sc.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_stream_backlog_writes_one_file_per_partition(spark, tmp_path):
    tables = {
        "sites": [samples.site(7, 1, 1)],
        "training_days": samples.history(7, 120),
    }
    data_dir = samples.write_tables(
        tmp_path / "data", climate_days=samples.make_upload(5, 1, 8), **tables
    )
    assert (
        discover_jobs()["upload_forecast_stream"](
            spark, data_dir, str(tmp_path)
        ).count()
        == 3
    )
    for partition_dir in (
        "lines/upload_id=5/batch_id=0",
        "published/area_id=1",
        "checks/area_id=1",
    ):
        assert [
            file.suffix
            for file in (tmp_path / "upload_forecasts" / partition_dir).iterdir()
        ] == [".parquet"]


def test_exploration_report_sections_share_one_input_shuffle(
    spark, copied_days, plan_of, monkeypatch
):
    report_dir = f"{copied_days}_report"
    original_write = sinks.write_table
    monkeypatch.setattr(
        "tapcast.plans.profiles.write_table",
        lambda df, path, by: (
            plan_of(df) if path.startswith(report_dir) else original_write(df, path, by)
        ),
    )
    plan = discover_jobs()["data_exploration_report"](spark, copied_days, report_dir)
    assert plan.count("InMemoryTableScan") == 7 and not re.search(
        r"Exchange.*\n.*InMemoryTableScan", plan
    )


def test_feature_statistics_do_not_explode_rows(spark, plan_of):
    history = samples.history(1, 150, sun=None)
    history[3]["stat"], history[4]["stat"] = None, 9000.0
    table = samples.table("training_days", history)
    profile_df = site_profile.feature_statistics(spark.createDataFrame(table))
    stat = table.to_pandas().stat
    assert "Generate" not in plan_of(profile_df)
    actual = to_pandas(profile_df).drop(columns="site_id").set_index("column_name")
    expected = [
        149,
        100 * 149 / 150,
        stat.mean(),
        stat.median(),
        stat.min(),
        9000,
        100 / 149,
    ]
    np.testing.assert_allclose(
        actual.loc[["stat", "sun"]], [expected, [0, 0, *[np.nan] * 5]]
    )


def test_isolation_tree_splits_node_on_highest_priority_non_constant_feature():
    x = np.array(
        [[5, 1, 0], [7, 7, 7], [5, 2, 9], [7, 7, 7], [3, 0, 0], [4, 8, 8]], np.float32
    )
    node_ids = np.array([0, 1, 0, 1, 2, 2])
    priorities = np.tile([0.9, 0.2, 0.5], (3, 1))
    split_features, low, high = isolation._select_split_features(
        x, np.arange(6), node_ids, np.bincount(node_ids), priorities
    )
    assert (split_features[0], split_features[2], list(low), list(high)) == (
        2,
        0,
        [0, 7, 3],
        [9, 7, 4],
    )
