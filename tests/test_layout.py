"""Tests for joins, partitioning and query plans on large or skewed data."""

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from tapcast.models.arrays import apply_in_shards
from tapcast.operators.layout import join_lookup, with_offsets
from tapcast.plans import feature_tables
from tapcast.sources.tables import Tables
from tests.compare import assert_same_rows, to_pandas


@pytest.fixture
def no_broadcast(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df) -> float:
    partition_sizes = to_pandas(df.groupBy(spark_partition_id()).count())["count"]
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(no_broadcast, how):
    df = no_broadcast.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key", "id % 2 AS value"
    )
    lookup_df = no_broadcast.range(5).selectExpr("id % 4 AS key", "id AS found")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, broadcast_rows=2),
        df.join(lookup_df, "key", how),
    )


def test_salted_lookup_join_distributes_duplicate_rows_across_partitions(no_broadcast):
    df = no_broadcast.range(0, 4000, numPartitions=40).selectExpr("id div 9999 AS key")
    joined_df = join_lookup(
        df, no_broadcast.range(3).toDF("key"), ["key"], "inner", broadcast_rows=2
    )
    assert (
        1 / 8 <= largest_partition_fraction(joined_df) < 0.4
    ), "the rows are shuffled, and evenly"


def test_scoring_splits_skewed_site_into_shards(spark):
    features_df = spark.range(1000).selectExpr(
        "least(id % 50, 2) AS site_id", "id", "array(1D) AS features"
    )
    models_df = spark.range(1, 4).selectExpr("int(id) AS site_id", "10 * id AS factor")

    def annotate_shard(shard, model_table):
        sizes = [[len(shard)] * len(shard)]
        return shard.append_column("shard_rows", sizes).append_column(
            "factor", model_table["factor"].take([0] * len(shard))
        )

    schema = StructType.fromDDL(
        "id bigint, site_id bigint, factor bigint, shard_rows bigint"
    )
    actual = to_pandas(
        apply_in_shards(
            features_df,
            models_df,
            ["site_id"],
            annotate_shard,
            schema,
            rows_per_shard=100,
        )
    )
    assert (
        len(actual) == actual.id.nunique() == 980
        and (actual.factor == 10 * actual.site_id).all()
    )
    assert actual.shard_rows.max() < 150


def test_offsets_match_exclusive_prefix_sum_across_spans(spark):
    parts_df = spark.range(-30, 30).selectExpr(
        "pmod(id, 2) AS key", "id * 7 AS number", "pmod(id, 5) AS size"
    )
    actual = to_pandas(with_offsets(parts_df, ["key"], ["number"], "size")).sort_values(
        "number"
    )
    assert (
        actual.offset == actual.groupby("key")["size"].cumsum() - actual["size"]
    ).all()


def test_scenario_feature_plan_has_no_python_udfs_or_post_window_shuffle(
    no_broadcast, small_data, plan_of
):
    tables = Tables(no_broadcast, small_data)
    plan = plan_of(
        feature_tables.build_scenario_table(
            tables["scenario_days"], tables, feature_tables.load_site_profiles(tables)
        )
    )
    assert "Exchange" not in plan[: plan.rindex("Window")]
    assert plan.count("BroadcastExchange") == 2, "only the two calendars are broadcast"
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
        )
    )
