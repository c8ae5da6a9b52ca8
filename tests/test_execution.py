"""Tests for scratch storage, size checks and skew-handling operators."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, spark_partition_id, when

from askedbefore import execution
from askedbefore.operators import skew
from tests.helpers import assert_results_equal, get_physical_plan, session_settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows: half have key 0 and a sixth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 3 != 0, col("id") % 700)
    return spark.range(3000).select("id", key.alias("key"))


def largest_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = execution.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_deletes_only_its_own_intermediate_tables(spark, tmp_path):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    def build():
        intermediate_df = execution.materialize(source_df.union(existing_df))
        intermediate_paths.append(get_first_input_file(intermediate_df))
        return intermediate_df.distinct()

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    existing_df = execution.materialize(spark.range(5))
    intermediate_paths = []
    assert execution.materialize_with_cleanup(build).count() == 5
    execution.release(source_df)
    assert [
        path.exists()
        for path in (
            *intermediate_paths,
            get_first_input_file(source_df),
            get_first_input_file(existing_df),
        )
    ] == [False, True, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.new_scratch_dir(cluster_session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(execution.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        execution.collect_at_most(spark.range(4), 3, "rows")


def test_size_check_follows_the_broadcast_threshold(spark):
    assert execution.is_broadcastable(spark.range(1000))
    assert not execution.is_broadcastable(spark.range(10**12))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, lopsided, as_if_large, how):
    lookup_df = spark.range(900).select(
        (col("id") % 450).cast("int").alias("key"), col("id").alias("found")
    )
    assert_results_equal(
        skew.lookup_join(lopsided, lookup_df, "key", how, spread_by="id"),
        lopsided.join(lookup_df, "key", how),
    )


def test_salted_join_handles_hot_keys_beyond_limit(
    spark, lopsided, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    lookup_df = spark.range(700).select(col("id").alias("key"))
    assert_results_equal(
        skew.lookup_join(lopsided, lookup_df, "key", spread_by="id"),
        lopsided.join(lookup_df, "key"),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, lopsided, as_if_large
):
    lookup_df = spark.range(700).select(col("id").alias("key"))
    with session_settings(spark, NO_COALESCE_CONFIG):
        assert largest_partition_fraction(lopsided.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_partition_fraction(
                skew.lookup_join(lopsided, lookup_df, "key", "left", spread_by="id")
            )
            < 0.2
        )


@pytest.mark.parametrize("lefts, rights", [(1, 2000), (2000, 1), (60, 60)])
def test_grid_join_handles_skew_on_either_side(spark, as_if_large, lefts, rights):
    def make_skewed_df(hot_key_rows, id_column):
        return spark.range(-50, hot_key_rows).select(
            least("id", lit(0)).alias("key"), col("id").alias(id_column)
        )

    left_df = make_skewed_df(lefts, "left")
    right_df = make_skewed_df(rights, "right")
    with session_settings(spark, NO_COALESCE_CONFIG):
        joined_df = skew.grid_join(left_df, right_df, "key", "left", "right")
        assert largest_partition_fraction(joined_df) < 0.25
    assert_results_equal(joined_df, left_df.join(right_df, "key"))


def test_running_totals_match_window_sum_without_partition_skew(
    spark, lopsided, as_if_large
):
    non_null_df = lopsided.dropna()
    totals_df = skew.with_running_total(
        non_null_df, "total", col("id") % 7, ["key"], floor(col("id") / 20), ["id"]
    )
    assert_results_equal(
        totals_df,
        non_null_df.withColumn(
            "total", F.sum(col("id") % 7).over(Window.partitionBy("key").orderBy("id"))
        ),
    )
    with session_settings(spark, NO_COALESCE_CONFIG):
        assert largest_partition_fraction(totals_df.filter(col("total") >= 0)) < 0.2


def test_top_k_applies_limit_before_shuffle(lopsided):
    plan = get_physical_plan(skew.top_k_per_group(lopsided, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan
