"""Tests for intermediate table storage, output paths and broadcast thresholds."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lacuna.workspace import broadcast_if_small, materialize, output_path, shared_dir
from tests.comparison import assert_rows_equal, get_physical_plan


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).withColumn("noise", F.uuid()))
    assert_rows_equal(materialized_df, materialized_df)
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_default_output_dir_is_unique_per_run(spark):
    assert output_path(spark, None, "index") != output_path(spark, None, "index")
    assert (
        output_path(spark, "hdfs://cluster/out", "index") == "hdfs://cluster/out/index"
    )


def test_default_output_dir_is_logged(spark, caplog):
    assert output_path(spark, None, "index").removesuffix("/index") in caplog.text


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)


@pytest.mark.parametrize("max_rows, broadcast", [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, as_if_large, max_rows, broadcast
):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) is broadcast
    assert joined_df.count() == 10
