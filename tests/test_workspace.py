from types import SimpleNamespace

import pytest

from rowtide import workspace
from rowtide.session import preferring
from tests.helpers import to_multiset


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(5).selectExpr("uuid() AS once"))
    assert to_multiset(materialized_df) == to_multiset(materialized_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_preferred_config_does_not_override_explicit_settings_and_is_unset_on_exit(
    spark,
):
    with preferring(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.rowtide.probe": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.rowtide.probe") == "on"
    assert spark.conf.get("spark.rowtide.probe", None) is None
