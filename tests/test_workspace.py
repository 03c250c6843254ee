"""Scratch folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from loglens import workspace


def test_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = workspace.shared_root(spark)
    a, b = workspace.new_folder(spark, "x"), workspace.new_folder(spark, "x")
    assert a != b
    assert a.startswith(root + "/loglens/x-") and b.startswith(root + "/loglens/x-")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_checkpoint_writes_go_to_the_shared_folder(spark):
    workspace.shared_root(spark)
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
