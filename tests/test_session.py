"""Test that intermediate data is materialized in the cluster's shared folder."""

from types import SimpleNamespace

import pytest

from lendpulse.session import SHARED_FOLDER_CONFIG_KEY, materialize, get_shared_folder


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert {
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    } == {True}


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
