"""Tests for scratch paths used for intermediate results and for temporary session settings."""

from types import SimpleNamespace

import pytest

from forecourt.session import session_settings
from forecourt.workspace import new_scratch_path, ensure_shared_folder


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert (
        first_path != second_path
        and ensure_shared_folder(spark).removeprefix("file:") in first_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(session)


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
