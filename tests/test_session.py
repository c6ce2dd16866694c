"""Tests for cluster requirements: a checkpoint directory and a package archive for the executors."""

import subprocess
import sys

import pytest

from tests.building import make_event_log_df, make_log_row
from typetrail.operators.curation import build_sessions
from typetrail.operators.games import game_sequence
from typetrail.schemas import GAME_START
from typetrail.session import get_checkpoint_dir
from typetrail.shipping import build_package_archive
from typetrail.sources.lake import Lake


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session, made to look like that of a cluster without ``spark.checkpoint.dir``."""
    sc, checkpoint_dirs = spark.sparkContext, [None]
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: None if "checkpoint" in key else original_get(key, *args),
    )
    monkeypatch.setattr(sc, "master", "yarn")
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    return spark


@pytest.mark.parametrize("operator", [build_sessions, game_sequence])
def test_operator_requires_checkpoint_dir_even_for_one_row(cluster, operator):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        operator(make_event_log_df(cluster, make_log_row(GAME_START, 0)))


def test_lake_sets_checkpoint_dir(cluster, tmp_path):
    Lake(cluster, str(tmp_path))
    assert get_checkpoint_dir(cluster) == f"{tmp_path}/scratch"
    assert (
        game_sequence(make_event_log_df(cluster, make_log_row(GAME_START, 0))).count()
        == 1
    )


def test_package_is_importable_from_archive(tmp_path):
    (tmp_path / "package.zip").write_bytes(build_package_archive())
    script = "import sys; sys.path.insert(0, 'package.zip'); import typetrail.sources as it; print(it.__file__)"
    assert "package.zip" in subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, text=True
    )
