"""Tests for resolving a session's shared checkpoint folder."""

from types import SimpleNamespace

import pytest

from starmart.session import SHARED_FOLDER_SETTING, get_shared_folder


def make_stub_session(master, conf):
    """Return a stub SparkSession and a list recording the paths passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_configured_shared_folder_is_used():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_shared_folder(master):
    session, checkpoint_dirs = make_stub_session(master, {})
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)
    assert not checkpoint_dirs


def test_local_session_falls_back_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert (
        [get_shared_folder(session)]
        == checkpoint_dirs
        == [str(path) for path in tmp_path.iterdir()]
    )
