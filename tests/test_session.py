"""The shared work folder: taken from the session, never machine-local on a cluster."""

from __future__ import annotations

import pytest

from clickfunnel import session
from clickfunnel.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if self.value is not None else default

    def set(self, key, value):
        self.value = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    # A stand-in with only what the helper reads, made up for the test.
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint)


def test_setting_wins():
    assert checkpoint_root(_Session("yarn", conf="hdfs://nn/checkpoints/")) == "hdfs://nn/checkpoints"


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.checkpoint == root
    assert new_work_dir(session, "x") != new_work_dir(session, "x")


def test_text_file_appears_whole_and_only_once(spark, tmp_path):
    path = f"{tmp_path}/notes/first"
    session.create_text_file(spark, path, "7")
    with pytest.raises(FileExistsError):
        session.create_text_file(spark, path, "8")
    assert session.read_text_file(spark, path) == "7"
    assert session.list_names(spark, f"{tmp_path}/notes") == ["first"]
