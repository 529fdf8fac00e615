"""Where jobs write: the shared checkpoint folder, never one machine's disk
on a cluster."""

from __future__ import annotations

import pytest

from gradeflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert session.shared_dir(s) == "hdfs://nn/shared"
    assert s.sparkContext.getCheckpointDir() == "hdfs://nn/shared/"


def test_cluster_without_a_shared_folder_fails_clearly():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(_Session("yarn"))


def test_local_session_without_a_folder_gets_a_fresh_one():
    s = _Session("local[2]")
    folder = session.shared_dir(s)
    assert folder and s.sparkContext.getCheckpointDir() == folder


def test_each_run_gets_its_own_folder(spark):
    a, b = session.run_dir(spark, "job"), session.run_dir(spark, "job")
    assert a != b and a.startswith(session.shared_dir(spark))
