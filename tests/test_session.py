"""Where jobs put their output: the configured shared folder, a temporary
one only for a local session without it, an error on a cluster without it.
The session objects here are stand-ins built by the test."""

from __future__ import annotations

import os

import pytest

from commutelens.session import new_work_dir, shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, conf_value, context):
        self.conf = _Conf(conf_value)
        self.sparkContext = context


def test_configured_folder_wins():
    session = _Session("hdfs:///shared/ck/", _Context("yarn"))
    assert shared_folder(session) == "hdfs:///shared/ck"
    a, b = new_work_dir(session, "job"), new_work_dir(session, "job")
    assert a.startswith("hdfs:///shared/ck/commutelens/job-") and a != b


def test_local_session_gets_its_own_folder():
    context = _Context("local[4]")
    folder = shared_folder(_Session(None, context))
    assert os.path.isdir(folder) and context.folder == folder
    assert shared_folder(_Session(None, context)) == folder


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_folder(_Session(None, _Context("yarn")))
