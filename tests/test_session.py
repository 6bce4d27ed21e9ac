"""Where jobs write: the session's shared folder, or a new local one, never a guess on a cluster."""

from __future__ import annotations

import os

import pytest

from filingpulse.session import CHECKPOINT_DIR_KEY, run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with only what the folder lookup reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master, checkpoint)


def test_setting_wins():
    assert shared_root(_Session("spark://cluster:7077", {CHECKPOINT_DIR_KEY: "hdfs://nn/shared/"})) == "hdfs://nn/shared"


def test_context_checkpoint_dir_is_used():
    assert shared_root(_Session("yarn", checkpoint="hdfs://nn/ckpt")) == "hdfs://nn/ckpt"


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        shared_root(_Session("yarn"))


def test_local_without_setting_gets_a_new_folder_and_keeps_it():
    session = _Session("local[2]")
    first = shared_root(session)
    assert os.path.isdir(first)
    assert shared_root(session) == first
    assert session.conf.get(CHECKPOINT_DIR_KEY) == first


def test_run_folders_are_new_each_time():
    session = _Session("local[2]", {CHECKPOINT_DIR_KEY: "/shared"})
    a, b = run_folder(session, "job"), run_folder(session, "job")
    assert a != b and a.startswith("/shared/filingpulse/job-")
