"""Where checkpoints and intermediate tables go."""

from __future__ import annotations

import os

import pytest

from trialworks.session import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a SparkSession: only the settings checkpoint_root reads."""

    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_the_configured_shared_folder_is_used():
    spark = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/ckpt"})
    assert checkpoint_root(spark) == "hdfs://nn/ckpt"
    assert spark.sparkContext.getCheckpointDir() == "hdfs://nn/ckpt"
    assert scratch_path(spark, "stage").startswith("hdfs://nn/ckpt/stage-")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077", {}))


def test_a_local_session_without_one_gets_its_own_folder():
    spark = _Session("local[2]", {})
    root = checkpoint_root(spark)
    assert os.path.isdir(root)
    assert spark.conf.get("spark.checkpoint.dir") == root
    assert checkpoint_root(spark) == root
