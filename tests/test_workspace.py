"""The working folder: shared where a cluster runs, temporary only on one machine."""

from types import SimpleNamespace

import pytest

from tripyard.workspace import checkpoint_root


class Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, folder=None):
    return SimpleNamespace(sparkContext=Context(master), conf=SimpleNamespace(get=lambda key, default: folder))


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(session(master))
    assert checkpoint_root(session(master, "hdfs:///shared/")) == "hdfs:///shared"


def test_one_machine_gets_a_temporary_folder():
    one = session("local[4]")
    assert checkpoint_root(one) == checkpoint_root(one) == one.sparkContext.folder
