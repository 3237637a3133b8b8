"""Test cluster-specific behavior. The cluster is simulated with stubs and monkeypatching."""

from types import SimpleNamespace

import pytest

from quayside import cluster
from quayside.errors import ConfigError
from tests.support.checks import local


@pytest.fixture
def on_cluster(monkeypatch):
    monkeypatch.setattr(cluster, "_is_one_machine", lambda _: False)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        cluster.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.usefixtures("on_cluster")
def test_bulk_parallelism_uses_shuffle_partitions():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=10),
        conf={"spark.sql.shuffle.partitions": "900"},
    )
    assert (
        cluster.get_parallelism(session),
        cluster.get_parallelism(session, bulk=True),
    ) == (40, 900)


@pytest.mark.usefixtures("on_cluster")
def test_ship_package_writes_one_archive_to_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(cluster, "_contexts_with_package", set())
    for _ in range(2):
        cluster.ship_package(spark)
    assert (
        len(list(local(cluster.get_shared_folder(spark)).glob("packages/*.zip"))) == 1
    )
