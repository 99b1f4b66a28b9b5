"""Tests that warehouse writes are atomic and idempotent."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from moodtape.session import new_scratch_path
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse
from tests.builders import at, create_df

LOG = Table("log", "name string, amount int")
BALANCES = Table("balances", LOG.ddl, key=("name",))


@pytest.fixture
def store(spark, tmp_path):
    data_dir = tmp_path / "data [1]"
    data_dir.mkdir()
    (data_dir / "log.json").write_text(
        '{"name": "input", "amount": 1}\n{"name": "input"}\n'
    )
    (data_dir / "balances.json").write_text(
        '{"name": "a", "amount": 1}\n{"name": "c", "amount": 2, "note": "x"}\n'
    )
    return Warehouse(spark, str(data_dir), str(tmp_path / "work {1}"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, LOG.ddl, list(values))


def files(store):
    return set(Path(store.work.root).rglob("part-*"))


def drop_odd_amounts(df, last_purge):
    return df.filter("(amount % 2 = 1) is not true")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def fake_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    path = new_scratch_path(
        fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    )
    assert path.startswith("hdfs:///shared/moodtape-x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "x")
