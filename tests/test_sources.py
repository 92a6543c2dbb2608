"""Test versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ridemill.operators.frames import literal_frame
from ridemill.schemas import LONG, build_schema
from ridemill.sources.versioned import SNAPSHOT_INTERVAL, KeyedTable, VersionedTable
from ridemill.sources.workspace import get_shared_dir
from tests.comparing import assert_same_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)


def test_versioned_table_skips_rewrites_and_ignores_uncommitted_versions(spark, target):
    table = VersionedTable(spark, target, KEY_VALUE_SCHEMA)
    table.write(literal_frame(spark, [(1, 1)], KEY_VALUE_SCHEMA), 0)
    table.write(literal_frame(spark, [(1, 2)], KEY_VALUE_SCHEMA), 0)
    table.write(literal_frame(spark, [(1, 3)], KEY_VALUE_SCHEMA), 1)
    max(Path(target).glob("v*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    table.write(literal_frame(spark, [(1, 4)], KEY_VALUE_SCHEMA), table.next_version())
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 4)]
    assert collect_sorted_rows(table.latest()) == [(1, 4)]


def test_keyed_table_keeps_latest_row_per_key_across_snapshot(spark, target):
    table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    keys_by_version = {
        0: [None, 1, 2],
        1: [None, 3],
        SNAPSHOT_INTERVAL: [1],
        SNAPSHOT_INTERVAL + 1: [3, 4],
    }
    for version, keys in keys_by_version.items():
        changes = dict.fromkeys(keys, version)
        table.upsert(literal_frame(spark, changes.items(), KEY_VALUE_SCHEMA), version)
        expected |= changes
        assert_same_rows(table.latest(), expected.items())
    assert len({Path(path).parent for path in table.latest().inputFiles()}) == 2


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Return a cluster SparkSession stub with only the attributes ``get_shared_dir`` uses."""
    checkpoint_state = {}
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_state.get("folder"),
        setCheckpointDir=lambda path: checkpoint_state.update(folder=path),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_get_shared_dir_uses_configured_checkpoint_dir_on_cluster():
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session_stub({}))
