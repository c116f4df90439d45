"""On a cluster, intermediate tables are written to the configured shared directory, never to local disk."""

from types import SimpleNamespace

import pytest

from meterworks.errors import InvalidConfiguration
from meterworks.session import (
    materialize,
    get_shared_dir,
    run_concurrently,
    make_work_path,
)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_work_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = make_work_path(session, "step")
    second_path = make_work_path(session, "step")
    assert first_path.startswith("hdfs:///shared/step-") and first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(InvalidConfiguration):
        get_shared_dir(make_stub_session(master, {}))


def test_materialized_rows_are_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
    assert materialized_df.inputFiles() and all(
        get_shared_dir(spark) in path for path in materialized_df.inputFiles()
    )


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "done") == [5, "done"]
