import os
from pathlib import Path

import pytest

from meterworks.session import build_session
from meterworks.sinks.versioned import VersionedTable
from meterworks.sources import TableFolder
from tests.odd_tables import generate_edge_case_tables
from tests.support import CONFIG_DOCS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run thousands of tiny queries, so cache generated code and limit the retained execution history.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the dataset directories: two standard sizes, generated edge cases, and a configuration-only dataset."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(data_root / "sf0.001"),
        "small": str(data_root / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), config_docs=CONFIG_DOCS
        ),
    }


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Build a source from per-table rows. Omitted tables are empty, except for a default configuration."""

    def make_source(**tables) -> TableFolder:
        return TableFolder(
            spark,
            write_tables(
                tmp_path_factory.mktemp("tables"),
                **{"config_docs": CONFIG_DOCS} | tables,
            ),
        )

    return make_source


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a crash in a table's next commit, after the data files are written but before the commit completes."""

    def inject_failure(table_name: str, skip: int = 0) -> None:
        original_commit = VersionedTable.commit
        failure_schedule = [*[False] * skip, True]

        def commit_or_fail(table, rows, version=None):
            version = table.next_version() if version is None else version
            original_commit(table, rows, version)
            if (
                table.path.endswith(f"/{table_name}")
                and failure_schedule
                and failure_schedule.pop(0)
            ):
                Path(f"{table.path}/version={version}/_SUCCESS").unlink()
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(VersionedTable, "commit", commit_or_fail)

    return inject_failure
